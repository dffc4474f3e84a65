from datetime import date

import pytest

from epiframe import INFLUENZA, Study
from epiframe.operators.filters import DoseFilter
from epiframe.operators.outcomes import count_monthly_cases_with_undated
from epiframe.operators.preparation import PREPARED_COLUMNS, campaign_doses
from epiframe.sources.schemas import DOSES
from tests.support.comparison import rows
from tests.support.tables import admission, death, dose


def test_period_filter_compares_dates_as_strings(spark, data):
    date_strings = [
        "2025-04-30",
        "2025-05-01",
        "2026-05-31",
        "2026-05-31 10:00:00",
        "2025-13-45",
        None,
    ]
    doses = Study(
        spark, data(doses=[dose(dt_vacina=value) for value in date_strings])
    ).doses()
    assert rows(doses, "date_text", "dose_date", "year", "month", "period") == [
        ("2025-05-01", date(2025, 5, 1), 2025, 5, "2025-05"),
        ("2025-13-45", None, None, None, None),
        ("2026-05-31", date(2026, 5, 31), 2026, 5, "2026-05"),
    ]


def test_already_typed_dates_and_ages_pass_through(spark, data):
    raw_df = Study(spark, data(doses=[dose(), dose(dt_vacina="2025-04-30")])).raw(DOSES)
    typed_df = raw_df.withColumn("dt_vacina", raw_df.dt_vacina.cast("date"))
    typed_df = typed_df.withColumn(
        "nu_idade_paciente", raw_df.nu_idade_paciente.cast("int")
    )
    assert rows(campaign_doses(typed_df, INFLUENZA), "dose_date", "age") == [
        (date(2025, 5, 15), 30)
    ]


def test_region_lookup_matches_state_of_residence_exactly(spark, data):
    region_by_state = {
        "SP": "Sudeste",
        "BA": "Nordeste",
        "AM": "Norte",
        "sp": None,
        None: None,
    }
    input_dir = data(doses=[dose(sg_uf_paciente=state) for state in region_by_state])
    prepared_df = Study(spark, input_dir).prepared_doses()
    assert prepared_df.dtypes == list(PREPARED_COLUMNS.items())
    assert dict(rows(prepared_df, "state", "region")) == region_by_state


@pytest.mark.parametrize(
    ("filters", "kept"),
    [
        (DoseFilter(), 3),
        (DoseFilter(source_states=[]), 0),
        (DoseFilter(source_states=["SP"]), 1),
        (DoseFilter(region="Sudeste"), 1),
        (DoseFilter(source_states=["SP"], region="Sudeste"), 0),
        (DoseFilter(age_bands=[]), 3),
        (DoseFilter(age_bands=["0-4", "60+"]), 1),
        (DoseFilter(year=2025), 2),
    ],
)
def test_report_filters(spark, data, filters, kept):
    doses = [
        dose(uf="SP"),
        dose(sg_uf_paciente="SP"),
        dose(nu_idade_paciente="?", dt_vacina="2025-13-45"),
    ]
    assert (
        filters.apply(Study(spark, data(doses=doses)).prepared_doses()).count() == kept
    )


def test_panel_keeps_only_months_with_doses(spark, data):
    input_dir = data(
        doses=[dose(dt_vacina="2025-05-10"), dose(dt_vacina="2025-06-10")],
        admissions=[
            admission(sp_dtinter=day) for day in ("20250601", "20250701", "20251345")
        ],
        deaths=[death(dtobito="01052025"), death(dtobito="01052025", causabas="J189")],
    )
    assert rows(Study(spark, input_dir).panel()) == [
        ("2025", "AC", 2025, 5, 1, 0, 1),
        ("2025", "AC", 2025, 6, 1, 1, 0),
    ]


def test_panel_aggregates_by_residence_across_source_states(spark, data):
    doses = [dose(sg_uf_paciente="AM", uf=state) for state in ("AC", "AM")]
    input_dir = data(doses=doses, admissions=[admission(uf="AM")])
    assert rows(Study(spark, input_dir).panel(), "state", "doses", "admissions") == [
        ("AM", 2, 1)
    ]


def test_late_arriving_records_split_month_across_run_years(spark, data):
    input_dir = data(
        doses=[dose(), dose(ano="2026")], admissions=[admission(ano="2026")]
    )
    assert rows(Study(spark, input_dir).panel(), "run_year", "month", "admissions") == [
        ("2025", 5, 0),
        ("2026", 5, 1),
    ]


def test_only_partitions_with_all_null_dates_default_to_january(spark, data):
    admissions = [
        admission(uf="AM", sp_dtinter=None),
        admission(uf="BA", sp_dtinter=None),
        admission(uf="BA", sp_dtinter="", sp_cidpri="A09"),
        admission(uf="MG", sp_dtinter=None, ano="25"),
        admission(uf="SP"),
    ]
    counts = count_monthly_cases_with_undated(
        Study(spark, data(admissions=admissions)).admissions(), INFLUENZA.diagnoses
    )
    assert rows(counts) == [
        ("2025", "AM", 2025, 1, True, 1),
        ("2025", "SP", 2025, 5, False, 1),
    ]
