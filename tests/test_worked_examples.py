"""Tests that reports match hand-computed results on small inputs, covering ties, null keys and thresholds."""

from datetime import date, datetime, timedelta

import pytest

from epiframe import streaming
from epiframe.plans import discover_plans
from epiframe.sources.schemas import CARE_GROUP_TARGETS, DOSES, POPULATION_GROUPS
from tests.support.comparison import rows
from tests.support.tables import (
    admission,
    death,
    dose,
    municipality,
    stay,
    write_partitioned_table,
)

_DOSE_COLUMNS = {
    "record": "co_documento",
    "day": "dt_vacina",
    "vaccine": "ds_vacina",
    "state": "sg_uf_paciente",
    "town": "co_municipio_paciente",
    "sex": "tp_sexo_paciente",
    "race": "co_raca_cor_paciente",
    "age": "nu_idade_paciente",
    "group": "co_vacina_grupo_atendimento",
    "group_name": "ds_vacina_grupo_atendimento",
    "person": "co_paciente",
    "status": "st_documento",
    "entered": "dt_entrada_rnds",
}
INVALID_DATE = "2025-13-45"


def doses(count: int = 1, **overrides) -> list[dict]:
    return [
        dose(
            **{
                _DOSE_COLUMNS.get(name, name): value
                for name, value in overrides.items()
            }
        )
    ] * count


def make_records(table, *tuples: tuple) -> list[dict]:
    return [dict(zip(table.columns, values, strict=True)) for values in tuples]


def approx_rows(*tuples: tuple) -> list:
    return [pytest.approx(row) for row in tuples]


@pytest.fixture
def report(spark, data):
    return lambda name, **tables: rows(discover_plans()[name](spark, data(**tables)))


def test_ingest_exploration(report):
    dose_rows = (
        doses(2)
        + doses(day=INVALID_DATE)
        + doses(day="2026-05-31 10:00:00")
        + doses(vaccine=None)
        + doses(uf="SP")
    )
    admissions = [
        admission(sp_dtinter="19990101"),
        admission(sp_dtinter="20250230"),
        admission(sp_cidpri="j101"),
    ]
    assert report(
        "ingest_exploration",
        doses=dose_rows,
        admissions=admissions,
        deaths=[death(causabas=None)],
    ) == [
        ("admissions", "2025", "AC", 3, 2, 1),
        ("deaths", "2025", "AC", 1, 0, 0),
        ("doses", "2025", "AC", 5, 4, 3),
        ("doses", "2025", "SP", 1, 1, 1),
    ]


def test_distinct_vaccines(report):
    names = [
        "gripe",
        "gripe",
        "gripe ",
        "GRIPE",
        "Haemophilus influenzae",
        "Influênza",
        "Antigripal",
        None,
    ]
    dose_rows = [dose(ds_vacina=name, dt_vacina="2020-01-01") for name in names]
    expected = [
        ("GRIPE", 1),
        ("Haemophilus influenzae", 2),
        ("gripe", 3),
        ("gripe ", 4),
    ]
    assert report("distinct_vaccines", doses=dose_rows) == expected


def test_preview_doses(report):
    dose_rows = (
        doses(120, record=9)
        + doses(2, record=2, vaccine="gripe")
        + doses(record=2, day=None, vaccine="gripe")
    )
    preview = report("preview_doses", doses=dose_rows + doses(record=0, vaccine="BCG"))
    assert preview[:3] == [
        (1, 2, None, "gripe", "AC", "30"),
        (2, 2, "2025-05-15", "gripe", "AC", "30"),
        (3, 2, "2025-05-15", "gripe", "AC", "30"),
    ]
    assert [row[:2] for row in preview[3:]] == [(pos, 9) for pos in range(4, 101)]


def test_demographic_report(report):
    dose_rows = (
        doses(2, age="4.9", race="99")
        + doses(age="5", sex="f", race="01")
        + doses(age="x", sex=None, race=None)
    )
    assert report("demographic_report", doses=dose_rows) == [
        ("age_band", "0-4", "0-4", 3, 0.75, 1),
        ("age_band", "5-11", "5-11", 1, 0.25, 2),
        ("race", "01", "Outros", 1, 0.25, None),
        ("race", "99", "Sem info", 2, 0.5, None),
        ("race", None, "Outros", 1, 0.25, None),
        ("sex", "F", "F", 2, 0.5, None),
        ("sex", "f", "f", 1, 0.25, None),
        ("sex", None, None, 1, 0.25, None),
    ]


def test_campaign_timeline(report):
    dose_rows = (
        doses()
        + doses(day="2025-06-01")
        + doses(2, state="XX")
        + doses(2, state="SP")
        + doses(9, day=INVALID_DATE)
    )
    assert report(
        "campaign_timeline", doses=dose_rows + doses(state="SP", day="2026-01-01")
    ) == [
        (2025, "2025-05", "Norte", 1, 2, 1),
        (2025, "2025-05", "Sudeste", 2, 2, 2),
        (2025, "2025-05", None, 2, 2, 3),
        (2025, "2025-06", "Norte", 1, 2, 1),
        (2026, "2026-01", "Sudeste", 1, 1, 1),
    ]


def test_top_priority_groups(report):
    dose_rows = [
        row for name in "abcdefghijZ" for row in doses(group_name=name)
    ] + doses(group_name="j")
    dose_rows += (
        doses(2, group_name=None)
        + doses(5, group_name="i", day=INVALID_DATE)
        + doses(group_name="a", day="2026-01-01")
    )
    assert report("top_priority_groups", doses=dose_rows) == [
        (2025, "Z", 1, 3),
        *((2025, name, 1, pos) for pos, name in enumerate("abcdefg", start=4)),
        (2025, "j", 2, 1),
        (2025, None, 2, 2),
        (2026, "a", 1, 1),
    ]


def test_top_gap_states(report):
    dose_rows = (
        doses(9) + doses(3, state="AM") + doses(3, state="XX") + doses(20, state=None)
    )
    admissions = (
        [admission()] * 4
        + [admission(uf="AM", sp_dtinter="20200101")] * 3
        + [admission(uf="SP")] * 9
    )
    assert report(
        "top_gap_states",
        doses=dose_rows,
        admissions=[*admissions, admission(sp_dtinter=None)],
    ) == approx_rows(
        ("AC", 9, 4, 1.0, 0.0, 2),
        ("AM", 3, 3, None, 0.5, 1),
        ("XX", 3, 0, None, 0.0, 3),
    )


def test_region_totals(report):
    dose_rows = (
        doses(2, state="SP")
        + doses(day=INVALID_DATE)
        + doses(state="AM")
        + doses(3, state="BA")
        + doses(9, state="sp")
    )
    assert report("region_totals", doses=dose_rows) == [
        ("Nordeste", 3, 1),
        ("Norte", 2, 2),
        ("Sudeste", 2, 3),
    ]


def test_yearly_dose_breakdown(report):
    dose_rows = (
        doses(2, ano="2026")
        + doses(state=None)
        + doses(state="", day="2026-01-31")
        + doses(day=INVALID_DATE)
    )
    assert report("yearly_dose_breakdown", doses=dose_rows) == [
        ("period", "2025-05", 2025, 3),
        ("period", "2026-01", 2026, 1),
        ("state", "", 2026, 1),
        ("state", "AC", 2025, 2),
    ]


def test_same_month_comparison(report):
    dose_rows = (
        doses(4)
        + doses(day="2026-05-31")
        + doses(day="2026-05-01", age="60")
        + doses(day="2025-06-01")
    )
    assert report("same_month_comparison", doses=dose_rows + doses(state=None)) == [
        ("AC", "30-39", 4, 1, -3, -75.0),
        ("AC", "60+", 0, 1, 1, None),
    ]


def test_respiratory_outcomes(report):
    admissions = [
        admission(sp_cidpri=code)
        for code in ("J08", "J09", "J10", "J119", "J18", "J19", " J10", None)
    ]
    deaths = [
        death(causabas="J189", dtobito="01012020", uf="SP"),
        death(dtobito="1052025"),
    ]
    assert report("respiratory_outcomes", admissions=admissions, deaths=deaths) == [
        ("AC", 2025, 5, 4, 2, 0, 0),
        ("SP", 2020, 1, 0, 0, 1, 0),
    ]


def test_age_band_panel(report):
    dose_rows = doses(2, age="0") + doses(age="60") + doses(state=None)
    excluded_stays = [
        stay(n_aih=2, idade=121),
        stay(n_aih=3),
        stay(idade=1, dt_inter="20250430"),
    ]
    stays = [stay(idade=120), stay(idade=60), *excluded_stays]
    deaths = [
        death(idade="311"),
        death(numerodo=2, idade="404"),
        death(idade="503"),
        death(numerodo=4, idade="65"),
    ]
    assert report(
        "age_band_panel", doses=dose_rows, hospital_stays=stays, deaths=deaths
    ) == [
        ("AC", "0-4", 2, 0, 2),
        ("AC", "60+", 1, 1, 1),
    ]


def test_municipal_panel(report):
    admissions = [
        admission(sp_m_pac=None),
        admission(sp_m_pac="9", sp_dtinter="20260531"),
        admission(sp_dtinter="20260601"),
    ]
    dose_rows = doses(2) + doses(town=None) + doses(day=INVALID_DATE)
    assert report(
        "municipal_panel",
        doses=dose_rows,
        admissions=admissions,
        deaths=[death(codmunres=None)] * 2,
    ) == [
        ("100001", "2025-05", 2, 0, 0),
        ("9", "2026-05", 0, 1, 0),
        (None, "2025-05", 1, 1, 2),
    ]


def test_municipal_coverage(report):
    municipalities = [
        municipality("1", 2, elderly=4),
        municipality("2", 0),
        municipality("4"),
        municipality("3", elderly=None),
    ]
    dose_rows = (
        doses(2, town="1", age="59.9")
        + doses(town="1", age="60")
        + doses(town="2")
        + doses(town="9")
    )
    assert report(
        "municipal_coverage",
        doses=dose_rows,
        municipalities=[*municipalities, municipality("5", state="SP")],
    ) == [
        ("1", "AC", 2, 3, 1, 150.0, 25.0, 3),
        ("2", "AC", 0, 1, 0, None, 0.0, 4),
        ("3", "AC", 1000, 0, 0, 0.0, None, 1),
        ("4", "AC", 1000, 0, 0, 0.0, 0.0, 2),
        ("5", "SP", 1000, 0, 0, 0.0, 0.0, 1),
    ]


def test_municipal_gap_ranking(report):
    municipalities = [
        municipality("1", 100),
        municipality("2", 400),
        municipality("3", 100),
        municipality("4", 0),
    ]
    admissions = [admission(sp_m_pac=code) for code in "1224"] + [
        admission(sp_m_pac="3", sp_dtinter="20250430")
    ]
    dose_rows = doses(2, town="1") + doses(2, town="2") + doses(9, town="4")
    assert report(
        "municipal_gap_ranking",
        doses=dose_rows,
        admissions=admissions,
        municipalities=municipalities,
    ) == approx_rows(
        ("1", "AC", 2, 1, 0.0, 2),
        ("2", "AC", 2, 2, 0.375, 1),
        ("3", "AC", 0, 0, 0.0, 3),
    )


def test_demographic_coverage(report):
    groups = make_records(
        POPULATION_GROUPS,
        ("AC", "30-39", "F", 10),
        ("SP", "30-39", "F", 30),
        ("AC", "30-39", "M", 0),
    )
    dose_rows = (
        doses(3)
        + doses(state="SP")
        + doses(sex="M")
        + doses(5, sex="f")
        + doses(5, age="40")
    )
    assert report(
        "demographic_coverage", doses=dose_rows, population_groups=groups
    ) == approx_rows(
        ("AC", "30-39", "F", 10, 3, 30.0, 10.0, 3.0),
        ("AC", "30-39", "M", 0, 1, None, None, None),
        ("SP", "30-39", "F", 30, 1, 10 / 3, 10.0, 1 / 3),
    )


def test_cumulative_coverage(report):
    dose_rows = (
        doses(7, day="2025-05-01")
        + doses(2, day="2025-05-08")
        + doses(state="AM")
        + doses(state="ac")
    )
    daily_metrics = {
        (state, day.isoformat()): row
        for state, day, *row in report("cumulative_coverage", doses=dose_rows)
    }
    assert len(daily_metrics) == 5 * 396
    early_metrics = [daily_metrics["AC", f"2025-05-0{day}"][:3] for day in (1, 2, 7, 8)]
    assert early_metrics == [[7, 7, 7], [0, 3.5, 7], [0, 1, 7], [2, 2 / 7, 9]]
    assert [
        daily_metrics[state, "2026-05-31"] for state in ("AC", "AM")
    ] == approx_rows([0, 0, 9, 0.001], [0, 0, 1, None])


def test_lagged_rate_correlation(report):
    # With one dose and one admission a month later, r is 1 at lag 1 and -1 / (pairs - 1) at lag 0.
    assert report(
        "lagged_rate_correlation",
        doses=doses(),
        admissions=[admission(sp_dtinter="20250610")],
    ) == approx_rows(
        ("admissions", 0, 39, -1 / 38),
        ("admissions", 1, 36, 1.0),
        ("admissions", 2, 33, None),
        ("admissions", 3, 30, None),
        *(("deaths", lag, 39 - 3 * lag, None) for lag in range(4)),
    )


def test_coverage_quintile_outcomes(report):
    municipalities = [
        municipality(code, 3000 if code == "2" else 1000) for code in "654321"
    ] + [municipality("0", None)]
    dose_rows = (
        doses(town="4")
        + doses(2, town="5")
        + doses(3, town="6")
        + doses(9, town="1", day=INVALID_DATE)
    )
    outcomes = {
        "admissions": [admission(sp_m_pac="1")],
        "deaths": [death(codmunres="3")],
    }
    assert report(
        "coverage_quintile_outcomes",
        doses=dose_rows,
        municipalities=municipalities,
        **outcomes,
    ) == approx_rows(
        (1, 2, 4000, 0, 1, 0, 0.0, 25.0, 0.0),
        (2, 1, 1000, 0, 0, 1, 0.0, 0.0, 100.0),
        *(
            (count + 2, 1, 1000, count, 0, 0, count / 10, 0.0, 0.0)
            for count in (1, 2, 3)
        ),
    )


def test_season_retention(report):
    retained = (
        doses(2, age="59")
        + doses(day="2025-12-31", age="60")
        + doses(day="2026-01-01", age="9", uf="SP")
    )
    not_retained = (
        doses(person=2, age="70")
        + doses(person=2, day="2026-02-30")
        + doses(person=3, day="2025-06-01", age="?")
    )
    excluded = doses(person=None) + doses(person=4, day="2026-01-01")
    assert report("season_retention", doses=retained + not_retained + excluded) == [
        ("2025-05", "60+", 2, 1, 0.5),
        ("2025-06", "0-4", 1, 0, 0.0),
    ]


def test_cross_state_flows(report):
    assert report(
        "cross_state_flows",
        doses=doses(3) + doses(uf="SP") + doses(state=None, uf="SP"),
    ) == [
        ("AC", "AC", 3, 0.75, 1.0),
        ("AC", "SP", 1, 0.25, 0.5),
        (None, "SP", 1, 1.0, 0.5),
    ]


def test_admission_reconciliation(report):
    admission_diagnoses = [
        (1, "J10"),
        (1, "J10"),
        (1, "A09"),
        (2, "J11"),
        (4, None),
        (5, "j10"),
    ]
    stay_diagnoses = [(1, "J11"), (3, "J10"), (4, "J10"), (5, "J18")]
    assert report(
        "admission_reconciliation",
        admissions=[
            admission(sp_naih=admission_id, sp_cidpri=code, sp_dtinter=None)
            for admission_id, code in admission_diagnoses
        ],
        hospital_stays=[
            stay(n_aih=admission_id, diag_princ=code)
            for admission_id, code in stay_diagnoses
        ],
    ) == [
        (1, 3, 1, 2, 1, "agree"),
        (2, 1, 0, 1, 0, "lines_only"),
        (3, 0, 1, 0, 1, "stay_only"),
        (4, 1, 1, 0, 1, "diagnosis_differs"),
    ]


def test_hospital_severity(report):
    same_stay_rows = [
        stay(diag_princ="J18", idade=60, uti_dias=1),
        stay(idade=999, dt_saida="20250530", morte=1),
    ]
    other_stays = [
        stay(n_aih=2, idade=120),
        stay(n_aih=3, diag_princ="J09", idade=121, dt_saida="20250519", morte=2),
    ]
    assert report(
        "hospital_severity",
        hospital_stays=[*same_stay_rows, *other_stays, stay(n_aih=4, diag_princ="J19")],
    ) == [
        ("influenza", "60+", 2, 1, 1, 50.0, 6.0),
        ("other", None, 1, 0, 0, 0.0, None),
    ]


def test_age_standardised_mortality(report):
    population_rows = [
        ("AC", "0-4", "F", 800),
        ("AC", "60+", "F", 100),
        ("AC", "60+", "M", 100),
        ("SP", "60+", "F", 1000),
    ]
    groups = make_records(POPULATION_GROUPS, *population_rows, ("BA", "60+", "F", 0))
    deaths = [death(idade=age) for age in ("460", "301", "999")] + [
        death(idade="470", uf="BA"),
        death(causabas="J19"),
    ]
    # The national population is 40% aged 0-4 and 60% aged 60+, so AC's standardised rate is 0.4 * 125 + 0.6 * 500.
    assert report(
        "age_standardised_mortality", deaths=deaths, population_groups=groups
    ) == approx_rows(
        ("AC", 1000, 3, 300.0, 350.0),
        ("BA", 0, 1, None, 0.0),
        ("SP", 1000, 0, 0.0, 0.0),
    )


def test_influenza_death_mentions(report):
    causes = [
        ("J189", "J10/J110"),
        ("J18", "A41/*J110"),
        ("J110", "J110"),
        ("J1", None),
        (None, "I10/J11"),
    ]
    assert report(
        "influenza_death_mentions",
        deaths=[death(causabas=cause, atestado=mentions) for cause, mentions in causes],
    ) == [
        ("J1", 1, 0, 0.0, 0),
        ("J11", 1, 1, 1.0, 0),
        ("J18", 2, 1, 0.5, 1),
        (None, 1, 1, 1.0, 1),
    ]


def test_keyword_exclusion_impact(report):
    dose_rows = (
        doses(3, age="1")
        + doses(age=None, vaccine="haemophilus influenzae")
        + doses(vaccine="Haemophilus")
    )
    assert report("keyword_exclusion_impact", doses=dose_rows + doses(state=None)) == [
        ("AC", "0-4", 4, 1, 3, 0.25),
        (None, "30-39", 1, 0, 1, 0.0),
    ]


def test_reporting_delay(report):
    entry_times = [
        datetime(2025, 5, 15, 23, 59) + timedelta(days=delay)
        for delay in (-1, 0, 1, 7, 8, 30, 32)
    ]
    dose_rows = (
        [dose(dt_entrada_rnds=ts) for ts in entry_times]
        + doses(uf="SP", entered=None)
        + doses(day=INVALID_DATE)
    )
    assert report("reporting_delay", doses=dose_rows) == [
        ("AC", "2025-05", 7, 1, 2, 2, 1, 1, 13.0),
        ("SP", "2025-05", 1, 0, 0, 0, 0, 1, None),
    ]


def test_priority_group_coverage(report):
    targets = make_records(
        CARE_GROUP_TARGETS,
        ("AC", "10", "Adults", 4),
        ("SP", "10", "Adults", 0),
        ("AC", "11", None, 1),
    )
    dose_rows = (
        doses(3)
        + doses(person=None)
        + doses(person=2)
        + doses(group="11")
        + doses(group="11", person=2)
    )
    dose_rows += doses(state=None, group=None) + doses(day=INVALID_DATE)
    assert report(
        "priority_group_coverage", doses=dose_rows, care_group_targets=targets
    ) == [
        (2025, "AC", "10", "Adults", 4, 5, 2, 125.0, 50.0, 2),
        (2025, "AC", "11", None, 1, 2, 2, 200.0, 200.0, 0),
        (2025, "SP", "10", "Adults", 0, 0, 0, None, None, None),
        (2025, None, None, None, None, 1, 1, None, None, None),
        (2026, "AC", "10", "Adults", 4, 0, 0, 0.0, 0.0, 4),
        (2026, "AC", "11", None, 1, 0, 0, 0.0, 0.0, 1),
        (2026, "SP", "10", "Adults", 0, 0, 0, None, None, None),
    ]


def test_dose_count_revisions(report):
    cutoff = datetime(2026, 5, 1)
    dose_rows = [
        *doses(2, record=1, entered=cutoff - timedelta(seconds=1)),
        *doses(record=2, entered=None),
        *doses(record=3) + doses(record=3, entered=cutoff, status="cancelado"),
        *doses(record=4)
        + doses(record=4, entered=cutoff, state=None, day=INVALID_DATE),
        *doses(record=5) + doses(record=5, entered=cutoff, vaccine="BCG"),
        *doses(record=6, status="cancelado")
        + doses(record=6, entered=cutoff, status=None),
        *doses(record=7, entered=cutoff)
        + doses(record=7, entered=cutoff, status="cancelado"),
    ]
    assert report("dose_count_revisions", doses=dose_rows) == [
        ("AC", "2025-05", 4, 1, 1, 1, 2, 3),
        (None, None, 0, 0, 1, 0, 0, 1),
    ]


def test_dose_count_revisions_resolves_ties_and_nulls_using_all_version_fields(report):
    cutoff = datetime(2026, 5, 1)
    dose_rows = [
        *doses(record=1) + doses(record=1, vaccine="BCG", state="SP"),
        *doses(record=2) + doses(record=2, vaccine="Tríplice viral"),
        *doses(record=3) + doses(2, record=3, state="SP") + doses(record=3, state=None),
        *doses(record=4) + doses(record=4, day="2026-06-01", vaccine="BCG"),
        *doses(record=5)
        + doses(record=5, day="2025-01-01")
        + doses(record=5, day=None),
        *doses(record=6)
        + doses(record=6, entered=None, state="SP")
        + doses(record=6, vaccine=None),
        *doses(record=7, entered=None) + doses(2, record=7, entered=cutoff, state="SP"),
        *doses(record=8)
        + doses(record=8, entered=cutoff, day=None, vaccine=None, status="cancelado"),
    ]
    assert report("dose_count_revisions", doses=dose_rows) == [
        ("AC", "2025-05", 4, 0, 0, 1, 0, 3),
        ("SP", "2025-05", 1, 1, 0, 0, 0, 2),
    ]
    assert report("dose_count_revisions", doses=[]) == []


def test_rolling_week_doses(spark, tmp_path, output):
    stream = streaming.RollingWeekDoses(
        spark, str(tmp_path), output, state_partitions=1
    )
    first_batch = doses(entered=datetime(2025, 6, 14, 23, 59)) + doses(
        day="2025-05-21", entered=None
    )
    for batch_index, batch in enumerate(
        [first_batch, doses(entered=datetime(2025, 6, 15)) + doses(day=INVALID_DATE)]
    ):
        write_partitioned_table(tmp_path, DOSES, batch, f"{batch_index}.parquet")
        stream.catch_up()
    window_counts = [(1, 1)] * 6 + [(2, 1)] + [(1, 0)] * 6
    expected = [
        ("AC", date(2025, 5, day), date(2025, 5, day + 6), *counts)
        for day, counts in enumerate(window_counts, start=9)
    ]
    assert rows(stream.read()) == expected
