"""Tests for the jobs that write report tables, quarantine invalid records and upsert current records."""

from datetime import datetime
from pathlib import Path

import pytest

from epiframe import Study
from epiframe.definitions import get_sql_by_name
from epiframe.jobs.analysis import analysis_report
from epiframe.jobs.current_records import CurrentRecords, dose_register_upsert
from epiframe.jobs.dashboard import dashboard_export
from epiframe.jobs.panels import national_panel
from epiframe.jobs.summaries import report_filter_cube
from epiframe.jobs.validation import dose_validation
from epiframe.operators.filters import DoseFilter
from epiframe.sources.schemas import DOSES
from tests.support.comparison import assert_csv_matches_sql, read_csv_rows, rows
from tests.support.tables import (
    admission,
    corrupt_file,
    list_data_files,
    dose,
    write_tables,
)


def test_analysis_tables_match_sql_definitions(spark, dirty_dir, output):
    analysis_report(spark, dirty_dir, output)
    table_names = sorted(path.name for path in Path(output, "analysis").iterdir())
    assert len(table_names) == 9
    for name in table_names:
        where_clause = "WHERE outcome = 'admissions'" if name == "pearson_test" else ""
        sql = f"SELECT * FROM ({get_sql_by_name(name)}) {where_clause}"
        assert_csv_matches_sql(spark, f"{output}/analysis/{name}", sql, dirty_dir)


def test_analysis_reuses_store_and_tolerates_missing_admissions(
    spark, data, output, caplog
):
    patients = zip(["F", "F", "M", None], ["0", "?", "0", "1"], strict=True)
    data_dir = data(
        doses=[
            dose(tp_sexo_paciente=sex, nu_idade_paciente=age) for sex, age in patients
        ],
        admissions=None,
    )
    assert rows(analysis_report(spark, data_dir, output)) == [
        (4, 0.0, 1, 1, 0.2, 50.0, 25.0)
    ]
    assert "skipping the gap ranking" in caplog.text
    assert not Path(output, "analysis/top_gap_states").exists()

    files_before = list_data_files(f"{output}/prepared_doses")
    assert rows(analysis_report(spark, data_dir, output)) == [
        (4, 0.0, 1, 1, 0.2, 50.0, 25.0)
    ]
    assert list_data_files(f"{output}/prepared_doses") == files_before


def test_analysis_without_admissions_clears_stale_gap_table(
    spark, data, output, tmp_path
):
    analysis_report(spark, data(doses=[dose()], admissions=[admission()]), output)
    assert len(read_csv_rows(f"{output}/analysis/top_gap_states")) == 2
    analysis_report(
        spark, write_tables(tmp_path / "later", doses=[dose()], admissions=None), output
    )
    assert len(read_csv_rows(f"{output}/analysis/top_gap_states")) == 1


def test_dashboard_filters_apply_to_dose_charts_but_not_published_panel(
    spark, data, output
):
    doses = [dose(), dose(sg_uf_paciente="SP", nu_idade_paciente="70")]
    national_panel(spark, data(doses=doses, admissions=[admission()]), output)
    dashboard_export(
        spark, data(doses=doses), output, filters=DoseFilter(region="Sudeste")
    )
    assert read_csv_rows(f"{output}/dashboard/age_histogram")[1:] == [
        ["2025", "70", "1", "1"]
    ]
    assert ["total", "all", "2", "1", "0", "2"] in read_csv_rows(
        f"{output}/dashboard/overview"
    )


def test_rerun_overwrites_filter_cube(spark, data, output):
    report_filter_cube(spark, data(doses=[dose(uf="SP")]), output)
    report_filter_cube(spark, data(doses=[dose()] * 2), output)
    assert rows(spark.read.parquet(f"{output}/filter_cube"), "rolled_up", "doses") == [
        (mask, 2) for mask in range(16)
    ]


def test_invalid_records_are_quarantined_once_with_raw_values(spark, data, output):
    invalid_doses = [
        dose(co_documento=2, dt_vacina="2025-13-45", nu_idade_paciente="999"),
        dose(co_documento=3, mes="06"),
    ]
    data_dir = data(
        doses=[
            dose(),
            *invalid_doses,
            dose(ds_vacina="Hepatite B", tp_sexo_paciente=None),
        ]
    )
    for _ in range(2):
        rule_counts_df = dose_validation(spark, data_dir, output)
    failures = rows(rule_counts_df.filter("failed > 0"), "rule", "checked", "failed")
    assert failures == [("age", 3, 1), ("date", 3, 1), ("folder", 3, 1)]
    assert rows(spark.read.parquet(f"{output}/quarantine")) == [
        (*invalid_doses[0].values(), ["date", "age"]),
        (*invalid_doses[1].values(), ["folder"]),
    ]


@pytest.mark.parametrize("years", [["2025", "2026", "2025"], ["2026", "2025"]])
def test_current_records_are_independent_of_upsert_order(spark, data, output, years):
    earlier_ts = datetime(2025, 6, 1)
    later_ts = datetime(2026, 2, 1)
    versions = [
        dose(co_documento=1, dt_entrada_rnds=earlier_ts),
        dose(
            co_documento=1,
            dt_entrada_rnds=later_ts,
            ano="2026",
            st_documento="cancelado",
        ),
        dose(co_documento=2, dt_entrada_rnds=None, st_documento="cancelado"),
        dose(
            co_documento=2,
            dt_entrada_rnds=later_ts,
            ano="2026",
            st_documento=None,
            sg_uf_paciente="SP",
        ),
        dose(co_documento=3, dt_entrada_rnds=earlier_ts, st_documento="cancelado"),
        dose(
            co_documento=3, dt_entrada_rnds=earlier_ts, ano="2026", sg_uf_paciente="SP"
        ),
        dose(co_documento=4, dt_entrada_rnds=None),
        dose(co_documento=4, dt_entrada_rnds=None, ano="2026", sg_uf_paciente=None),
    ]
    data_dir = data(doses=versions)
    for year in years:
        current_df = dose_register_upsert(spark, data_dir, output, years=[year])
    assert rows(current_df, "co_documento", "dt_entrada_rnds", "sg_uf_paciente") == [
        (2, later_ts, "SP"),
        (4, None, "AC"),
    ]


def test_merge_skips_unaffected_key_ranges(spark, data, output):
    dose_register_upsert(
        spark, data(doses=[dose(co_documento=1), dose(co_documento=10**8)]), output
    )
    (unaffected_file,) = list_data_files(
        f"{output}/current_records/batch=0/key_range=0"
    )
    original_bytes = unaffected_file.read_bytes()
    records = CurrentRecords(spark, output)
    corrupt_file(unaffected_file)
    records.merge(
        Study(spark, data(doses=[dose(co_documento=10**8, sg_uf_paciente="SP")])).raw(
            DOSES
        )
    )
    unaffected_file.write_bytes(original_bytes)
    assert rows(records.read(), "co_documento", "sg_uf_paciente") == [
        (1, "AC"),
        (10**8, "SP"),
    ]
