"""Tests for building, backfilling and refreshing the prepared store."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from epiframe import INFLUENZA, Selection, Study
from epiframe.definitions import get_sql_by_name
from epiframe.jobs.prepare import (
    load_or_prepare,
    monthly_doses_export,
    prepare_doses,
    refresh_prepared_doses,
)
from epiframe.sources.errors import InputError, MissingInputError
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.schemas import DOSES
from tests.support.comparison import assert_matches_sql, read_csv_rows, rows
from tests.support.tables import (
    corrupt_file,
    list_data_files,
    dose,
    write_partitioned_table,
)

RAW_DOSES = [dose(), dose(uf="SP"), dose(ano="2026")]


def list_partition_files(output_dir: str, year: str, state: str) -> set[Path]:
    return list_data_files(
        f"{output_dir}/prepared_doses/source_year={year}/source_state={state}"
    )


def read_stored_partitions(spark, output_dir: str) -> list[tuple]:
    return rows(PreparedStore(spark, output_dir).read(), "source_year", "source_state")


def test_rerun_overwrites_only_selected_partitions(spark, data, output):
    prepare_doses(spark, data(doses=RAW_DOSES), output)
    files_before = list_partition_files(output, "2025", "AC")
    assert (
        prepare_doses(
            spark, data(doses=RAW_DOSES * 2), output, years=[2025], states=["SP"]
        ).count()
        == 2
    )
    assert read_stored_partitions(spark, output) == [
        ("2025", "AC"),
        ("2025", "SP"),
        ("2025", "SP"),
        ("2026", "AC"),
    ]
    assert list_partition_files(output, "2025", "AC") == files_before


def test_rerun_clears_partition_with_no_remaining_campaign_doses(spark, data, output):
    prepare_doses(spark, data(doses=[dose(), dose(uf="SP")]), output)
    prepare_doses(
        spark, data(doses=[dose(), dose(uf="SP", ds_vacina="Hepatite B")]), output
    )
    assert read_stored_partitions(spark, output) == [("2025", "AC")]


def test_store_rejects_reads_and_writes_for_different_campaign(spark, data, output):
    data_dir = data(doses=RAW_DOSES)
    strict_campaign = replace(INFLUENZA, excluded_keywords=("HAEMOPHILUS",))
    prepare_doses(spark, data_dir, output, years=[2025])
    with pytest.raises(InputError, match="another output folder.*HAEMOPHILUS"):
        prepare_doses(spark, data_dir, output, years=[2026], campaign=strict_campaign)
    with pytest.raises(InputError, match="another output folder"):
        load_or_prepare(
            Study(spark, data_dir, strict_campaign), PreparedStore(spark, output)
        )
    assert (
        prepare_doses(
            spark, data_dir, output, campaign=replace(INFLUENZA, diagnoses=("J09",))
        ).count()
        == 3
    )


def test_partition_missing_from_source_is_retained_but_not_returned(
    spark, data, output
):
    prepare_doses(spark, data(doses=RAW_DOSES), output)
    assert rows(
        prepare_doses(spark, data(doses=RAW_DOSES[:2]), output), "source_year"
    ) == [("2025",), ("2025",)]
    assert read_stored_partitions(spark, output) == [
        ("2025", "AC"),
        ("2025", "SP"),
        ("2026", "AC"),
    ]


def test_prepare_raises_when_selection_matches_no_data(spark, data, output):
    with pytest.raises(MissingInputError, match="has no doses"):
        prepare_doses(spark, data(doses=RAW_DOSES), output, years=[2030])


def test_store_rejects_selection_by_month(spark, output):
    with pytest.raises(ValueError, match="whole year"):
        PreparedStore(spark, output).read(Selection(months=[5]))


def test_backfills_only_missing_partitions_without_duplicates(spark, data, output):
    data_dir = data(doses=None)
    write_partitioned_table(data_dir, DOSES, RAW_DOSES)
    prepare_doses(spark, data_dir, output, years=[2026])
    corrupt_file(Path(data_dir, "doses/ano=2026/mes=05/uf=AC/part.parquet"))

    study = Study(spark, data_dir)
    store = PreparedStore(spark, output)
    loaded_rows = rows(
        load_or_prepare(study, store), "source_year", "source_state", "origin"
    )
    assert loaded_rows == [
        ("2025", "AC", "source"),
        ("2025", "SP", "source"),
        ("2026", "AC", "stored"),
    ]
    files_before = list_data_files(output)
    assert rows(load_or_prepare(study, store), "origin") == [("stored",)] * 3
    assert list_data_files(output) == files_before


def test_backfilled_store_matches_full_build(spark, dirty_dir, output):
    prepare_doses(spark, dirty_dir, output, states=["SP", "", "a/b=c%20"])
    loaded_df = load_or_prepare(Study(spark, dirty_dir), PreparedStore(spark, output))
    assert_matches_sql(
        loaded_df.drop("origin"), get_sql_by_name("prepare_doses"), dirty_dir
    )
    assert rows(
        loaded_df.filter("origin = 'stored'").select("source_state").distinct()
    ) == [("",), ("SP",), ("a/b=c%20",)]


def test_falls_back_to_store_when_register_is_missing(
    spark, data, output, tmp_path, caplog
):
    study_without_data = Study(spark, str(tmp_path / "nowhere"))
    store = PreparedStore(spark, output)
    with pytest.raises(MissingInputError):
        load_or_prepare(study_without_data, store)
    prepare_doses(spark, data(doses=RAW_DOSES), output)
    assert load_or_prepare(study_without_data, store).count() == 3
    assert "serving only the 3 stored slices" in caplog.text


def test_refresh_rewrites_only_partitions_with_late_arriving_records(
    spark, data, output
):
    prepare_doses(spark, data(doses=RAW_DOSES), output)
    partition_files_before = list_partition_files(output, "2025", "AC")
    data_dir = data(
        doses=[*RAW_DOSES, dose(uf="SP"), dose(uf="MG"), dose(ds_vacina="Hepatite B")]
    )
    assert rows(refresh_prepared_doses(spark, data_dir, output)) == [
        ("2025", "AC", 1, 1, False),
        ("2025", "MG", 0, 1, True),
        ("2025", "SP", 1, 2, True),
        ("2026", "AC", 1, 1, False),
    ]
    assert list_partition_files(output, "2025", "AC") == partition_files_before

    files_after_refresh = list_data_files(output)
    assert (
        rows(refresh_prepared_doses(spark, data_dir, output), "replaced")
        == [(False,)] * 4
    )
    assert list_data_files(output) == files_after_refresh


@pytest.mark.parametrize("in_folders", [True, False])
def test_refresh_detects_corrected_source_file_with_same_row_count(
    spark, data, output, in_folders
):
    data_dir = data(doses=None)
    table_spec = DOSES if in_folders else replace(DOSES, folder_keys=())
    write_partitioned_table(data_dir, table_spec, [dose()], "AC.parquet")
    write_partitioned_table(data_dir, table_spec, [dose(uf="SP")], "SP.parquet")
    prepare_doses(spark, data_dir, output)
    write_partitioned_table(
        data_dir, table_spec, [dose(uf="SP", nu_idade_paciente="31")], "SP.parquet"
    )
    report_df = refresh_prepared_doses(spark, data_dir, output)
    assert rows(report_df) == [("2025", "AC", 1, 1, False), ("2025", "SP", 1, 1, True)]
    assert rows(PreparedStore(spark, output).read(), "age") == [(30,), (31,)]


def test_refresh_skips_unchanged_source_files(spark, data, output):
    data_dir = data(doses=None)
    write_partitioned_table(data_dir, DOSES, RAW_DOSES)
    prepare_doses(spark, data_dir, output)
    # Corrupt the file so that any read fails, but preserve its size and modification time.
    unchanged_file = Path(data_dir, "doses/ano=2026/mes=05/uf=AC/part.parquet")
    file_stat = unchanged_file.stat()
    unchanged_file.write_bytes(bytes(file_stat.st_size))
    os.utime(unchanged_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    write_partitioned_table(data_dir, DOSES, [dose(uf="SP")], "late.parquet")
    for file in list_partition_files(output, "2025", "AC"):
        file.unlink()
    assert rows(refresh_prepared_doses(spark, data_dir, output)) == [
        ("2025", "AC", 0, 1, True),
        ("2025", "SP", 1, 2, True),
        ("2026", "AC", 1, 1, False),
    ]


def test_refresh_rebuilds_partition_left_empty_by_interrupted_run(spark, data, output):
    data_dir = data(doses=RAW_DOSES)
    prepare_doses(spark, data_dir, output)
    for file in list_partition_files(output, "2025", "SP"):
        file.unlink()
    refresh_prepared_doses(spark, data_dir, output)
    assert read_stored_partitions(spark, output) == [
        ("2025", "AC"),
        ("2025", "SP"),
        ("2026", "AC"),
    ]


def test_monthly_export_is_sorted_and_overwritten_on_rerun(spark, data, output):
    monthly_doses_export(spark, data(doses=RAW_DOSES), output)
    doses = [
        dose(sg_uf_paciente="SP"),
        dose(dt_vacina="2025-10-01"),
        dose(),
        dose(),
        dose(sg_uf_paciente=None),
    ]
    monthly_doses_export(spark, data(doses=doses), output)
    assert read_csv_rows(f"{output}/monthly_doses") == [
        ["state", "year", "month", "doses", "pos"],
        ["", "2025", "5", "1", "1"],
        ["AC", "2025", "5", "2", "2"],
        ["AC", "2025", "10", "1", "3"],
        ["SP", "2025", "5", "1", "4"],
    ]
