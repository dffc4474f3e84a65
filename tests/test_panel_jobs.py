"""Test publishing panels in a single batch and incrementally by partition."""

import shutil
from pathlib import Path

import pytest

from epiframe import Study
from epiframe.definitions import get_sql_by_name
from epiframe.jobs.lake import build_dose_lake
from epiframe.jobs.panels import consolidate_panels, national_panel, yearly_gap_analysis
from epiframe.jobs.state_panels import StatePanels, PartitionStatus, append_state_panels
from epiframe.sources.csv_files import read_csv
from epiframe.sources.errors import InputError, UnreadableInputError
from epiframe.sources.filesystem import FileSystem
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.schemas import ADMISSIONS, DOSES
from tests.support.comparison import assert_matches_sql, rows
from tests.support.tables import (
    admission,
    corrupt_file,
    list_data_files,
    death,
    dose,
    write_partitioned_table,
)

HEADER = "sg_uf_paciente,ano_vacina,mes,total_doses,internacoes,obitos"
STATE_DOSES = [dose(uf=state, sg_uf_paciente=state) for state in ("AC", "MG", "SP")]


def read_published_lines(output_dir: str, year: int) -> list[str]:
    (file,) = list_data_files(f"{output_dir}/panel/run_year={year}")
    return file.read_text().splitlines()


def test_panel_is_partitioned_by_year_and_rerun_overwrites_partition(
    spark, data, output
):
    doses = [dose(), dose(ano="2026", dt_vacina="2026-01-02")]
    national_panel(
        spark, data(doses=doses, admissions=[admission()] * 2, deaths=[death()]), output
    )
    assert PreparedStore(spark, output).slices() == [("2025", "AC"), ("2026", "AC")]

    national_panel(spark, data(doses=doses * 3), output, years=[2026])
    assert read_published_lines(output, 2025) == [HEADER, "AC,2025,5,1,2,1"]
    assert read_published_lines(output, 2026) == [HEADER, "AC,2026,1,3,0,0"]

    national_panel(
        spark,
        data(doses=[dose(ano="2026", ds_vacina="Hepatite B")]),
        output,
        years=[2026],
    )
    assert read_published_lines(output, 2026) == [HEADER]


def test_partitioned_and_unpartitioned_sources_produce_same_panel(
    spark, dirty_dir, tmp_path, output
):
    lake_dir = shutil.copytree(
        dirty_dir,
        str(tmp_path / "lake"),
        ignore=shutil.ignore_patterns("doses.parquet"),
    )
    build_dose_lake(spark, dirty_dir, lake_dir)
    assert_matches_sql(
        national_panel(spark, lake_dir, output),
        get_sql_by_name("national_panel"),
        dirty_dir,
    )


def test_corrupt_partition_is_reported_and_no_panel_is_published(spark, data, output):
    input_dir = data(doses=[dose()], admissions=None)
    write_partitioned_table(input_dir, ADMISSIONS, [admission(), admission(uf="SP")])
    corrupt_file(Path(input_dir, "admissions/ano=2025/uf=SP/part.parquet"))
    with pytest.raises(UnreadableInputError, match="admissions/ano=2025/uf=SP"):
        national_panel(spark, input_dir, output)
    assert not list_data_files(f"{output}/panel")


def test_yearly_gap_score_includes_admissions_in_months_without_doses(
    spark, data, output, caplog
):
    doses = [dose(), *[dose(sg_uf_paciente="SP")] * 4]
    input_dir = data(
        doses=doses, admissions=[admission(sp_dtinter="20250901")], deaths=None
    )
    ranking = yearly_gap_analysis(spark, input_dir, output)
    assert rows(ranking, "state", "admissions", "gap_score", "pos") == [
        ("AC", 1, 0.75, 1),
        ("SP", 0, 0.0, 2),
    ]
    assert read_published_lines(output, 2025) == [
        HEADER,
        "AC,2025,5,1,0,0",
        "SP,2025,5,4,0,0",
    ]
    assert "going on without deaths" in caplog.text


def test_consolidated_export_matches_panel(spark, dirty_dir, output):
    yearly_gap_analysis(spark, dirty_dir, output)
    report = consolidate_panels(spark, output)
    exported_df = read_csv(spark, f"{output}/consolidated_panel", report.schema)
    assert_matches_sql(
        exported_df.drop("period"), get_sql_by_name("national_panel"), dirty_dir
    )
    assert rows(exported_df) == rows(report)


def test_resume_processes_only_pending_partitions(spark, data, output):
    input_dir = data(doses=STATE_DOSES, admissions=[admission(uf="SP")], deaths=None)
    steps = StatePanels(Study(spark, input_dir), output).steps(states_per_step=1)
    assert next(steps) == [PartitionStatus("2025", "AC", doses=1)]
    completed_files = list_data_files(output)

    resumed_df = append_state_panels(spark, input_dir, output, resume=True)
    assert rows(resumed_df, "source_state", "doses", "admissions") == [
        ("AC", 1, 0),
        ("MG", 1, 0),
        ("SP", 1, 1),
    ]
    assert completed_files < list_data_files(output)


def test_interruption_between_write_and_checkpoint_creates_no_duplicates(
    spark, data, output, monkeypatch
):
    input_dir = data(doses=STATE_DOSES)
    steps = StatePanels(Study(spark, input_dir), output).steps(states_per_step=1)
    next(steps)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "write_text", raise_interrupted)
        next(steps)
    assert len(list_data_files(output)) == 2
    assert rows(
        append_state_panels(spark, input_dir, output, resume=True), "source_state"
    ) == [("AC",), ("MG",), ("SP",)]


def test_fresh_run_resets_only_selected_years(spark, data, output):
    input_dir = data(doses=[*STATE_DOSES, dose(ano="2026")])
    append_state_panels(spark, input_dir, output)
    append_state_panels(spark, input_dir, output, years=[2025], states=["MG"])
    panels = StatePanels(Study(spark, input_dir), output).read()
    assert rows(panels, "run_year", "source_state") == [("2025", "MG"), ("2026", "AC")]


def test_corrupt_partition_fails_in_isolation_and_is_retried_on_resume(
    spark, data, output
):
    input_dir = data(doses=None)
    write_partitioned_table(input_dir, DOSES, STATE_DOSES)
    corrupt_file(Path(input_dir, "doses/ano=2025/mes=05/uf=MG/part.parquet"))
    with pytest.raises(InputError, match="^2025 MG"):
        append_state_panels(spark, input_dir, output)
    progress = StatePanels(Study(spark, input_dir), output).progress()
    assert {status.source_state: status.doses for status in progress} == {
        "AC": 1,
        "MG": None,
        "SP": 1,
    }

    write_partitioned_table(input_dir, DOSES, STATE_DOSES)
    assert append_state_panels(spark, input_dir, output, resume=True).count() == 3
