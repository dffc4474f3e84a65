"""Tests that streaming tables match their batch definitions despite out-of-order input, restarts and replays."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epiframe import INFLUENZA, Selection, streaming
from epiframe.definitions import get_sql_by_name
from epiframe.sources.errors import InputError
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.schemas import ADMISSIONS, DEATHS, DOSES
from tests.support.comparison import assert_matches_sql, rows
from tests.support.dirty_tables import (
    generate_dirty_admissions,
    generate_dirty_deaths,
    generate_dirty_doses,
)
from tests.support.tables import (
    admission,
    list_data_files,
    dose,
    write_file,
    write_partitioned_table,
)


def delete_last_commit(stream) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the stream commit."""
    commits_dir = Path(
        stream.output_dir, "streams", stream.name, "checkpoint", "commits"
    )
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("kind", streaming.TABLES)
def test_stream_matches_batch_definition(spark, dirty_dir, tmp_path, output, kind):
    shutil.copy(Path(dirty_dir, "states.parquet"), tmp_path)
    sources = [
        (DOSES, generate_dirty_doses()),
        (ADMISSIONS, generate_dirty_admissions()),
        (DEATHS, generate_dirty_deaths()),
    ]
    for batch_index in range(2):
        for table, records in sources:
            write_file(
                tmp_path / table.name / f"{batch_index}.parquet",
                table,
                records[batch_index::2],
            )
        stream = kind(spark, str(tmp_path), output, state_partitions=2)
        stream.catch_up()
        delete_last_commit(stream)
    stream.catch_up()

    definition_name = "prepare_doses" if kind is streaming.PreparedDoses else kind.name
    assert_matches_sql(
        stream.read().drop("co_documento"), get_sql_by_name(definition_name), dirty_dir
    )


def test_outcomes_appear_only_after_first_dose_of_their_month(spark, tmp_path, output):
    write_partitioned_table(tmp_path, ADMISSIONS, [admission()])
    (tmp_path / "doses").mkdir()
    (tmp_path / "deaths").mkdir()
    panel = streaming.NationalPanel(spark, str(tmp_path), output)
    query = panel.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(panel.read()) == []
        write_partitioned_table(tmp_path / "incoming", DOSES, [dose()])
        (tmp_path / "incoming/doses/ano=2025").rename(tmp_path / "doses/ano=2025")
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(panel.read()) == [("2025", "AC", 2025, 5, 1, 1, 0)]


def test_ignores_uncommitted_files_and_rejects_campaign_change(spark, data, output):
    data_dir = data(doses=None)
    write_partitioned_table(data_dir, DOSES, [dose()])
    stream = streaming.PreparedDoses(spark, data_dir, output)
    stream.catch_up()
    (file,) = list_data_files(output)
    shutil.copy(file, file.with_name("part-unfinished.parquet"))
    assert (
        stream.read().count()
        == PreparedStore(spark, output).read(Selection(states=["AC"])).count()
        == 1
    )
    with pytest.raises(InputError, match="another output folder"):
        replace(
            stream, campaign=replace(INFLUENZA, vaccine_keywords=("DENGUE",))
        ).start()


def test_unbounded_state_uses_rocksdb_without_changing_session_conf(
    spark, tmp_path, output
):
    for filename in ("first.parquet", "copy.parquet"):
        write_partitioned_table(tmp_path, DOSES, [dose()], filename)
    original_conf = spark.conf.getAll
    stream = streaming.DistinctVaccinations(spark, str(tmp_path), output, batch_bytes=1)
    query = stream.start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1]
    assert any(
        "rocksdb" in metric
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert stream.read().count() == 1
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("tasks_per_file", "fewest", "most"), [(32, 1, 1), (4, 2, 4)])
def test_repartitions_mixed_files_and_splits_large_partitions(
    spark, data, output, settings, tasks_per_file, fewest, most
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    data_dir = data(doses=None)
    states = ("AC", "MG", "SP")
    for file_index in range(16):
        write_file(
            Path(data_dir, f"doses/{file_index}.parquet"),
            DOSES,
            [dose(uf=state) for state in states],
        )
    stream = streaming.PreparedDoses(
        spark, data_dir, output, tasks_per_file=tasks_per_file
    )
    stream.catch_up()
    assert stream.read().count() == 48
    for state in states:
        assert (
            fewest
            <= sum(
                f"source_state={state}" in file.parts
                for file in list_data_files(output)
            )
            <= most
        )


@pytest.mark.parametrize("files", [4, 16])
def test_rows_per_write_task_stay_bounded_as_micro_batch_grows(
    spark, data, output, settings, files
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    data_dir, rows_per_file = data(doses=None), 500
    for file_index in range(files):
        doses = [
            dose(co_documento=record_id, uf="SP") for record_id in range(rows_per_file)
        ]
        write_file(Path(data_dir, f"doses/{file_index}.parquet"), DOSES, doses)
    stream = streaming.PreparedDoses(spark, data_dir, output)
    stream.catch_up()
    delete_last_commit(stream)
    stream.catch_up()
    assert dict(
        stream.read().groupBy("co_documento").count().collect()
    ) == dict.fromkeys(range(rows_per_file), files)
    assert (
        max(pq.read_metadata(file).num_rows for file in list_data_files(output))
        <= 2 * rows_per_file
    )


def test_stream_fails_when_landing_file_is_missing_required_column(spark, data, output):
    data_dir = data(doses=None)
    write_file(Path(data_dir, "doses/1.parquet"), DOSES, [dose()])
    write_file(
        Path(data_dir, "doses/2.parquet"), DOSES, [dose()], without=("ds_vacina",)
    )
    with pytest.raises(
        StreamingQueryException, match="2.parquet lacks the column ds_vacina"
    ):
        streaming.PreparedDoses(spark, data_dir, output).catch_up()
