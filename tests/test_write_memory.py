"""Tests that peak task memory does not grow with row count when writing the prepared store."""

import json
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest

from epiframe import build_session, streaming
from epiframe.jobs.prepare import prepare_doses
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.schemas import DOSES
from tests.support.tables import dose, write_file, write_tables

# Each load has a unique row count, which identifies its write task in the event log.
LOAD_SIZES = {"job": (5_000, 50_000), "stream": (6_000, 60_000)}


def populate_store(spark, load_mode: str, data_dir: str, output_dir: str) -> None:
    if load_mode == "job":
        prepare_doses(spark, data_dir, output_dir)
    else:
        streaming.PreparedDoses(spark, data_dir, output_dir).catch_up()


def log_loads(folder: Path) -> None:
    """Run each load with event logging enabled. Near-identical rows keep the shuffle small enough for one task."""
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": folder.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.buffer.pageSize": "1m",
    }
    with build_session("local[2]", spark_conf) as spark:
        for load_mode, sizes in LOAD_SIZES.items():
            for size in sizes:
                data_dir = write_tables(folder / f"data-{size}", doses=None)
                write_file(
                    Path(data_dir, "doses/all.parquet"),
                    DOSES,
                    [dose(uf="SP"), dose()] * (size // 2),
                )
                populate_store(
                    spark, load_mode, data_dir, str(folder / f"output-{size}")
                )


@pytest.fixture(scope="module")
def memory_by_rows_written(tmp_path_factory) -> dict[int, int]:
    """Map rows written to peak task memory. Loads run in a subprocess because event logging needs a new session."""
    work_dir = tmp_path_factory.mktemp("loads")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(log_loads, work_dir).result()
    (event_log,) = work_dir.glob("local-*")
    events = map(json.loads, event_log.read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return {
        metrics["Output Metrics"]["Records Written"]: metrics["Peak Execution Memory"]
        for metrics in task_metrics
    }


@pytest.mark.parametrize("filled_by", LOAD_SIZES)
def test_peak_execution_memory_does_not_grow_with_row_count(
    memory_by_rows_written, filled_by
):
    small_size, large_size = LOAD_SIZES[filled_by]
    assert memory_by_rows_written[large_size] <= memory_by_rows_written[small_size]


@pytest.mark.parametrize("filled_by", LOAD_SIZES)
def test_writes_partitions_beyond_open_file_limit_without_changing_session_conf(
    spark, data, output, filled_by
):
    data_dir = data(doses=None)
    states = [f"S{i:02d}" for i in range(70)]
    write_file(
        Path(data_dir, "doses/all.parquet"),
        DOSES,
        [dose(uf=state) for state in states] * 2,
    )
    original_conf = spark.conf.getAll
    populate_store(spark, filled_by, data_dir, output)
    assert spark.conf.getAll == original_conf
    stored_df = PreparedStore(spark, output).read()
    assert dict(stored_df.groupBy("source_state").count().collect()) == dict.fromkeys(
        states, 2
    )
