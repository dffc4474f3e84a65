"""Run pipeline stages with checkpoints in an output directory, so that an interrupted run can resume."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from epiframe.llm.queries import read_table
from epiframe.sources.filesystem import FileSystem, join
from epiframe.sources.workspace import pin_definition

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FINISHED = "_FINISHED"


class StageResult(NamedTuple):
    """The path and row count of a stage's Parquet output."""

    path: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, StageResult]:
    """Run the stages in order on the documents in ``data_dir``, writing each result under ``<output_dir>/<stage>``.

    Each attempt writes to a new directory and a completion marker records the successful one, so nothing is
    overwritten and partial output is never read. Completed stages are skipped, so use a new output directory when the
    corpus changes. Do not run concurrent jobs against the same output directory.

    Raises:
        InputError: If the output directory was initialised with a different data directory or different stages.
    """
    pin_definition(
        spark,
        output_dir,
        f"{join(data_dir)} after {', '.join(name for name, _ in stages)}",
    )
    fs = FileSystem(spark)
    documents = read_table(spark, data_dir, "documents")
    results = {}
    for name, stage in stages:
        stage_dir = join(output_dir, name)
        marker_path = join(output_dir, name, _FINISHED)
        if not fs.exists(marker_path):
            attempt = f"attempt-{len(fs.names(stage_dir)) + 1}"
            stage(spark, documents, data_dir).write.parquet(join(stage_dir, attempt))
            fs.write_text(marker_path, attempt)
        path = join(stage_dir, fs.read_text(marker_path))
        documents = spark.read.parquet(path)
        results[name] = StageResult(path, documents.count())
    return results
