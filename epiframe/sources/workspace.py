"""Manage working and output directories on shared storage that survives executor loss."""

import logging
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from epiframe.sources.errors import InputError
from epiframe.sources.filesystem import FileSystem, join

logger = logging.getLogger(__name__)

_DEFINITION = "_DEFINITION"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epiframe-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or create a directory on shared storage that is deleted on application exit."""
    if output_dir is not None:
        return str(output_dir)
    temp_dir = FileSystem(spark).make_temporary_folder(
        get_shared_dir(spark), f"epiframe-output-{uuid4().hex}"
    )
    logger.info(
        "No output folder was given; writing to %s, which is removed when the application ends",
        temp_dir,
    )
    return temp_dir


def materialize(table: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back. The files are deleted when the application exits.

    This truncates the lineage in a way that survives executor loss. It also gives the planner the table's actual size,
    so a later join broadcasts it only if it is small, and otherwise shuffles it so Spark can split skewed partitions.
    """
    spark = table.sparkSession
    temp_dir = FileSystem(spark).make_temporary_folder(
        get_shared_dir(spark), f"epiframe-work-{uuid4().hex}"
    )
    table.write.mode("append").parquet(temp_dir)
    return spark.read.schema(table.schema).parquet(temp_dir)


def store_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet output at ``path`` with ``table`` and read it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def pin_definition(spark: SparkSession, folder: str, definition: str) -> None:
    """Record an output directory's filter definition in a marker file, or raise if a different one is pinned.

    Without this check, an output built incrementally over many runs could silently mix two definitions.
    """
    if not check_definition(spark, folder, definition):
        FileSystem(spark).write_text(join(folder, _DEFINITION), definition)


def check_definition(spark: SparkSession, folder: str, definition: str) -> bool:
    """Return whether a directory has a pinned definition. Raise if it differs from ``definition``."""
    fs = FileSystem(spark)
    marker_path = join(folder, _DEFINITION)
    if not fs.exists(marker_path):
        return False
    if (pinned_definition := fs.read_text(marker_path)) != definition:
        raise InputError(
            f"{folder} holds {pinned_definition}. Use another output folder for {definition}"
        )
    return True


class JobStateStore:
    """A small, versioned JSON document that persists a job's state between runs.

    Each version is a new numbered file, because not all storage backends can overwrite a file atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark)
        self._folder = folder

    def latest(self) -> str | None:
        """Return the latest state, or ``None`` if none has been saved."""
        versions = self._versions()
        return (
            self._files.read_text(join(self._folder, versions[-1]))
            if versions
            else None
        )

    def add(self, state_json: str) -> None:
        """Save ``state_json`` as the latest version."""
        versions = self._versions()
        next_version = int(versions[-1].removesuffix(".json")) + 1 if versions else 0
        self._files.write_text(
            join(self._folder, f"{next_version:09d}.json"), state_json
        )

    def _versions(self) -> list[str]:
        return [
            name for name in self._files.names(self._folder) if name.endswith(".json")
        ]
