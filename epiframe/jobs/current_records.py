"""Maintain the current version of each dose record as duplicates, corrections and cancellations arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from epiframe.jobs.scope import States, Years
from epiframe.operators.versions import VERSION_COLUMNS, version, with_cancelled_flag
from epiframe.sources.batch_tables import UpsertTable, range_bucket
from epiframe.sources.errors import reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.registers import Register, Selection
from epiframe.sources.schemas import DOSES
from epiframe.sources.workspace import resolve_output_dir


class CurrentRecords:
    """Table of the latest version of each ``co_documento``, stored in ``<output_dir>/current_records``.

    Cancellations are stored as tombstones, so a late-arriving older version cannot restore a cancelled record.
    Merges are atomic, idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = join(output_dir, "current_records")
        columns = {"co_documento": "bigint", **VERSION_COLUMNS}
        self._table = UpsertTable(
            spark,
            path,
            columns,
            ["co_documento"],
            key_range=range_bucket("co_documento"),
        )

    def merge(self, raw_doses: DataFrame) -> None:
        """Upsert the records in ``raw_doses`` that are new or supersede the stored version, including cancellations.

        The table is range-partitioned by record id, and only the ranges covering the incoming rows are read.
        """
        incoming = (
            with_cancelled_flag(raw_doses)
            .groupBy("co_documento")
            .agg(F.max(version()).alias("arrived"))
        )
        existing = self._table.read(near=raw_doses).select(
            "co_documento", version().alias("stored")
        )
        changes = incoming.join(existing, "co_documento", "left").filter(
            isnull("stored") | (col("arrived") > col("stored"))
        )
        self._table.upsert(
            changes.select("co_documento", "arrived.*"), self._table.next_batch()
        )

    def read(self) -> DataFrame:
        """Return the current records, excluding cancelled ones."""
        return self._table.read().filter(~col("cancelled")).drop("cancelled")


@reporting_unreadable_files()
def dose_register_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
) -> DataFrame:
    """Upsert the dose register (all vaccines) into the current records table, one source year at a time.

    Safe to rerun after an interruption: merging an already merged year is a no-op.
    """
    register = Register(spark, data_dir, DOSES)
    records = CurrentRecords(spark, resolve_output_dir(spark, output_dir))
    for year in sorted({year for year, _ in register.slices(Selection(years, states))}):
        records.merge(register.read(Selection([year], states)))
    return records.read()
