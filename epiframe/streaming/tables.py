"""Streaming tables. Each table's final contents are independent of file batching and arrival order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, floor, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from epiframe.operators.outcomes import parse_admissions, parse_deaths
from epiframe.operators.panel import PANEL_COLUMNS, PANEL_KEYS, build_panel
from epiframe.operators.preparation import PREPARED_COLUMNS, with_region
from epiframe.reports.people import filter_identified_doses, person_status
from epiframe.reports.quality import rolling_week_doses
from epiframe.sources.batch_tables import BatchLog
from epiframe.sources.partitioned import PartitionedTable, unsorted_write_settings
from epiframe.sources.prepared_store import PARTITION_KEYS
from epiframe.sources.registers import Register
from epiframe.sources.schemas import ADMISSIONS, DEATHS, DOSES
from epiframe.sources.workspace import pin_definition
from epiframe.streaming.base import StreamedAggregate, StreamedTable
from epiframe.study import Study


@dataclass(frozen=True)
class PreparedDoses(StreamedTable):
    """Append-only table of prepared doses and their record IDs, partitioned by source year and source state.

    Reports and jobs use this table as the output directory's prepared store, unless a job has written one there.

    Attributes:
        tasks_per_file: Number of scan tasks whose rows are combined into one file per table partition when landing
            files span multiple partitions, so a small micro-batch adds one file per partition. Spark splits shuffle
            partitions above the session's advisory size, so a larger micro-batch uses more tasks, not larger ones.
    """

    tasks_per_file: int = 32

    name = "prepared_doses"
    columns = {"co_documento": "bigint", **PREPARED_COLUMNS}

    def read(self) -> DataFrame:
        """Read the committed doses. The file sink's metadata log excludes files from incomplete micro-batches."""
        return PartitionedTable(
            self.spark, self._folder("table"), self.columns, PARTITION_KEYS
        ).read()

    def _writer(self) -> DataStreamWriter:
        prepared_df = with_region(
            self._doses(), Study(self.spark, self.data_dir).states()
        ).select(*self.columns)
        if self._regroups():
            # Use a rebalance hint, since Spark only splits oversized partitions after a rebalance.
            grouped_df = prepared_df.withColumn(
                "scan_group", floor(spark_partition_id() / self.tasks_per_file)
            )
            prepared_df = grouped_df.hint(
                "rebalance", *PARTITION_KEYS, "scan_group"
            ).drop("scan_group")
        pin_definition(self.spark, self._folder("table"), self.campaign.dose_definition)
        return (
            prepared_df.writeStream.format("parquet")
            .partitionBy(*PARTITION_KEYS)
            .option("path", self._folder("table"))
        )

    def _state_settings(self) -> dict[str, str]:
        """Keep the session's shuffle partition count for this stateless query; it separates most table partitions."""
        return {}

    def _sink_settings(self) -> dict[str, str]:
        return unsorted_write_settings(self.spark) if self._regroups() else {}

    def _regroups(self) -> bool:
        return not Register(self.spark, self.data_dir, DOSES).filed_by_slice


class NationalPanel(StreamedAggregate):
    """State-month panel built from independently arriving dose, admission and death files."""

    name = "national_panel"
    columns = PANEL_COLUMNS
    keys = PANEL_KEYS

    def _aggregate(self) -> DataFrame:
        """Aggregate all three streams at once. Outcomes are held in the state store until their month has a dose."""
        outcomes = {
            "admissions": parse_admissions(self._arriving(ADMISSIONS)),
            "deaths": parse_deaths(self._arriving(DEATHS)),
        }
        return build_panel(self._doses(), outcomes, self.campaign)


class RollingWeekDoses(StreamedAggregate):
    """Timely and late dose counts per source state over a sliding seven-day window."""

    name = "rolling_week_doses"
    columns = {
        "source_state": "string",
        "first_day": "date",
        "last_day": "date",
        "timely_doses": "bigint",
        "late_doses": "bigint",
    }
    keys = ("source_state", "first_day")

    def _aggregate(self) -> DataFrame:
        return rolling_week_doses(self._doses())


class PersonStatus(StreamedAggregate):
    """Each person's dose count, first and last dose dates, and the state of the last dose."""

    name = "person_status"
    columns = {
        "co_paciente": "bigint",
        "doses": "bigint",
        "first_date": "date",
        "last_date": "date",
        "last_state": "string",
    }
    keys = ("co_paciente",)
    state_grows_with_records = True

    def _aggregate(self) -> DataFrame:
        return person_status(self._doses())


class DistinctVaccinations(StreamedTable):
    """Vaccinations deduplicated by person, date and source state, appended on first occurrence."""

    name = "distinct_vaccinations"
    columns = {"co_paciente": "bigint", "dose_date": "date", "source_state": "string"}
    state_grows_with_records = True

    def read(self) -> DataFrame:
        """Read all appended rows without further deduplication."""
        return self._log().read().drop("batch")

    def _writer(self) -> DataStreamWriter:
        """Deduplicate with an aggregation, because ``dropDuplicates`` would shuffle all duplicates to one task.

        In a streaming query, ``current_timestamp`` is the micro-batch timestamp and is stable across replays. A
        vaccination is therefore new if and only if its first-seen and last-seen timestamps are equal.
        """
        timestamped_df = filter_identified_doses(self._doses()).withColumn(
            "seen_at", current_timestamp()
        )
        flagged_df = timestamped_df.groupBy(*self.columns).agg(
            (F.min("seen_at") == F.max("seen_at")).alias("is_new")
        )
        return (
            flagged_df.filter("is_new")
            .writeStream.outputMode("update")
            .foreachBatch(self._log().append)
        )

    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self._folder("table"), self.columns)
