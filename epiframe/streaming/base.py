"""Base classes for streaming tables, providing the file source, checkpointing and a restart-safe sink."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.operators.preparation import campaign_doses
from epiframe.session import changed_settings
from epiframe.sources.batch_tables import UpsertTable, range_bucket
from epiframe.sources.filesystem import join
from epiframe.sources.registers import Register
from epiframe.sources.schemas import DOSES, Columns, Table
from epiframe.sources.workspace import pin_definition

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 4

# Defaults for state that grows with the record count. Session settings take precedence.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamedTable(ABC):
    """A table in ``<output_dir>/streams/<name>`` that is updated as files arrive in a data directory.

    The checkpoint is stored next to the table. A stream that is stopped or loses executors at any point resumes from
    it with exactly-once semantics. There is no watermark, because records can arrive many months late and must all
    be counted.

    Attributes:
        spark: The Spark session to run in.
        data_dir: The input directory. Each register in it is an append-only directory of Parquet files.
        output_dir: A directory on storage shared by all executors.
        campaign: The period, vaccine and diagnoses of interest.
        batch_bytes: The approximate number of bytes read from each register per micro-batch.
        state_partitions: The number of state store partitions, fixed at the first start. Defaults to a few for small
            state, or to the session's shuffle partition count if the state grows with the record count.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    campaign: Campaign = INFLUENZA
    batch_bytes: int = 256 * 2**30
    state_partitions: int | None = None

    name: ClassVar[str]
    state_grows_with_records: ClassVar[bool] = False

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the stream. Without a trigger interval such as ``"5 minutes"``, it stops once caught up."""
        writer = self._writer().option("checkpointLocation", self._folder("checkpoint"))
        definition = f"{self.campaign.dose_definition}, with diagnoses {sorted(self.campaign.diagnoses)}"
        pin_definition(self.spark, self._folder(), definition)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # The query copies the session settings at startup, so they can be restored afterwards.
        with changed_settings(self.spark, self._state_settings()):
            return writer.start()

    def run(self, every: str | None = None) -> None:
        """Start or resume the stream and block until it terminates.

        A file sink reads the caller's session settings on every micro-batch, so the sink settings stay applied for
        the duration of this call. When ``start`` is called directly, the sink uses the session's current settings.
        """
        with changed_settings(self.spark, self._sink_settings()):
            self.start(every).awaitTermination()

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self.run()

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer with its sink configured."""

    def _state_settings(self) -> dict[str, str]:
        if not self.state_grows_with_records:
            return {
                _SHUFFLE_PARTITIONS_KEY: str(
                    self.state_partitions or _SMALL_STATE_PARTITIONS
                )
            }
        settings = {
            key: self.spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_SETTINGS.items()
        }
        return settings | {
            _SHUFFLE_PARTITIONS_KEY: str(
                self.state_partitions or self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            )
        }

    def _sink_settings(self) -> dict[str, str]:
        return {}

    def _folder(self, *parts: str) -> str:
        return join(self.output_dir, "streams", self.name, *parts)

    def _arriving(self, table: Table) -> DataFrame:
        return Register(self.spark, self.data_dir, table).read_stream(self.batch_bytes)

    def _doses(self) -> DataFrame:
        return campaign_doses(self._arriving(DOSES), self.campaign)


class StreamedAggregate(StreamedTable):
    """A streaming table with one row per key, into which each micro-batch upserts its changed rows.

    A table that grows with the record count is range-partitioned by its first key, which must then be numeric.
    """

    columns: ClassVar[Columns]
    keys: ClassVar[tuple[str, ...]]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table().read()

    @abstractmethod
    def _aggregate(self) -> DataFrame:
        """Build the streaming aggregation."""

    def _writer(self) -> DataStreamWriter:
        return (
            self._aggregate()
            .writeStream.outputMode("update")
            .foreachBatch(self._table().upsert)
        )

    def _table(self) -> UpsertTable:
        key_range = (
            range_bucket(self.keys[0]) if self.state_grows_with_records else None
        )
        return UpsertTable(
            self.spark,
            self._folder("table"),
            self.columns,
            self.keys,
            key_range=key_range,
        )
