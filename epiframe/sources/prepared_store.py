"""Parquet store for prepared doses, partitioned by source year and source state."""

import json
from collections.abc import Iterable, Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from epiframe.campaign import Campaign
from epiframe.functions.text import any_of
from epiframe.operators.preparation import PREPARED_COLUMNS
from epiframe.sources.errors import InputError, MissingInputError
from epiframe.sources.filesystem import FileSystem, join
from epiframe.sources.partitioned import Covers, PartitionedTable, Wanted
from epiframe.sources.registers import SELECT_ALL, Selection, Slice
from epiframe.sources.workspace import JobStateStore, check_definition

PARTITION_KEYS = ("source_year", "source_state")


def is_in_partitions(
    partitions: Iterable[Slice], keys: tuple[str, str] = PARTITION_KEYS
) -> Column:
    """Build a filter for the given partitions that supports partition pruning and Parquet predicate pushdown."""
    return any_of(
        (col(keys[0]) == year)
        & col(keys[1]).isin([state for _, state in year_partitions])
        for year, year_partitions in groupby(sorted(partitions), key=itemgetter(0))
    )


class PreparedStore:
    """The prepared doses in an output directory. A store that does not exist yet reads as empty.

    Batch jobs write to ``prepared_doses``. If that path does not exist and the prepared doses stream has run, the store
    falls back to the streaming table. That table is read in the same way, but only the stream can write to it.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._files = FileSystem(spark)
        batch_path = join(output_dir, "prepared_doses")
        stream_path = join(output_dir, "streams", "prepared_doses", "table")
        self.is_streamed = not self._files.exists(batch_path) and self._files.exists(
            stream_path
        )
        self.path = stream_path if self.is_streamed else batch_path
        self._table = PartitionedTable(
            spark, self.path, PREPARED_COLUMNS, PARTITION_KEYS
        )

    def require(self, campaign: Campaign) -> None:
        """Raise unless the store exists and is compatible with the campaign's dose definition."""
        if not self._files.exists(self.path):
            raise MissingInputError(f"There is no prepared store at {self.path}")
        check_definition(self._table.spark, self.path, campaign.dose_definition)

    def slices(self, selection: Selection = SELECT_ALL) -> list[Slice]:
        """List the selected partitions in the store, using directory names only."""
        return list(self._table.folders(_wanted(selection)))

    def read(self, selection: Selection = SELECT_ALL) -> DataFrame:
        """Read the selected partitions into one DataFrame."""
        return self._table.read(_wanted(selection))

    def write(
        self, prepared_df: DataFrame, covers: Covers | None = None, regroup: bool = True
    ) -> None:
        """Overwrite the partitions in ``prepared_df`` or matched by ``covers``; see ``PartitionedTable.replace``."""
        if self.is_streamed:
            raise InputError(
                f"{self.path} is kept by a stream. Run the stream, or use another output folder"
            )
        self._table.replace(prepared_df, covers, regroup)

    def changed_since_noted(
        self, source_fingerprints: Mapping[Slice, int]
    ) -> list[Slice]:
        """Return the given partitions whose source or stored fingerprints differ from those last recorded."""
        recorded = self._noted()
        stored = self._table.fingerprints(PARTITION_KEYS)
        return [
            key
            for key, source in source_fingerprints.items()
            if recorded.get(key) != [source, stored.get(key)]
        ]

    def note_current(self, source_fingerprints: Mapping[Slice, int]) -> None:
        """Mark the given partitions as up to date by recording their source and current stored fingerprints."""
        stored = self._table.fingerprints(PARTITION_KEYS)
        recorded = self._noted() | {
            key: [source, stored.get(key)]
            for key, source in source_fingerprints.items()
        }
        self._notebook().add(json.dumps(list(recorded.items())))

    def _noted(self) -> dict[Slice, list[int | None]]:
        return {
            tuple(key): fingerprints
            for key, fingerprints in json.loads(self._notebook().latest() or "[]")
        }

    def _notebook(self) -> JobStateStore:
        return JobStateStore(self._table.spark, join(self.path, "_deliveries"))


def _wanted(selection: Selection) -> Wanted:
    if selection.months is not None:
        raise ValueError(
            "A stored slice holds a whole year, so the store cannot be used with a selection of months"
        )
    return selection.wanted(*PARTITION_KEYS)
