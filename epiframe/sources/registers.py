"""Read the raw registers and population tables, whether partitioned or unpartitioned."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, lru_cache
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from epiframe.sources.absent_columns import (
    fail_on_missing_columns,
    find_first_incomplete_file,
    build_sentinel_schema,
)
from epiframe.sources.errors import (
    InputError,
    MissingColumnError,
    MissingInputError,
    reporting_unreadable_files,
)
from epiframe.sources.filesystem import DataFile, FileSystem, join
from epiframe.sources.partitioned import PartitionedTable, Wanted
from epiframe.sources.schemas import Table

logger = logging.getLogger(__name__)

# A (source year, source state) partition: the unit in which registers arrive and prepared doses are stored.
type Slice = tuple[str, str]


@dataclass(frozen=True)
class Selection:
    """A filter on the year, state and month partition keys of the source data.

    ``None`` selects all values, and an empty collection selects none. Only the dose register is partitioned by month.
    """

    years: Collection[int | str] | None = None
    states: Collection[str] | None = None
    months: Collection[int | str] | None = None

    def __post_init__(self) -> None:
        if any(
            isinstance(values, int | str)
            for values in (self.years, self.states, self.months)
        ):
            raise TypeError(
                "Years, states and months are given as lists, even if there is only one"
            )

    def wanted(
        self, year_key: str, state_key: str | None = None, month_key: str | None = None
    ) -> Wanted:
        """Return the filter values as strings, keyed by the given partition column names."""
        filter_specs = [
            (year_key, self.years, 0),
            (state_key, self.states, 0),
            (month_key, self.months, 2),
        ]
        return {
            key: [str(value).zfill(width) for value in values]
            for key, values, width in filter_specs
            if key is not None and values is not None
        }


SELECT_ALL = Selection()


class Register:
    """A Parquet input table at ``<name>.parquet`` or ``<name>`` in a data directory, optionally partitioned."""

    def __init__(self, spark: SparkSession, data_dir: str, table: Table) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._table = table
        self._files = FileSystem(spark)

    @cached_property
    def path(self) -> str:
        """The table's path. Raises ``MissingInputError`` if the table does not exist."""
        candidates = [
            join(self._data_dir, f"{self._table.name}{suffix}")
            for suffix in (".parquet", "")
        ]
        for candidate in candidates:
            if self._files.exists(candidate):
                return candidate
        raise MissingInputError(
            f"No {self._table.name} table at {' or '.join(candidates)}"
        )

    @property
    def filed_by_slice(self) -> bool:
        """Whether the table is partitioned by year and state, so that each file holds a single (year, state) pair."""
        return {"ano", "uf"} <= set(self._layout.keys)

    def read(
        self, selection: Selection = SELECT_ALL, predicate: Column | None = None
    ) -> DataFrame:
        """Read the selected rows with the declared schema, skipping partitions that do not exist.

        Args:
            selection: The source partitions to read.
            predicate: An additional filter on the partition keys. Excluded partitions are neither validated nor read.

        Raises:
            MissingColumnError: If any selected file lacks a required column.
        """
        filters = self._wanted(selection)
        predicate = lit(True) if predicate is None else predicate
        paths = self._layout.covering_folders(filters)
        sample_file = next(filter(None, map(self._files.first_data_file, paths)), None)
        columns_to_drop = self._absent_optional_columns(sample_file, paths)
        if sample_file and sample_file.path != self.path:
            self._check_every_file(filters, predicate)
        return self._layout.read(filters).filter(predicate).drop(*columns_to_drop)

    def read_stream(self, batch_bytes: int) -> DataFrame:
        """Stream the table's files as they arrive, in micro-batches of about ``batch_bytes``.

        A file that lacks a required column fails any stream that uses the column, before its batch is committed.
        """
        sample_file = self._files.first_data_file(self.path)
        if sample_file and sample_file.path == self.path:
            raise InputError(
                f"{self.path} is a single file, but a stream needs a folder for files to land in"
            )
        reader = self._spark.readStream.schema(
            build_sentinel_schema(self._table.columns, self._required)
        )
        # By default Spark ignores files over a week older than the newest one, which could skip a copied backlog.
        stream_df = reader.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        ).parquet(self.path)
        return fail_on_missing_columns(stream_df, self._required).drop(
            *self._absent_optional_columns(sample_file, [self.path])
        )

    def slices(self, selection: Selection = SELECT_ALL) -> list[Slice]:
        """Return the selected (year, state) pairs present in the source data, sorted."""
        if not self.filed_by_slice:
            return sorted(
                map(
                    tuple, self.read(selection).select("ano", "uf").distinct().collect()
                )
            )
        get_year_and_state = itemgetter(*map(self._layout.keys.index, ("ano", "uf")))
        return sorted(
            set(map(get_year_and_state, self._layout.folders(self._wanted(selection))))
        )

    def fingerprints(self, selection: Selection = SELECT_ALL) -> dict[Slice, int]:
        """Hash each selected partition's file metadata to detect changes. Requires partitioning by year and state."""
        return self._layout.fingerprints(("ano", "uf"), self._wanted(selection))

    def report_absent_states(self, selection: Selection) -> list[str]:
        """Return the explicitly requested states that have no data, logging a warning if there are any."""
        if not selection.states:
            return []
        missing_states = sorted(
            set(selection.states) - {state for _, state in self.slices(selection)}
        )
        if missing_states:
            logger.warning(
                "No %s were delivered for %s",
                self._table.name,
                ", ".join(missing_states),
            )
        return missing_states

    @cached_property
    def _layout(self) -> PartitionedTable:
        """The table with its actual partition keys, if any, inferred from the path of a sample file."""
        sample_file = self._files.first_data_file(self.path)
        dir_names = (
            sample_file.path.removeprefix(self.path).split("/")[:-1]
            if sample_file
            else []
        )
        partition_keys = tuple(
            name.partition("=")[0] for name in dir_names if "=" in name
        )
        return PartitionedTable(
            self._spark, self.path, self._table.columns, partition_keys
        )

    def _wanted(self, selection: Selection) -> Wanted:
        filters = selection.wanted("ano", "uf", "mes")
        return {
            key: values
            for key, values in filters.items()
            if key in self._table.folder_keys
        }

    @property
    def _required(self) -> list[str]:
        """The columns that every file must contain."""
        exempt_columns = {
            *self._layout.keys,
            *self._table.nullable_if_absent,
            *self._table.dropped_if_absent,
        }
        return [name for name in self._table.columns if name not in exempt_columns]

    @reporting_unreadable_files()
    def _absent_optional_columns(
        self, sample_file: DataFile | None, paths: list[str]
    ) -> list[str]:
        """Return optional columns missing from every file in ``paths``. Raise if the sample lacks a required column."""
        if sample_file is None:
            return []
        source_columns = _read_column_names(self._spark, sample_file)
        if missing_columns := [
            name for name in self._required if name not in source_columns
        ]:
            raise self._lacking(sample_file.path, missing_columns)
        if sample_file.path != self.path and not source_columns.issuperset(
            self._table.dropped_if_absent
        ):
            reader = self._spark.read.options(
                mergeSchema=True, recursiveFileLookup=True
            )
            source_columns = {name.lower() for name in reader.parquet(*paths).columns}
        return [
            name for name in self._table.dropped_if_absent if name not in source_columns
        ]

    @reporting_unreadable_files()
    def _check_every_file(self, filters: Wanted, predicate: Column) -> None:
        # Filter on actual partition keys only: a file missing a filtered column would be excluded and skip validation.
        partition_filters = {
            key: values for key, values in filters.items() if key in self._layout.keys
        }
        sentinel_df = self._layout.read(
            partition_filters,
            build_sentinel_schema(self._table.columns, self._required),
        )
        if incomplete := find_first_incomplete_file(
            sentinel_df.filter(predicate) if self.filed_by_slice else sentinel_df,
            self._required,
        ):
            raise self._lacking(unquote(incomplete[0]), incomplete[1])

    def _lacking(self, file: str, columns: list[str]) -> MissingColumnError:
        return MissingColumnError(
            f"{file} lacks the {self._table.name} columns {', '.join(columns)}"
        )


@lru_cache(maxsize=256)
def _read_column_names(spark: SparkSession, file: DataFile) -> frozenset[str]:
    return frozenset(name.lower() for name in spark.read.parquet(file.path).columns)
