"""List, read and overwrite individual partitions of tables with a Hive-style ``key=value`` layout."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import StructType

from epiframe.session import changed_settings
from epiframe.sources.filesystem import FileSystem, join
from epiframe.sources.schemas import Columns, to_ddl, empty_table

# Allowed values by column, usually a partition key. Columns that are not listed are not filtered.
type Wanted = Mapping[str, Collection[str]]

# Predicate on a partition's key values that returns whether the partition is in a write's overwrite scope.
type Covers = Callable[..., bool]

# Spark writes empty strings to this partition and reads them back as null. Partition values are never null here.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Directory in which a streaming file sink logs its committed files.
_STREAM_METADATA_DIR = "_spark_metadata"

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def unsorted_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that let a task keep one writer open per output partition instead of sorting by partition.

    A rebalance bounds a task's compressed size, not its row count. A sort buffers those rows uncompressed, whereas each
    writer buffers at most one encoded row group. Use this for rebalanced data, where each task writes few partitions:
    a task that reaches the writer limit sorts its remaining rows. A limit already set on the session is preserved.
    """
    return {
        _MAX_CONCURRENT_WRITERS_KEY: spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, "32")
    }


@dataclass(frozen=True)
class PartitionedTable:
    """A table with a declared schema, partitioned by string keys. Rows within each file are sorted by ``order``."""

    spark: SparkSession
    path: str
    columns: Columns
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    file_format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def folders(
        self, filters: Wanted | None = None, depth: int | None = None
    ) -> dict[tuple[str, ...], str]:
        """Return matching partition paths by key values, down to ``depth`` keys. Pruned paths are not traversed."""
        fs, filters = FileSystem(self.spark), filters or {}
        partition_paths = {(): self.path} if fs.exists(self.path) else {}
        for key in self.keys[:depth]:
            partition_paths = {
                (*values, _parse_partition_value(name)): join(parent_dir, name)
                for values, parent_dir in partition_paths.items()
                for name in fs.names(parent_dir)
                if name.startswith(f"{key}=")
                and (key not in filters or _parse_partition_value(name) in filters[key])
            }
        return partition_paths

    def covering_folders(self, filters: Wanted) -> list[str]:
        """Return the fewest directories that contain exactly the matching partitions."""
        depth = max(
            (level for level, key in enumerate(self.keys, start=1) if key in filters),
            default=0,
        )
        return list(self.folders(filters, depth).values())

    def read(
        self, filters: Wanted | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read rows matching ``filters``, with partition pruning. A missing partition or table yields no rows."""
        filters = filters or {}
        paths = self.covering_folders(filters)
        if (
            paths
            and paths != [self.path]
            and FileSystem(self.spark).exists(join(self.path, _STREAM_METADATA_DIR))
        ):
            paths = self._committed_files(filters)
        if not paths:
            return empty_table(self.spark, self.columns)
        reader = self.spark.read.format(self.file_format).options(**self.read_options)
        reader = reader.schema(schema or to_ddl(self.columns))
        if self.keys:
            rows = (
                reader.option("basePath", self.path)
                .load(paths)
                .fillna("", list(self.keys))
                .select(*self.columns)
            )
        else:
            rows = reader.load(paths)
        for column, values in filters.items():
            if column not in self.keys:
                rows = rows.filter(col(column).isin(list(values)))
        return rows

    def fingerprints(
        self, group_keys: Sequence[str], filters: Wanted | None = None
    ) -> dict[tuple[str, ...], int]:
        """Hash file paths, sizes and modification times, grouped by ``group_keys``, without opening any file."""
        metadata_columns = {
            "path": "string",
            "modificationTime": "timestamp",
            "length": "bigint",
        }
        columns = {
            **metadata_columns,
            "content": "binary",
            **dict.fromkeys(self.keys, "string"),
        }
        file_table = replace(self, columns=columns, file_format="binaryFile")
        fingerprints_df = (
            file_table.read(filters)
            .groupBy(*group_keys)
            .agg(bit_xor(xxhash64(*metadata_columns)))
        )
        return {
            tuple(values): fingerprint
            for *values, fingerprint in fingerprints_df.collect()
        }

    def replace(
        self, rows: DataFrame, covers: Covers | None = None, regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows``. They change only after all new files are written.

        Args:
            rows: The new data for those partitions.
            covers: Predicate for the overwrite scope. An existing partition that matches but receives no rows is
                overwritten with a zero-row file, so it does not retain stale data.
            regroup: Rebalance by partition key first to produce fewer, larger files. Spark splits a partition that
                is too large for one task. Disable this if the rows come from a table with the same partitioning.
        """
        fs = FileSystem(self.spark)
        target_paths = (
            [path for values, path in self.folders().items() if covers(*values)]
            if covers
            else []
        )
        previous_files = {path: fs.first_data_file(path) for path in target_paths}
        self._write(rows, self.path, depth=0, overwrite="dynamic", regroup=regroup)
        for path, previous_file in previous_files.items():
            if previous_file and fs.exists(previous_file.path):
                self._write(
                    rows.limit(0),
                    path,
                    depth=len(self.keys),
                    overwrite="static",
                    regroup=False,
                )

    def start_over(self, partition_value: str, rows: DataFrame) -> None:
        """Overwrite an entire top-level partition with ``rows``, which must all belong to that partition."""
        path = self.folders({self.keys[0]: [partition_value]}, depth=1).get(
            (partition_value,)
        )
        if path is None:
            self.replace(rows)
        else:
            self._write(rows, path, depth=1, overwrite="static", regroup=True)

    def _committed_files(self, filters: Wanted) -> list[str]:
        """Return matching files committed by a streaming sink, whose directories may also hold uncommitted files."""

        def matches_filters(file_path: str) -> bool:
            values = map(
                _parse_partition_value, file_path.split("/")[-1 - len(self.keys) : -1]
            )
            return all(
                value in filters.get(key, [value])
                for key, value in zip(self.keys, values)
            )

        return list(filter(matches_filters, map(unquote, self.read().inputFiles())))

    def _write(
        self, rows: DataFrame, path: str, depth: int, overwrite: str, regroup: bool
    ) -> None:
        partition_keys = self.keys[depth:]
        rows = rows.select(*self.columns).drop(*self.keys[:depth])
        if regroup:
            rows = rows.hint("rebalance", *partition_keys)
        if self.order:
            rows = rows.sortWithinPartitions(*partition_keys, *self.order)
        writer = rows.write.format(self.file_format).options(
            **self.write_options, partitionOverwriteMode=overwrite
        )
        with changed_settings(
            self.spark,
            unsorted_write_settings(self.spark) if regroup and not self.order else {},
        ):
            writer.mode("overwrite").partitionBy(*partition_keys).save(path)


def _parse_partition_value(name: str) -> str:
    value = name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
