"""Parquet tables written in numbered, atomically committed batches.

Each batch is written to its own folder and becomes visible once its commit file, a manifest of the table's current
parts, exists. An interrupted write leaves no commit, and the retry overwrites the folder. Concurrent writers are not
supported.

Recent parts are compacted into one once enough accumulate. An older part is included only when the newer parts total
at least half its size. This keeps the part count low and the cost of a batch roughly proportional to the data it
changes, regardless of table size. Compacted parts are retained in storage as table history.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
)

from epiframe.sources.filesystem import FileSystem, join
from epiframe.sources.schemas import Columns, to_ddl, empty_table

# Maps each key range to its parts as (folder, size in bytes), oldest first.
type _Parts = dict[str, list[tuple[str, int]]]


def range_bucket(key: str, width: int = 2**24, num_buckets: int = 64) -> Column:
    """Assign blocks of ``width`` consecutive key values round-robin to ``num_buckets`` key ranges."""
    return pmod(call_function("div", col(key), lit(width)), lit(num_buckets))


class BatchLog:
    """An append-only table with consecutive batch IDs starting at 0.

    Args:
        spark: The Spark session.
        path: Root folder of the table.
        columns: Column names and types.
        compact_every: Minimum number of parts per compaction.
        key_range: Low-cardinality integer expression that partitions the rows. Each partition is compacted separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        compact_every: int = 8,
        key_range: Column | None = None,
    ) -> None:
        self.path = path
        self._spark = spark
        self._columns = {**columns, "batch": "bigint"}
        self._compact_every = compact_every
        self._is_ranged = key_range is not None
        self._key_range = coalesce(lit(key_range), lit(0)).cast("string")
        self._files = FileSystem(spark)

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of committed batches, using binary search."""

        def is_uncommitted(batch_id: int) -> bool:
            return not self._files.exists(self._commit_file(batch_id))

        upper_bound = 1
        while not is_uncommitted(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_uncommitted
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit ``df`` as the given batch. Idempotent: replaying a committed batch leaves the table unchanged."""
        next_batch_id = self.next_batch()
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {batch_id} cannot be added to {self.path}, which lacks batch {batch_id - 1}"
            )
        if batch_id < next_batch_id:
            # Force evaluation so that a streaming query replaying this batch rebuilds its state.
            df.write.format("noop").mode("overwrite").save()
            return
        parts = self._parts()
        new_parts = self._write(
            df.withColumn("batch", lit(batch_id).cast("bigint")), f"batch={batch_id}"
        )
        parts |= {
            key_range: parts.get(key_range, []) + range_parts
            for key_range, range_parts in new_parts.items()
        }
        to_compact = {
            key_range: recent
            for key_range in new_parts
            if (recent := self._worth_folding(parts[key_range]))
        }
        if to_compact:
            for key_range, compacted in self._write(
                self._merged(to_compact), f"fold={batch_id}", compact=True
            ).items():
                parts[key_range][-len(to_compact[key_range]) :] = compacted
        self._files.write_text(self._commit_file(batch_id), json.dumps(parts))

    def read(self) -> DataFrame:
        """Read all committed rows, including their ``batch`` column."""
        return self._merged(self._parts())

    def _merged(self, parts: _Parts) -> DataFrame:
        return self._scan(
            [part for range_parts in parts.values() for part in range_parts]
        )

    def _scan(self, parts: list[tuple[str, int]]) -> DataFrame:
        if not parts:
            return empty_table(self._spark, self._columns)
        return self._spark.read.schema(to_ddl(self._columns)).parquet(
            *(join(self.path, folder) for folder, _ in parts)
        )

    def _write(self, df: DataFrame, name: str, compact: bool = False) -> _Parts:
        output_df = df.select(*self._columns, self._key_range.alias("key_range"))
        folder = join(self.path, name)
        if self._is_ranged:
            output_df = output_df.hint("rebalance", "key_range")
        elif compact:
            # Small files are read by one task per core, so without a rebalance each task writes another small file.
            output_df = output_df.hint("rebalance")
        output_df.write.option("partitionOverwriteMode", "static").parquet(
            folder, "overwrite", "key_range"
        )
        return {
            entry.removeprefix("key_range="): [
                (join(name, entry), self._files.size(join(folder, entry)))
            ]
            for entry in self._files.names(folder)
            if entry.startswith("key_range=")
        }

    def _worth_folding(self, parts: list[tuple[str, int]]) -> list[tuple[str, int]]:
        sizes = [size for _, size in parts]
        start_indices = range(len(parts) - self._compact_every + 1)
        return next(
            (
                parts[start:]
                for start in start_indices
                if sizes[start] <= 2 * sum(sizes[start + 1 :])
            ),
            [],
        )

    def _parts(self) -> _Parts:
        num_batches = self.next_batch()
        return (
            json.loads(self._files.read_text(self._commit_file(num_batches - 1)))
            if num_batches
            else {}
        )

    def _commit_file(self, batch_id: int) -> str:
        return join(self.path, "_commits", f"{batch_id}.json")


class UpsertTable(BatchLog):
    """A merge-on-read table with one row per key, including null keys, updated by upserts.

    An upsert writes only the changed rows. ``key_range`` must depend only on the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        **options,
    ) -> None:
        super().__init__(spark, path, columns, **options)
        self._keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key, as the given batch. Replays are idempotent."""
        self.append(df, batch_id)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key. If ``near`` is given, prune the scan to the key ranges of its rows."""
        parts = self._parts()
        if near is not None and len(parts) > 1:
            matching_ranges = {
                key_range
                for (key_range,) in near.select(self._key_range).distinct().collect()
            }
            parts = {
                key_range: range_parts
                for key_range, range_parts in parts.items()
                if key_range in matching_ranges
            }
        return self._merged(parts).drop("batch")

    def _merged(self, parts: _Parts) -> DataFrame:
        """Merge parts by deduplicating only the smaller, newer ones and anti-joining their keys out of the oldest."""
        base = self._scan([range_parts[0] for range_parts in parts.values()])
        updates = self._scan(
            [part for range_parts in parts.values() for part in range_parts[1:]]
        )
        values = struct(*(name for name in self._columns if name not in self._keys))
        latest = (
            updates.groupBy(*self._keys)
            .agg(max_by(values, "batch").alias("row"))
            .select(*self._keys, "row.*")
        )
        join_condition = [base[key].eqNullSafe(updates[key]) for key in self._keys]
        return base.join(updates, join_condition, "left_anti").unionByName(latest)
