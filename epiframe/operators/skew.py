"""Joins and sketch aggregations that handle heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

_SALTS = 1024
_BROADCAST_BYTES = 4 * 2**20


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = _BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is at most ``max_bytes``; otherwise return it unchanged.

    Records are joined to code lists on their most skewed columns, so those joins should not fall back to a shuffle
    just because a cluster has automatic broadcast joins disabled.
    """
    estimated_bytes = int(
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return broadcast(lookup_df) if estimated_bytes <= max_bytes else lookup_df


def with_matched_code(
    df: DataFrame, code_col: str, codes_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the row's code if it is in ``codes_df`` (a single column of unique codes), otherwise null."""
    return df.join(
        broadcast_if_small(codes_df.toDF(output_col)),
        col(code_col) == col(output_col),
        "left",
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table that may be too large to broadcast, salting the join key to mitigate skew.

    Each key's rows are split into salt buckets by a hash of ``spread_by``. A lookup row is replicated only for the
    salts that occur, so a rare key needs one copy and a hot key up to ``_SALTS``.

    Args:
        df: The rows to enrich or filter. It is scanned twice, so it should be materialised.
        lookup_df: The lookup table, with at most one row per key.
        key: The join key, present in both DataFrames. Null keys never match.
        spread_by: A column of ``df`` with high cardinality within a hot key.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(_SALTS)))
    salted_lookup_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def sketch_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    build: Callable[[Column], Column],
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Return the ``count`` and a ``sketch`` of the non-null values per key. Keys with only null values are omitted.

    Every task of a large scan produces a sketch of many kilobytes per key. These are merged in two stages, so that
    no single task has to read all the sketches for a key.

    Args:
        df: The input records.
        keys: The columns to group by. If empty, the result has at most one row.
        value: The column to summarise.
        build: The aggregate function that builds a sketch from values.
        merge: The aggregate function that merges sketches.
    """
    partials = (
        df.groupBy(*keys, pmod(spark_partition_id(), lit(_SALTS)))
        .agg(count(value).alias("count"), build(col(value)).alias("sketch"))
        .filter(col("count") > 0)
    )
    # Without a grouping expression Spark would try to merge even when there are no sketches, and fail.
    merged = partials.groupBy(*keys, lit("all")).agg(
        F.sum("count").alias("count"), merge(partials.sketch).alias("sketch")
    )
    return merged.select(*keys, "count", "sketch")
