"""Row numbering, top-N selection and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from epiframe.sources.workspace import materialize

type Order = Sequence[Column | str]


def with_row_number(
    df: DataFrame, order_by: Order, within: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """Add a 1-based row number within each group.

    Each group is sorted in a single task, so use this only for reports whose size is bounded by their dimensions
    (states, months, ages, municipalities) rather than the record count. Otherwise use ``with_global_row_number``.
    """
    return df.withColumn(
        name, row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def with_global_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort and number all rows of a report. The size limit of ``with_row_number`` applies."""
    return with_row_number(df, order_by).orderBy("pos")


def quantile_bucket(num_buckets: int, order_by: Order) -> Column:
    """Return each row's 0-based quantile bucket. The size limit of ``with_row_number`` applies.

    Unlike ``ntile``, this distributes remainder rows evenly instead of assigning them to the first buckets.
    """
    window = Window.orderBy(*order_by)
    row_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return floor(num_buckets * (row_number().over(window) - 1) / row_count).cast("int")


def top_n_per_group(
    df: DataFrame, order_by: Order, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group with row numbers. Each task emits only its local top rows."""
    if within:
        return with_row_number(df, order_by, within).filter(col("pos") <= n)
    return with_global_rank(df.orderBy(*order_by).limit(n), order_by)


def with_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a 1-based ``pos`` to a DataFrame of any size by numbering range partitions separately and adding offsets."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )
    numbered = with_running_total(partitioned, lit(1), "block", order_by)
    return numbered.select(*df.columns, col("running_total").cast("int").alias("pos"))


def with_running_total(
    df: DataFrame,
    amount: Column,
    block_col: str,
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``amount`` without requiring a group to fit in one task.

    Each group is ordered by ``block_col``, then ``order_by``. Blocks are summed independently, and only the block
    totals are combined to compute each block's starting offset.
    """
    # A struct key makes the comparison null-safe and lets the join and the window share one shuffle.
    keyed = df.withColumn("block_key", struct(*within, block_col))
    group_window = Window.partitionBy(*(f"block_key.{key}" for key in within))
    offsets = (
        keyed.groupBy("block_key")
        .agg(F.sum(amount).alias("block_total"))
        .select(
            "block_key",
            (
                F.sum("block_total").over(
                    group_window.orderBy(f"block_key.{block_col}")
                )
                - col("block_total")
            ).alias("start"),
            F.sum("block_total").over(group_window).alias("group_total"),
        )
    )
    block_window = (
        Window.partitionBy("block_key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("start") + F.sum(amount).over(block_window)
    return keyed.join(offsets, "block_key").select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )
