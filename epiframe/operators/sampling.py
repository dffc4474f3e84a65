"""Deterministic stratified sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from epiframe.operators.aggregation import count_by
from epiframe.operators.ordering import with_running_total
from epiframe.operators.skew import broadcast_if_small
from epiframe.sources.workspace import materialize

_BLOCKS_PER_STRATUM = 256
_MAX_REPEATS_PER_CHUNK = 10_000
_BLOCK_KEYS = ["stratum_key", "block"]


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``k = ceil(n / one_in)`` of each stratum's ``n`` rows without replacement, with ``weight = n / k``.

    Uses circular systematic sampling: each stratum is ordered by row hash and sampled at a fixed interval from a
    random start, giving an inclusion probability of ``k / n``. The first pass counts rows per hash block to find the
    few blocks that contain sampled positions. The second pass filters out all other rows during the scan.

    Duplicate rows are adjacent, so the interval is the expected number of copies per row. It is 1 when duplicates are
    rare; a heavily duplicated stratum reads more blocks, and duplicates are sampled proportionally. The sample
    depends on the row values and the seed, not on file layout or partitioning.
    """
    columns = df.columns
    row_hash = xxhash64(lit(seed), *columns)
    keys = {
        "stratum_key": struct(*strata),
        "block": pmod(row_hash, lit(_BLOCKS_PER_STRATUM)),
    }
    blocks = materialize(
        _select_sampled_blocks(
            count_by(df.withColumns(keys), _BLOCK_KEYS, "rows"), one_in, seed
        )
    )

    candidate_rows = df.withColumns(keys).join(
        broadcast_if_small(blocks), _BLOCK_KEYS, "left_semi"
    )
    distinct_rows = materialize(
        count_by(candidate_rows, columns, "copies")
    ).withColumns(keys)
    cumulative_counts = with_running_total(
        distinct_rows.withColumn("part", shiftright(row_hash, 56)),
        col("copies"),
        "part",
        [row_hash, *columns],
        _BLOCK_KEYS,
    )
    end_offset = col("rows_before") + col("running_total")
    draw_counts = cumulative_counts.join(
        broadcast_if_small(blocks), _BLOCK_KEYS
    ).select(
        *columns,
        (col("stratum_rows") / col("draws")).alias("weight"),
        _draws_in_range(end_offset - col("copies"), end_offset).alias("times"),
    )
    return _repeat_rows(draw_counts.filter(col("times") > 0), "times")


def _select_sampled_blocks(
    block_counts: DataFrame, one_in: int, seed: int
) -> DataFrame:
    """Return the blocks that contain a sampled position, with their row offset and stratum's sampling parameters."""
    stratum_window = Window.partitionBy("stratum_key")
    stratum_size = col("stratum_rows")
    # Duplicates hash to the same block, so the variance-to-mean ratio of block sizes estimates the copies per row.
    copies_per_row = (
        F.sum(F.pow("rows", 2)).over(stratum_window) / stratum_size
        - stratum_size / _BLOCKS_PER_STRATUM
    )
    step = least(
        greatest(F.round(copies_per_row).cast("long"), lit(1)),
        _integer_divide(stratum_size, col("draws")),
    )
    return (
        block_counts.withColumn("stratum_rows", F.sum("rows").over(stratum_window))
        .withColumn(
            "rows_before",
            F.sum("rows").over(stratum_window.orderBy("block")) - col("rows"),
        )
        .withColumn("draws", _integer_divide(stratum_size + (one_in - 1), lit(one_in)))
        .withColumns(
            {
                "step": step,
                "first_draw": pmod(xxhash64(lit(seed), "stratum_key"), stratum_size),
            }
        )
        .filter(
            _draws_in_range(col("rows_before"), col("rows_before") + col("rows")) > 0
        )
    )


def _draws_in_range(start: Column, end: Column) -> Column:
    """Count sampled positions in ``[start, end)``, including those that wrap around the end of the stratum."""

    def count_before(position: Column) -> Column:
        steps = _integer_divide(
            position - col("first_draw") + col("step") - 1, col("step")
        )
        return least(greatest(steps, lit(0)), "draws")

    num_rows = col("stratum_rows")
    return (
        count_before(end)
        - count_before(start)
        + count_before(end + num_rows)
        - count_before(start + num_rows)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in column ``times``. Large counts are chunked and repartitioned to avoid skew."""
    columns = [name for name in df.columns if name != times]
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    chunk_start = col("first_copy")
    return (
        df.withColumn(
            "first_copy", explode(sequence(lit(1), times, lit(_MAX_REPEATS_PER_CHUNK)))
        )
        .repartition(num_partitions, *columns, chunk_start)
        .select(
            *columns,
            explode(
                sequence(
                    chunk_start,
                    least(times, chunk_start + (_MAX_REPEATS_PER_CHUNK - 1)),
                )
            ),
        )
        .select(*columns)
    )
