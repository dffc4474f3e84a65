"""Approximate reports built from sketches whose size is bounded regardless of the register's size."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    nullif,
    trim,
    upper,
)

from epiframe.functions.dates import seconds_since
from epiframe.functions.ratios import safe_divide
from epiframe.operators.skew import sketch_by

# HyperLogLog with 2^14 registers: at most about 16 KB per sketch, and a standard error of 0.8%.
_PEOPLE_SKETCH_PRECISION = 14

# A KLL sketch of this size has a rank error within 0.04% at 99% confidence, and is exact up to this many values.
_DELAY_SKETCH_SIZE = 8192

# Tracking this many lots keeps the frequent-items sketch's count error below 0.04% of all doses.
_MAX_TRACKED_LOTS = 10_000


def people_sketches(doses: DataFrame) -> DataFrame:
    """Count dose records with a patient ID and build an HLL sketch of those IDs per non-null state and period."""
    return sketch_by(
        doses.dropna(subset=["state", "period"]),
        keys=["state", "period"],
        value="co_paciente",
        build=lambda patient_id: hll_sketch_agg(patient_id, _PEOPLE_SKETCH_PRECISION),
        merge=hll_union_agg,
    ).withColumnRenamed("count", "doses")


def estimate_people(sketches: DataFrame) -> DataFrame:
    """Sum doses and estimate distinct patients from sketches per state and period, per state, per period and overall.

    Filter the sketches first to get results for any combination of states and months.
    """
    level = get(
        lit(["state_period", "state", "period", "country"]), grouping_id().cast("int")
    )
    return (
        sketches.cube("state", "period")
        .agg(
            level.alias("level"),
            F.sum("doses").alias("doses"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
        .select(
            "level",
            "state",
            "period",
            "doses",
            least("people", "doses").alias("people"),
        )
    )


def delay_percentiles(
    doses: DataFrame, percentiles: Iterable[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate entry delay percentiles per source state, in seconds from the start of the dose date.

    Each estimate is an observed value. The sketch is randomised, so results for large states vary between runs.
    """
    state_sketches = sketch_by(
        doses.withColumn("delay", seconds_since(col("dose_date"), col("entered_at"))),
        keys=["source_state"],
        value="delay",
        build=lambda delay: kll_sketch_agg_bigint(delay, _DELAY_SKETCH_SIZE),
        merge=kll_merge_agg_bigint,
    )
    estimates = (
        kll_sketch_get_quantile_bigint("sketch", lit(p / 100)).alias(f"p{p}")
        for p in percentiles
    )
    return state_sketches.select(
        "source_state", col("count").alias("doses"), *estimates
    )


def frequent_lots(doses: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the lots estimated to account for at least ``min_share`` of the doses with a lot code.

    Codes are trimmed and uppercased. Typos make their cardinality too high for exact counting. The sketch never
    underestimates a count, so there are no false negatives.
    """
    max_tracked = lit(_MAX_TRACKED_LOTS)
    lot_sketch = sketch_by(
        doses.withColumn("lot", nullif(upper(trim("lot")), lit(""))),
        keys=[],
        value="lot",
        build=lambda lot: call_function("approx_top_k_accumulate", lot, max_tracked),
        merge=lambda sketch: call_function("approx_top_k_combine", sketch, max_tracked),
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * math.ceil(1 / min_share))
    )
    estimates = lot_sketch.select(
        inline(candidates).alias("lot", "doses"), col("count").alias("total_doses")
    )
    return estimates.filter(
        isnotnull("lot") & (safe_divide("doses", "total_doses") >= min_share)
    )
