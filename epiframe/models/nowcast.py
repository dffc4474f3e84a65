"""Nowcast of final dose counts for recent days that are incomplete because of reporting delays."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    datediff,
    explode,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile,
    sequence,
    to_date,
    when,
    xxhash64,
)

from epiframe.operators.aggregation import count_by, count_tables_by, total
from epiframe.reports.quality import entry_delay_days
from epiframe.sources.workspace import materialize

# Weight of the national prior. A state's own delay distribution dominates once it is based on more doses than this.
_PRIOR_DOSES = 100

_ENTRY_KEYS = ["source_state", "dose_date", "entered_at", "co_documento"]


def nowcast_doses(doses: DataFrame, cutoff_date: date, days: int = 30) -> DataFrame:
    """Estimate each source state's final counts for the ``days`` before ``cutoff_date``, as of the start of that day.

    ``reported`` counts doses entered before the cutoff. ``estimate`` adds the expected late arrivals, based on the
    historical completeness at the same lag, using all delays observed so far. ``final_doses`` is the current count,
    included for comparison. Days with no reported doses are excluded.

    Rows with the same record ID, dose date and entry time are duplicates of one entry. They all count as doses, but
    the model is fitted on deduplicated entries and scales late entries by the state's median rows per entry. If the
    register has no usable record IDs, each row is treated as a separate entry.
    """
    triangle = materialize(_count_entries_by_delay(doses, cutoff_date))
    reported = triangle.dropna(subset="delay")
    row_count = col("entries") * col("copies")
    is_reported = isnotnull("delay")
    recent_counts = (
        triangle.filter(col("waited") < days)
        .groupBy("source_state", "dose_date", "waited")
        .agg(
            total(when(is_reported, row_count)).alias("reported"),
            total(when(is_reported, col("entries"))).alias("entries"),
            total(row_count).alias("final_doses"),
        )
        .filter(col("reported") > 0)
    )
    median_copies = reported.groupBy("source_state").agg(
        percentile("copies", 0.5, col("entries")).alias("copies")
    )
    estimate = col("reported") + row_count * expm1(
        -coalesce("log_share_arrived", lit(0.0))
    )
    return (
        recent_counts.join(median_copies, "source_state")
        .join(_estimate_completeness(reported), ["source_state", "waited"], "left")
        .select(
            "source_state",
            "dose_date",
            "reported",
            "final_doses",
            estimate.alias("estimate"),
        )
    )


def _count_entries_by_delay(doses: DataFrame, cutoff_date: date) -> DataFrame:
    """Count entries by state, dose date, ``copies`` and ``delay``, which is null if entered on or after the cutoff."""
    past_doses = doses.filter(
        (col("dose_date") < cutoff_date) & col("entered_at").isNotNull()
    )
    was_reported = to_date("entered_at") < cutoff_date
    if _has_usable_record_ids(past_doses.filter(was_reported)):
        entries = count_by(past_doses, _ENTRY_KEYS, "copies")
    else:
        entries = past_doses.withColumn("copies", lit(1))
    observed_delay = when(was_reported, greatest(entry_delay_days(), lit(0)))
    counts = count_by(
        entries,
        ["source_state", "dose_date", "copies", observed_delay.alias("delay")],
        "entries",
    )
    return counts.withColumn("waited", datediff(lit(cutoff_date), "dose_date") - 1)


def _has_usable_record_ids(doses: DataFrame) -> bool:
    """Check whether record IDs distinguish entries, since an export may fill the column with a placeholder."""
    if "co_documento" not in doses.columns:
        return False
    num_ids, num_entries = doses.agg(
        *map(approx_count_distinct, ["co_documento", xxhash64(*_ENTRY_KEYS)])
    ).first()
    return 2 * num_ids > num_entries


def _estimate_completeness(reported: DataFrame) -> DataFrame:
    """Estimate the log of the cumulative share of entries reported, by source state and lag in days (``waited``).

    Recent dates are right-truncated, so a plain histogram would underestimate delays. The chain ladder method avoids
    this bias: each delay is compared only with entries reported within that delay and observable for at least as long.
    """
    sources = {
        "arrived": reported.withColumnsRenamed({"delay": "day", "entries": "arrived"}),
        "too_recent": reported.withColumn("day", col("waited") + 1).withColumnRenamed(
            "entries", "too_recent"
        ),
    }
    max_delay = reported.agg(F.max("delay")).first()[0] or 0
    states = reported.select("source_state").distinct()
    delay_grid = states.withColumn("day", explode(sequence(lit(0), lit(max_delay))))
    state_window = Window.partitionBy("source_state").orderBy("day")
    national_window = Window.partitionBy("day")
    national_share = F.sum("arrived").over(national_window) / (
        F.sum("comparable").over(national_window) + 1
    )
    state_share = (col("arrived") + _PRIOR_DOSES * national_share) / (
        col("comparable") + _PRIOR_DOSES
    )
    following_window = state_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        count_tables_by(sources, ["source_state", "day"], including=delay_grid)
        .withColumn(
            "comparable", F.sum(col("arrived") - col("too_recent")).over(state_window)
        )
        .withColumn("log_share_earlier", log1p(-state_share))
        .withColumn(
            "log_share_arrived", F.sum("log_share_earlier").over(following_window)
        )
        .select("source_state", col("day").alias("waited"), "log_share_arrived")
    )
