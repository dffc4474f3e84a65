"""A seasonal forecast of each state's weekly admissions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    every,
    lit,
    percentile,
    some,
    when,
    year,
    zeroifnull,
)

from epiframe.campaign import Campaign
from epiframe.functions.dates import week_start
from epiframe.functions.ratios import safe_divide
from epiframe.operators.aggregation import count_by, join_counts
from epiframe.operators.outcomes import filter_dated_cases
from epiframe.operators.preparation import with_region
from epiframe.reports.hospital import weekly_admissions
from epiframe.sources.workspace import materialize

_WEEKS_PER_YEAR = 52
_LEVEL_WEEKS = 4

# Weight of a state's own recent mean in its level. The rest goes to its historical share of the region's recent total.
_OWN_WEIGHT = 0.3

# Shrinkage strength: above this many admissions, an area's own growth last year outweighs that of its parent area.
_PRIOR_ADMISSIONS = 30

# Seasons shift by a few weeks from year to year, so last year's growth is damped.
_DAMPING = 0.8


def forecast_admissions(
    admissions: DataFrame,
    states: DataFrame,
    campaign: Campaign,
    first_week: date,
    weeks: int = 4,
) -> DataFrame:
    """Forecast ``weeks`` weeks starting at ``first_week`` (a Sunday), using only admissions dated before it.

    ``forecast`` is the state's current level scaled by the growth over the same weeks last year. Both level and growth
    use regional data, since seasonal timing differs by region. For comparison, ``baseline`` is the state's weekly mean
    over the last four weeks and ``actual`` is the observed count.

    Weeks before a state's first record, or in a year whose extract is missing or undated, are treated as missing rather
    than zero. Growth is estimated only from states with complete data for those weeks last year; if there are none,
    the forecast falls back to the baseline. Rows that are identical in every column are deduplicated for training.
    """
    if first_week.isoweekday() != 7 or not 0 < weeks < _WEEKS_PER_YEAR:
        raise ValueError("A forecast starts on a Sunday and covers less than a year")
    year_before = first_week - timedelta(weeks=_WEEKS_PER_YEAR)
    lookback = timedelta(weeks=_LEVEL_WEEKS)
    last_week = first_week + timedelta(weeks=weeks - 1)
    counts = weekly_admissions(
        admissions, states, campaign.diagnoses, year_before - lookback, last_week
    )
    past_admissions = admissions.filter(col("event_date") < first_week)
    history = _with_known_counts(with_region(counts, states), past_admissions, campaign)

    state_window = Window.partitionBy("state")
    week = col("week_start")
    known = col("known")
    last_year_window = state_window.orderBy(week).rowsBetween(
        -_WEEKS_PER_YEAR - 1, -_WEEKS_PER_YEAR + 1
    )

    def weekly_mean(count: Column, start: date, end: date) -> Column:
        return avg(when((week >= start) & (week < end), count)).over(state_window)

    # Compute regional shares only over weeks with data for every state in the region that is still reporting.
    is_complete_week = every(known.isNotNull() | (col("recent") == 0)).over(
        Window.partitionBy("region", week)
    )
    history = history.withColumn(
        "recent", zeroifnull(weekly_mean(known, first_week - lookback, first_week))
    )
    features = history.withColumn("comparable", when(is_complete_week, known)).select(
        "state",
        "region",
        week,
        col("admissions").alias("actual"),
        weekly_mean(col("admissions"), first_week - lookback, first_week).alias(
            "baseline"
        ),
        "recent",
        weekly_mean(col("comparable"), year_before, first_week).alias("usual"),
        every(known.isNotNull() | (week > year_before + timedelta(weeks=weeks)))
        .over(state_window)
        .alias("observed_then"),
        weekly_mean(known, year_before - lookback, year_before).alias("recent_then"),
        avg(known).over(last_year_window).alias("ahead_then"),
    )
    any_observed = some("observed_then").over(Window.partitionBy(week))
    forecast = when(any_observed, _baseline_level() * _growth_factor()).otherwise(
        col("baseline")
    )
    return features.filter(week >= first_week).select(
        "state", week, "actual", "baseline", forecast.alias("forecast")
    )


def _with_known_counts(
    weeks: DataFrame, admissions: DataFrame, campaign: Campaign
) -> DataFrame:
    """Add ``known``: the week's distinct row count times the state's median copies per row, or null if unobserved."""
    distinct_rows = count_by(
        filter_dated_cases(admissions, campaign.diagnoses), admissions.columns, "copies"
    )
    counts = materialize(
        count_by(
            distinct_rows,
            ["state", week_start("event_date").alias("week_start"), "copies"],
            "lines",
        )
    )
    median_copies = counts.groupBy("state").agg(
        percentile("copies", 0.5, col("lines")).alias("copies")
    )
    reporting_periods = admissions.groupBy("state").agg(
        F.min("event_date").alias("since"), collect_set("source_year").alias("years")
    )

    week = col("week_start")
    is_observed = (week >= week_start("since")) & array_contains(
        "years", year(week).cast("string")
    )
    return (
        join_counts(
            weeks,
            count_by(counts, ["state", "week_start"], "lines"),
            ["state", "week_start"],
        )
        .join(reporting_periods.join(median_copies, "state", "left"), "state", "left")
        .withColumn("known", when(is_observed, col("lines") * zeroifnull("copies")))
    )


def _baseline_level() -> Column:
    """Blend a state's recent mean with its historical share of the region's recent total.

    A state with no recent admissions has often just stopped reporting, so it stays at 0 and affects no other state.
    """
    region_window = Window.partitionBy("week_start", "region")
    annual_mean = when(col("recent") > 0, col("usual"))
    regional_estimate = coalesce(
        F.sum("recent").over(region_window)
        * safe_divide(annual_mean, F.sum(annual_mean).over(region_window)),
        lit(0.0),
    )
    return _OWN_WEIGHT * col("recent") + (1 - _OWN_WEIGHT) * regional_estimate


def _growth_factor() -> Column:
    """Return damped growth. With sparse history, regional growth shrinks towards national, and national towards 1."""
    is_observed = col("observed_then")
    target_total, base_total = (
        F.sum(when(is_observed, col(name)).otherwise(0))
        for name in ("ahead_then", "recent_then")
    )
    growth = lit(1.0)
    prior_weight = _PRIOR_ADMISSIONS / _LEVEL_WEEKS
    for window in (
        Window.partitionBy("week_start"),
        Window.partitionBy("week_start", "region"),
    ):
        growth = (target_total.over(window) + prior_weight * growth) / (
            base_total.over(window) + prior_weight
        )
    return growth**_DAMPING
