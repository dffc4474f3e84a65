"""Associations between vaccination and outcomes. These ecological analyses do not support individual-level inference."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    desc_nulls_last,
    first,
    inline,
    lead,
    lit,
    regr_count,
    struct,
    unix_date,
    when,
)

from epiframe.campaign import DAYS_TO_PROTECTION, Campaign
from epiframe.functions.ratios import per_100k, percent, safe_divide
from epiframe.functions.statistics import pearson_r
from epiframe.operators.aggregation import count_tables_by, sum_by, total
from epiframe.operators.ordering import quantile_bucket
from epiframe.operators.outcomes import filter_campaign_cases
from epiframe.operators.panel import MEASURES, OUTCOMES
from epiframe.operators.statistics import with_trend_line


def outcome_trends(panel_df: DataFrame) -> DataFrame:
    """Return state totals for each outcome, with a least-squares regression of that outcome on doses."""
    state_totals_df = sum_by(panel_df.dropna(subset="state"), ["state"], MEASURES)
    long_df = state_totals_df.unpivot(
        ["state", "doses"], list(OUTCOMES), "outcome", "observed"
    )
    return with_trend_line(
        long_df.select("outcome", "state", "doses", "observed"),
        "doses",
        "observed",
        ["outcome"],
    )


def lagged_rate_correlation(rate_panel_df: DataFrame, max_lag: int = 3) -> DataFrame:
    """Correlate each month's dose rate with each outcome rate 0 to ``max_lag`` months later, pooling all states.

    ``rate_panel_df`` must have no missing months (see ``panels.complete_rate_panel``), since lags are row offsets.
    """
    state_window = Window.partitionBy("state").orderBy("period")
    lag_specs = {
        f"{outcome}_{lag}": (outcome, lag)
        for outcome in OUTCOMES
        for lag in range(max_lag + 1)
    }
    shifted_df = rate_panel_df.withColumns(
        {
            name: lead(f"{outcome}_per_100k", lag).over(state_window)
            for name, (outcome, lag) in lag_specs.items()
        }
    )
    dose_rate = col("doses_per_100k")
    correlations = [
        struct(
            lit(outcome).alias("outcome"),
            lit(lag).alias("lag_months"),
            regr_count(name, dose_rate).alias("pairs"),
            pearson_r(dose_rate, col(name)).alias("r"),
        )
        for name, (outcome, lag) in lag_specs.items()
    ]
    return shifted_df.agg(array(*correlations).alias("results")).select(
        inline("results")
    )


def coverage_quintile_outcomes(municipal_totals_df: DataFrame) -> DataFrame:
    """Compute pooled outcome rates by municipal coverage quintile, from 1 (lowest coverage) to 5 (highest)."""
    quintile = (
        quantile_bucket(5, [safe_divide("doses", "population"), "municipality"]) + 1
    )
    binned_df = municipal_totals_df.withColumns(
        {"quintile": quintile, "municipalities": lit(1)}
    )
    return sum_by(
        binned_df, ["quintile"], ["municipalities", "population", *MEASURES]
    ).select(
        "*",
        percent("doses", "population").alias("coverage_pct"),
        *(per_100k(name, "population").alias(f"{name}_per_100k") for name in OUTCOMES),
    )


def campaign_timing(
    doses_df: DataFrame, admissions_df: DataFrame, campaign: Campaign
) -> DataFrame:
    """Measure vaccination timeliness relative to the seasonal peak, per state and calendar year with admissions.

    Among days with admissions, ``peak_day`` has the highest rolling sum of admissions over 14 days either side, with
    ties broken by earliest date. ``doses_in_time`` counts that year's doses that had taken effect by ``peak_day``.
    """
    sources = {
        "doses": doses_df.withColumnRenamed("dose_date", "day"),
        "admissions": filter_campaign_cases(admissions_df, campaign).withColumnRenamed(
            "event_date", "day"
        ),
    }
    season_window = Window.partitionBy("state", "year")
    rolling_admissions = F.sum("admissions").over(
        season_window.orderBy(unix_date("day")).rangeBetween(-14, 14)
    )
    is_effective_by_peak = date_add("day", DAYS_TO_PROTECTION) <= col("peak_day")
    return (
        count_tables_by(sources, ["state", "year", "day"])
        .withColumn("level", when(col("admissions") > 0, rolling_admissions))
        .withColumn(
            "peak_day",
            first("day").over(season_window.orderBy(desc_nulls_last("level"), "day")),
        )
        .groupBy("state", "year", "peak_day")
        .agg(
            total("doses").alias("doses"),
            total("admissions").alias("admissions"),
            total(when(is_effective_by_peak, col("doses"))).alias("doses_in_time"),
        )
        .filter(col("admissions") > 0)
        .withColumn("in_time_pct", percent("doses_in_time", "doses"))
    )
