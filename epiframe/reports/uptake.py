"""Vaccine uptake reports: dose counts by location and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    col,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    grouping_id,
    lit,
    when,
)

from epiframe.campaign import Campaign
from epiframe.codes import FEMALE, MALE
from epiframe.functions.dates import period_label
from epiframe.functions.ratios import percent, safe_divide
from epiframe.operators.aggregation import count_by, count_dated_doses, total
from epiframe.operators.ordering import top_n_per_group, with_global_rank
from epiframe.operators.panel import STATE_MONTH
from epiframe.operators.preparation import with_region

FILTER_DIMENSIONS = ("source_state", "region", "age_band", "year")


def sorted_counts(doses: DataFrame, keys: Sequence[str] = STATE_MONTH) -> DataFrame:
    """Count doses by ``keys`` and rank in lexical or numeric key order. Null keys form groups and sort first."""
    return with_global_rank(count_by(doses, keys), keys)


def regional_counts(
    doses: DataFrame, states: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count doses by state of residence and any additional keys, looking up the region after aggregation."""
    return with_region(count_by(doses, ["state", *keys]), states)


def monthly_series(doses: DataFrame) -> DataFrame:
    """Count doses by month of the dose date, in chronological order. Undated doses and empty months are omitted."""
    counts = count_dated_doses(doses, ["year", "month"])
    return with_global_rank(
        counts.select("year", "month", period_label().alias("period"), "doses"),
        ["year", "month"],
    )


def region_totals(doses: DataFrame) -> DataFrame:
    """Count doses per non-null region, ranked by descending count."""
    return with_global_rank(
        count_by(doses.dropna(subset="region"), ["region"]), [desc("doses"), "region"]
    )


def region_month_pivot(doses: DataFrame) -> DataFrame:
    """Pivot dose counts per non-null region into month columns ``m01`` to ``m12``, summing across years."""
    counts = count_dated_doses(
        doses.dropna(subset="region"), ["region", "year", "month"]
    )
    months = range(1, 13)
    pivoted = (
        counts.groupBy("region").pivot("month", list(months)).sum("doses").fillna(0)
    )
    return pivoted.withColumnsRenamed({str(month): f"m{month:02d}" for month in months})


def campaign_timeline(doses: DataFrame) -> DataFrame:
    """Count dated doses per region and month, with each region's yearly total and rank. Null regions form a group."""
    monthly_counts = count_dated_doses(doses, ["year", "month", "region"])
    rank_window = Window.partitionBy("year").orderBy(
        desc("region_doses"), asc_nulls_last("region")
    )
    return (
        monthly_counts.select("year", period_label().alias("period"), "region", "doses")
        .withColumn(
            "region_doses", F.sum("doses").over(Window.partitionBy("year", "region"))
        )
        .withColumn("region_pos", dense_rank().over(rank_window))
    )


def yearly_dose_breakdown(doses: DataFrame) -> DataFrame:
    """Count each calendar year's doses at two levels: per non-null ``state``, and per ``period`` across all states."""
    counts = count_dated_doses(doses, STATE_MONTH).withColumn("period", period_label())
    unpivoted = counts.unpivot(["year", "doses"], ["state", "period"], "level", "label")
    return count_by(unpivoted.dropna(subset="label"), ["level", "label", "year"])


def same_month_comparison(doses: DataFrame, month: int, year: int) -> DataFrame:
    """Compare a month's dose counts between ``year`` and the following year, per non-null state and age band."""
    base_year_col = f"doses_{year}"
    next_year_col = f"doses_{year + 1}"
    month_doses = doses.filter(
        col("year").between(year, year + 1) & (col("month") == month)
    ).dropna(subset="state")
    return (
        count_by(month_doses, ["state", "age_band", "year"])
        .groupBy("state", "age_band")
        .agg(
            total(when(col("year") == year, col("doses"))).alias(base_year_col),
            total(when(col("year") == year + 1, col("doses"))).alias(next_year_col),
        )
        .withColumn("doses_change", col(next_year_col) - col(base_year_col))
        .withColumn("change_pct", percent("doses_change", base_year_col))
    )


def top_priority_groups(doses: DataFrame, count: int = 10) -> DataFrame:
    """Return the priority groups with the most doses per calendar year. Names are not normalised and may be null."""
    group_counts = count_dated_doses(doses, ["year", "group_name"])
    return top_n_per_group(
        group_counts,
        [desc("doses"), asc_nulls_last("group_name")],
        count,
        within=["year"],
    )


def summary_metrics(doses: DataFrame, campaign: Campaign) -> DataFrame:
    """Return a single row of summary metrics for the dose records, using half-even rounding.

    Unparseable ages count as 0 in the mean. Doses with unknown sex are included in the denominator of both percentages.
    """
    return summarize_municipality_totals(municipality_totals(doses), campaign)


def municipality_totals(doses: DataFrame) -> DataFrame:
    """Aggregate the dose count, sum of ages, and female and male dose counts per state and municipality."""
    return doses.groupBy("state", "municipality").agg(
        F.count("*").alias("doses"),
        F.sum(col("age").cast("double")).alias("years_lived"),
        count_if(col("sex") == FEMALE).alias("female"),
        count_if(col("sex") == MALE).alias("male"),
    )


def summarize_municipality_totals(totals: DataFrame, campaign: Campaign) -> DataFrame:
    """Compute the ``summary_metrics`` row from the output of ``municipality_totals``."""
    total_doses = total("doses")
    return totals.agg(
        total_doses.alias("doses"),
        bround(safe_divide(total_doses, lit(campaign.elapsed_days))).alias(
            "doses_per_day"
        ),
        count_distinct("state").alias("states"),
        count_distinct("municipality").alias("municipalities"),
        bround(safe_divide(F.sum("years_lived"), total_doses), 1).alias("mean_age"),
        bround(safe_divide(F.sum("female") * 100, total_doses), 1).alias("pct_female"),
        bround(safe_divide(F.sum("male") * 100, total_doses), 1).alias("pct_male"),
    )


def filter_cube(prepared_doses: DataFrame) -> DataFrame:
    """Compute dose count, female dose count and mean age for every subset of the four filter dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with the first as the most significant bit. It distinguishes
    subtotals from nulls in the data. Records are pre-aggregated to the finest grain so the cube expands fewer rows.
    """
    pre_aggregated = prepared_doses.groupBy(*FILTER_DIMENSIONS).agg(
        F.count("*").alias("doses"),
        count_if(col("sex") == FEMALE).alias("female_doses"),
        F.sum(col("age").cast("double")).alias("years_lived"),
    )
    return (
        pre_aggregated.cube(*FILTER_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("doses").alias("doses"),
            F.sum("female_doses").alias("female_doses"),
            safe_divide(F.sum("years_lived"), F.sum("doses")).alias("mean_age"),
        )
        .select("rolled_up", *FILTER_DIMENSIONS, "doses", "female_doses", "mean_age")
    )
