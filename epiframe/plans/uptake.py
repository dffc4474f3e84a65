"""Plans for dose counts by location and time period."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.reports import uptake
from epiframe.study import Study


def summary_metrics(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Summarise the campaign in a single row: doses, vaccination pace, locations covered, mean age and shares by sex."""
    return uptake.summary_metrics(Study(spark, data_dir, campaign).doses(), campaign)


def doses_by_state(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per state of residence."""
    return uptake.sorted_counts(Study(spark, data_dir, campaign).doses(), ["state"])


def doses_by_state_month(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per state of residence and month."""
    return uptake.sorted_counts(
        Study(spark, data_dir, campaign).doses(), ["state", "year", "month"]
    )


def doses_by_region_month(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per region of residence and month."""
    return uptake.sorted_counts(
        _count_regional_monthly_doses(Study(spark, data_dir, campaign)),
        ["region", "year", "month"],
    )


def region_totals(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per region of residence over the whole campaign, sorted by descending count."""
    study = Study(spark, data_dir, campaign)
    return uptake.region_totals(uptake.regional_counts(study.doses(), study.states()))


def monthly_series(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the national time series of monthly dose counts."""
    return uptake.monthly_series(Study(spark, data_dir, campaign).doses())


def region_month_pivot(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Pivot dose counts for a seasonal heat map, with one row per region and one column per month of the year."""
    return uptake.region_month_pivot(
        _count_regional_monthly_doses(Study(spark, data_dir, campaign))
    )


def campaign_timeline(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return each region's monthly dose counts, with its annual total and rank."""
    return uptake.campaign_timeline(
        _count_regional_monthly_doses(Study(spark, data_dir, campaign))
    )


def yearly_dose_breakdown(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count each calendar year's doses by state and by month."""
    return uptake.yearly_dose_breakdown(Study(spark, data_dir, campaign).doses())


def same_month_comparison(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compare doses in the campaign's first month with the same month a year later, by state and age band."""
    start_date = campaign.first_day
    return uptake.same_month_comparison(
        Study(spark, data_dir, campaign).doses(), start_date.month, start_date.year
    )


def top_priority_groups(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the top ten care groups by dose count for each year."""
    return uptake.top_priority_groups(Study(spark, data_dir, campaign).doses())


def _count_regional_monthly_doses(study: Study) -> DataFrame:
    return uptake.regional_counts(study.doses(), study.states(), ["year", "month"])
