"""Plans for data quality reports on the dose register."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.reports import quality, revisions, sketches
from epiframe.sources.schemas import DOSES
from epiframe.study import Study


def keyword_exclusion_impact(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count false-positive keyword matches (Haemophilus vaccine doses) per state and age band."""
    return quality.keyword_exclusion_impact(Study(spark, data_dir, campaign).doses())


def reporting_delay(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Summarise the delay in days from vaccination to register entry, per source state and month."""
    return quality.reporting_delay(Study(spark, data_dir, campaign).doses())


def approx_delay_percentiles(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Estimate the median and tail percentiles of each source state's entry delay, in seconds."""
    return sketches.delay_percentiles(Study(spark, data_dir, campaign).doses())


def approx_frequent_lots(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Find vaccine lots that account for at least 0.5% of doses, where a recall would have the most impact."""
    return sketches.frequent_lots(Study(spark, data_dir, campaign).doses())


def dose_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dose records of any vaccine into replacement chains and flag the latest record in each."""
    return quality.group_replacement_records(Study(spark, data_dir).raw(DOSES))


def dose_count_revisions(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Report count changes from new entries, corrections and cancellations since the campaign's last month began."""
    return revisions.count_revisions(
        Study(spark, data_dir).raw(DOSES), campaign, campaign.last_day.replace(day=1)
    )
