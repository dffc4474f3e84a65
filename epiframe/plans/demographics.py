"""Plans for dose counts by age, sex and race."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.reports import demographics, uptake
from epiframe.study import Study


def demographic_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute dose counts and shares by age band, sex and race code."""
    return demographics.demographic_profile(Study(spark, data_dir, campaign).doses())


def doses_by_age_band(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per age band, with each band's position in lexicographic order and in age order."""
    return demographics.doses_by_age_band(Study(spark, data_dir, campaign).doses())


def doses_by_age_band_state(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per age band and state of residence."""
    return uptake.sorted_counts(
        Study(spark, data_dir, campaign).doses(), ["age_band", "state"]
    )


def doses_by_sex(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute dose counts and shares by recorded sex."""
    return demographics.doses_by_sex(Study(spark, data_dir, campaign).doses())


def doses_by_sex_state(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per sex and state of residence."""
    return uptake.sorted_counts(
        Study(spark, data_dir, campaign).doses(), ["sex", "state"]
    )


def doses_by_race(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per race label, sorted by descending count."""
    return demographics.doses_by_race(Study(spark, data_dir, campaign).doses())


def doses_by_race_code(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per raw race code, to expose unmapped codes."""
    return demographics.doses_by_race_code(Study(spark, data_dir, campaign).doses())


def age_histogram(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count each year's doses per single year of age."""
    return demographics.age_histogram(Study(spark, data_dir, campaign).doses())


def age_five_numbers(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute the five-number summary of age per year and region."""
    study = Study(spark, data_dir, campaign)
    return demographics.age_five_numbers(
        uptake.regional_counts(study.doses(), study.states(), ["year", "age"])
    )
