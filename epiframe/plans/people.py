"""Plans for person-level vaccination history and geographic mobility."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.reports import mobility, people
from epiframe.study import Study


def people_vaccinated_rollup(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute exact distinct counts of people vaccinated at municipal, state, regional and national level."""
    study = Study(spark, data_dir, campaign)
    return people.people_rollup(study.doses(), study.municipalities(), study.states())


def repeat_dose_intervals(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute the days between each person's vaccinations and flag intervals under four weeks."""
    return people.repeat_dose_intervals(Study(spark, data_dir, campaign).doses())


def season_retention(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute the share of people vaccinated in the campaign's first year who were vaccinated again the next year."""
    return people.season_retention(
        Study(spark, data_dir, campaign).doses(), campaign.first_day.year
    )


def series_completion(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute dropout between the first and second dose of a series, per source state and month."""
    return people.series_completion(Study(spark, data_dir, campaign).doses(), campaign)


def doses_to_people(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Reconcile each state's dose records with its count of people vaccinated, breaking the difference down by cause."""
    return people.reconcile_doses_to_people(Study(spark, data_dir, campaign).doses())


def cross_state_flows(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses per state of residence and state of vaccination."""
    return mobility.cross_state_flows(Study(spark, data_dir, campaign).doses())


def vaccination_catchments(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Assign each municipality to a catchment centre, based on where its residents travel for vaccination."""
    study = Study(spark, data_dir, campaign)
    return mobility.vaccination_catchments(study.doses(), study.municipalities())


def low_coverage_clusters(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Find low-coverage clusters that span multiple municipalities."""
    study = Study(spark, data_dir, campaign)
    return mobility.low_coverage_clusters(study.doses(), study.municipalities())
