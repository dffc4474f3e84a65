"""Plans for disease burden: hospital stays and deaths, independent of vaccination."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.reports import hospital, mortality
from epiframe.study import Study


def admission_reconciliation(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Reconcile billing lines with bills for each stay, to show how much counting lines inflates admissions."""
    study = Study(spark, data_dir, campaign)
    return hospital.reconcile_layouts(
        study.admissions(), study.hospital_stays(), campaign
    )


def hospital_severity(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Summarise ICU use, deaths and length of stay by diagnosis and age band."""
    return hospital.summarize_severity(
        Study(spark, data_dir, campaign).hospital_stays(), campaign
    )


def daily_bed_occupancy(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute bed occupancy due to the disease and its complications, per state and day."""
    return hospital.bed_occupancy(
        Study(spark, data_dir, campaign).hospital_stays(), campaign
    )


def weekly_admission_alerts(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count weekly admissions per state and flag anomalies against a baseline of the previous eight weeks."""
    study = Study(spark, data_dir, campaign)
    return hospital.weekly_alerts(study.admissions(), study.states(), campaign)


def age_standardised_mortality(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute crude and age-standardised mortality rates per state."""
    study = Study(spark, data_dir, campaign)
    return mortality.age_standardised_mortality(
        study.deaths(), study.population_groups(), campaign
    )


def influenza_death_mentions(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count deaths whose certificate mentions the disease anywhere, by underlying cause."""
    return mortality.death_mentions(Study(spark, data_dir, campaign).deaths(), campaign)
