"""Plans for record-level views and ingestion reports."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.operators.filters import DoseFilter
from epiframe.operators.outcomes import has_diagnosis
from epiframe.operators.preparation import (
    ANALYSIS_COLUMNS,
    is_campaign_vaccine,
    is_in_period,
    parse_doses,
)
from epiframe.operators.unions import union_with_source_label
from epiframe.reports import ingestion, records
from epiframe.sources.schemas import DOSES, HOSPITAL_STAYS
from epiframe.study import Study

# South-east residents aged 0-4 or 60+ who were vaccinated in 2025 in the four largest states.
SOUTH_EAST_PRIORITY_AGES = DoseFilter(
    ("BA", "MG", "RJ", "SP"), region="Sudeste", age_bands=("0-4", "60+"), year=2025
)


def ingest_exploration(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count the rows read, matched to the campaign and retained for every delivery of the three registers."""
    study = Study(spark, data_dir, campaign)
    funnels = {
        "doses": ingestion.dose_funnel(study.raw(DOSES), campaign),
        "admissions": ingestion.outcome_funnel(study.admissions(), campaign),
        "deaths": ingestion.outcome_funnel(study.deaths(), campaign),
    }
    return union_with_source_label(funnels, "register")


def delivery_status(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Identify missing or undated deliveries per state, to show which zeros in the panel reflect missing data."""
    study = Study(spark, data_dir, campaign)
    extracts = {
        name: df.withColumnRenamed("state", "source_state")
        for name, df in study.outcomes().items()
    }
    return ingestion.delivery_status(
        {"doses": parse_doses(study.raw(DOSES)), **extracts}, study.states(), campaign
    )


def distinct_vaccines(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """List the distinct vaccine names that match the campaign's keywords, for manual review of the keywords."""
    return ingestion.distinct_vaccines(Study(spark, data_dir).raw(DOSES), campaign)


def preview_doses(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the first 100 raw records of the campaign's vaccine."""
    return ingestion.preview(Study(spark, data_dir).raw(DOSES), campaign)


def vaccine_records(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Select the analysis columns from all raw records of the campaign's vaccine, regardless of date."""
    return (
        Study(spark, data_dir)
        .raw(DOSES)
        .filter(is_campaign_vaccine(campaign))
        .select(*ANALYSIS_COLUMNS)
    )


def period_records(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Select the analysis columns from all raw records in the campaign's period, regardless of vaccine."""
    return (
        Study(spark, data_dir)
        .raw(DOSES)
        .filter(is_in_period(campaign))
        .select(*ANALYSIS_COLUMNS)
    )


def filtered_dose_view(
    spark: SparkSession,
    data_dir: str,
    campaign: Campaign = INFLUENZA,
    filters: DoseFilter = SOUTH_EAST_PRIORITY_AGES,
) -> DataFrame:
    """Return the prepared doses that match the report filters."""
    return records.dose_view(
        filters.apply(Study(spark, data_dir, campaign).prepared_doses())
    )


def stratified_dose_sample(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Draw a weighted 1% sample of doses, stratified so that every source state and age band is represented."""
    return records.dose_sample(Study(spark, data_dir, campaign).doses())


def influenza_stays(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the raw hospital bills whose principal diagnosis is the campaign's disease."""
    return (
        Study(spark, data_dir)
        .raw(HOSPITAL_STAYS)
        .filter(has_diagnosis(campaign.diagnoses, "diag_princ"))
    )


def respiratory_stays(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the raw hospital bills whose principal diagnosis is the disease or one of its complications."""
    return (
        Study(spark, data_dir)
        .raw(HOSPITAL_STAYS)
        .filter(has_diagnosis(campaign.broad_diagnoses, "diag_princ"))
    )


def admission_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hospital billing lines, with their source state and parsed date."""
    admissions_df = Study(spark, data_dir).admissions()
    return admissions_df.select(
        "source_year", "state", "n_aih", "icd_code", "event_date", "municipality"
    )


def death_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all death certificates, with their source state, parsed date and decoded age."""
    deaths_df = Study(spark, data_dir).deaths()
    return deaths_df.select(
        "source_year",
        "state",
        "numerodo",
        "icd_code",
        "event_date",
        "municipality",
        "age",
        "sex",
    )
