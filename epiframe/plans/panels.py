"""Plans for panels that join doses with admissions and deaths, and for their totals."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.operators.aggregation import count_by
from epiframe.operators.outcomes import (
    filter_dated_cases,
    count_monthly_cases_with_undated,
)
from epiframe.operators.panel import STATE_MONTH, join_outcomes
from epiframe.operators.unions import union_with_source_label
from epiframe.reports import overview, panels
from epiframe.study import Study


def admissions_by_state_month(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count dated admissions for the campaign's disease per hospital state and month."""
    return count_by(
        filter_dated_cases(Study(spark, data_dir).admissions(), campaign.diagnoses),
        STATE_MONTH,
        "admissions",
    )


def deaths_by_state_month(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count dated deaths from the campaign's disease per state of death and month."""
    return count_by(
        filter_dated_cases(Study(spark, data_dir).deaths(), campaign.diagnoses),
        STATE_MONTH,
        "deaths",
    )


def pooled_panel(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Build the state-month panel across all source years, so that late-arriving data cannot split or drop a month."""
    return join_outcomes(
        count_by(Study(spark, data_dir, campaign).doses(), STATE_MONTH),
        admissions_by_state_month(spark, data_dir, campaign),
        deaths_by_state_month(spark, data_dir, campaign),
    )


def undated_extract_outcomes(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count admissions and deaths per extract and month, including extracts delivered without dates."""
    outcomes = Study(spark, data_dir, campaign).outcomes()
    counts = {
        name: count_monthly_cases_with_undated(df, campaign.diagnoses)
        for name, df in outcomes.items()
    }
    return union_with_source_label(counts, "register")


def respiratory_outcomes(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count admissions and deaths per state and month, with and without the disease's complications."""
    return panels.respiratory_outcomes(
        Study(spark, data_dir, campaign).outcomes(), campaign
    )


def municipal_panel(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses, admissions and deaths per municipality of residence and month."""
    study = Study(spark, data_dir, campaign)
    return panels.build_location_panel(
        study.doses(), study.outcomes(), campaign, "municipality"
    )


def complete_rate_panel(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Build a balanced panel of counts and rates per 100,000 residents, with a row for every state and month."""
    study = Study(spark, data_dir, campaign)
    return panels.complete_rate_panel(
        study.doses(), study.outcomes(), study.states(), campaign
    )


def age_band_panel(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses, hospital stays and deaths per state and age band."""
    study = Study(spark, data_dir, campaign)
    return panels.age_band_panel(
        study.doses(), study.hospital_stays(), study.deaths(), campaign
    )


def overview_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Aggregate the national panel into national, monthly and state totals."""
    return overview.overview(Study(spark, data_dir, campaign).panel())


def panel_kpis(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Summarise the national panel as a single row of KPIs: doses, admissions, deaths and states."""
    return overview.panel_kpis(Study(spark, data_dir, campaign).panel())


def panel_by_period(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Aggregate the national panel into one monthly time series per calendar year."""
    return overview.panel_totals(
        Study(spark, data_dir, campaign).panel(), ["year", "period"]
    )


def panel_by_state(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the national panel's totals per state."""
    return overview.panel_totals(Study(spark, data_dir, campaign).panel(), ["state"])


def panel_by_state_year(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the national panel's totals per state and calendar year."""
    return overview.panel_totals(
        Study(spark, data_dir, campaign).panel(), ["state", "year"]
    )


def yearly_comparison(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the national panel's totals for each calendar year of the campaign, with year-over-year changes."""
    return overview.yearly_comparison(
        Study(spark, data_dir, campaign).panel(), campaign.years
    )
