"""Plans for associations between vaccination and outcomes (admissions and deaths)."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.operators import statistics
from epiframe.operators.panel import OUTCOMES
from epiframe.plans.panels import complete_rate_panel
from epiframe.reports import associations
from epiframe.reports.panels import municipal_totals
from epiframe.study import Study


def pearson_test(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Correlate doses with admissions and with deaths over the national panel, including p-values."""
    return statistics.pearson_test(
        Study(spark, data_dir, campaign).panel(), "doses", OUTCOMES
    )


def outcome_trend_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return state-level admissions and deaths against doses, with a trend line for each outcome."""
    return associations.outcome_trends(Study(spark, data_dir, campaign).panel())


def lagged_rate_correlation(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Correlate monthly dose rates with outcome rates at lags of up to three months."""
    return associations.lagged_rate_correlation(
        complete_rate_panel(spark, data_dir, campaign)
    )


def coverage_quintile_outcomes(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute admission and death rates by municipal coverage quintile."""
    study = Study(spark, data_dir, campaign)
    dated_doses_df = study.doses().dropna(subset="dose_date")
    totals_df = municipal_totals(
        dated_doses_df, study.outcomes(), study.municipalities(), campaign
    )
    return associations.coverage_quintile_outcomes(totals_df)


def campaign_timing(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute the share of each state's doses that had taken effect by its seasonal admissions peak."""
    study = Study(spark, data_dir, campaign)
    return associations.campaign_timing(study.doses(), study.admissions(), campaign)
