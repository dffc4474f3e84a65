"""Plans for the models, each configured for backtesting against the final period of the campaign."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.models.admission_forecast import forecast_admissions
from epiframe.models.admission_rates import expected_admissions
from epiframe.models.age_imputation import predict_age_bands
from epiframe.models.averted_outcomes import averted_outcomes
from epiframe.models.campaign_profiles import cluster_profiles
from epiframe.models.death_risk import score_stays
from epiframe.models.nowcast import nowcast_doses
from epiframe.reports.panels import municipal_totals
from epiframe.study import Study


def admission_rate_model(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Estimate each municipality's expected admissions from its coverage and its share of elderly residents."""
    study = Study(spark, data_dir, campaign)
    dated_doses_df = study.doses().dropna(subset="dose_date")
    totals_df = municipal_totals(
        dated_doses_df, study.outcomes(["admissions"]), study.municipalities(), campaign
    )
    return expected_admissions(totals_df)


def campaign_profile_clusters(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Group municipalities into four clusters by vaccination timing."""
    study = Study(spark, data_dir, campaign)
    return cluster_profiles(study.doses(), study.municipalities(), campaign)


def missing_age_imputation(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Train on the first source year, then predict age bands for later doses and for missing or invalid ages."""
    return predict_age_bands(
        Study(spark, data_dir, campaign).doses(), str(campaign.first_day.year)
    )


def hospital_death_risk(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Train an in-hospital mortality risk model on the first source year and score the remaining stays."""
    return score_stays(
        Study(spark, data_dir, campaign).hospital_stays(),
        campaign,
        str(campaign.first_day.year),
    )


def weekly_admissions_forecast(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return out-of-sample forecasts and actual admissions per state for the campaign's last four full weeks."""
    study = Study(spark, data_dir, campaign)
    _, last_week = campaign.whole_weeks
    return forecast_admissions(
        study.admissions(),
        study.states(),
        campaign,
        last_week - timedelta(weeks=3),
        weeks=4,
    )


def dose_count_nowcast(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Nowcast daily doses for the campaign's second-to-last month as of month end, alongside the final counts."""
    cutoff_date = campaign.last_day.replace(day=1)
    return nowcast_doses(
        Study(spark, data_dir, campaign).doses(),
        cutoff_date,
        days=(cutoff_date - timedelta(days=1)).day,
    )


def averted_admissions(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Estimate hospital stays and deaths averted by vaccination per state and age band, with an uncertainty range."""
    study = Study(spark, data_dir, campaign)
    return averted_outcomes(
        study.doses(),
        study.hospital_stays(),
        study.deaths(),
        study.population_groups(),
        campaign,
    )
