"""Dose and outcome panels at grains other than that of the national panel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from epiframe.campaign import Campaign
from epiframe.functions.ages import age_band
from epiframe.functions.dates import period_label
from epiframe.functions.ratios import per_100k
from epiframe.operators.aggregation import count_tables_by, join_counts, sum_by
from epiframe.operators.outcomes import (
    OutcomeRecords,
    filter_campaign_cases,
    filter_dated_cases,
    has_diagnosis,
)
from epiframe.operators.panel import STATE_MONTH
from epiframe.operators.unions import union_by_name


def build_location_panel(
    doses: DataFrame, outcomes: OutcomeRecords, campaign: Campaign, location_col: str
) -> DataFrame:
    """Count the campaign's dated doses and cases by ``location_col`` and period, keeping groups with no doses."""
    counts = _campaign_counts(
        doses.dropna(subset="year"), outcomes, campaign, [location_col, "year", "month"]
    )
    return counts.select(
        location_col, period_label().alias("period"), "doses", *outcomes
    )


def municipal_totals(
    doses: DataFrame,
    outcomes: OutcomeRecords,
    municipalities: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Count residents' doses and cases during the campaign for every populated municipality."""
    counts = _campaign_counts(doses, outcomes, campaign, ["municipality"])
    return join_counts(
        municipalities.filter(col("population") > 0), counts, ["municipality"]
    )


def complete_rate_panel(
    doses: DataFrame, outcomes: OutcomeRecords, states: DataFrame, campaign: Campaign
) -> DataFrame:
    """Compute counts and rates per 100,000 residents for every known state and campaign month."""
    measures = ["doses", *outcomes]
    month_spine = states.withColumn("period", explode(lit(campaign.periods)))
    counts = build_location_panel(doses, outcomes, campaign, "state")
    rates = [
        per_100k(name, "population").alias(f"{name}_per_100k") for name in measures
    ]
    return join_counts(month_spine, counts, ["state", "period"]).select(
        "state", "period", *measures, *rates
    )


def age_band_panel(
    doses: DataFrame, hospital_stays: DataFrame, deaths: DataFrame, campaign: Campaign
) -> DataFrame:
    """Count doses, distinct hospital stays and distinct deaths for each non-null state and age band that has doses."""
    keys = ["state", "age_band"]

    def deduplicate_cases(records: DataFrame, id_col: str) -> DataFrame:
        return (
            filter_campaign_cases(records, campaign)
            .select("state", age_band("age").alias("age_band"), id_col)
            .distinct()
        )

    sources = {
        "doses": doses.dropna(subset="state"),
        "stays": deduplicate_cases(hospital_stays, "n_aih"),
        "deaths": deduplicate_cases(deaths, "numerodo"),
    }
    return count_tables_by(sources, keys).filter(col("doses") > 0)


def respiratory_outcomes(outcomes: OutcomeRecords, campaign: Campaign) -> DataFrame:
    """Count dated cases by state and month under the broad and narrow case definitions, with no date range filter."""
    is_narrow_case = has_diagnosis(campaign.diagnoses).cast("int")
    cases = union_by_name(
        filter_dated_cases(records, campaign.broad_diagnoses).select(
            *STATE_MONTH,
            lit(1).alias(f"broad_{name}"),
            is_narrow_case.alias(f"narrow_{name}"),
        )
        for name, records in outcomes.items()
    )
    return sum_by(
        cases, STATE_MONTH, [name for name in cases.columns if name not in STATE_MONTH]
    )


def _campaign_counts(
    doses: DataFrame, outcomes: OutcomeRecords, campaign: Campaign, keys: list[str]
) -> DataFrame:
    cases = {
        name: filter_campaign_cases(records, campaign)
        for name, records in outcomes.items()
    }
    return count_tables_by({"doses": doses, **cases}, keys)
