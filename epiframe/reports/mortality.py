"""Mortality reports: age-standardised rates by state and multiple-cause-of-death analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, substring

from epiframe.campaign import Campaign
from epiframe.functions.ages import age_band
from epiframe.functions.ratios import per_100k, safe_divide
from epiframe.functions.text import any_of
from epiframe.operators.aggregation import count_tables_by, total
from epiframe.operators.outcomes import filter_campaign_cases, has_diagnosis


def age_standardised_mortality(
    deaths: DataFrame, population_groups: DataFrame, campaign: Campaign
) -> DataFrame:
    """Compute crude and age-standardised death rates by state, using the broad case definition.

    Rates are standardised to the national age distribution. Deaths of unknown age count in the crude rate only.
    """
    cases = filter_campaign_cases(deaths, campaign, broad=True).withColumn(
        "age_band", age_band("age")
    )
    sources = {
        "population": population_groups,
        "listed_groups": population_groups,
        "deaths": cases,
    }
    total_pop = F.sum("population")
    national_share = safe_divide(
        total_pop.over(Window.partitionBy("age_band")),
        total_pop.over(Window.partitionBy()),
    )
    return (
        count_tables_by(sources, ["state", "age_band"])
        .withColumn("contribution", per_100k("deaths", "population") * national_share)
        .groupBy("state")
        .agg(*(total(name).alias(name) for name in (*sources, "contribution")))
        .filter(col("listed_groups") > 0)
        .select(
            "state",
            "population",
            "deaths",
            per_100k("deaths", "population").alias("crude_per_100k"),
            col("contribution").alias("standardised_per_100k"),
        )
    )


def death_mentions(deaths: DataFrame, campaign: Campaign) -> DataFrame:
    """Count deaths with a campaign diagnosis anywhere on the certificate, by underlying cause category.

    ``missed`` counts the subset that a filter on the underlying cause alone would exclude.
    """
    causes = concat(lit("/"), "all_causes")
    is_mentioned = any_of(
        causes.contains(f"/{prefix}") for prefix in campaign.diagnoses
    )
    is_underlying_cause = coalesce(has_diagnosis(campaign.diagnoses), lit(False))
    return (
        deaths.withColumn("mentioned", is_mentioned)
        .groupBy(substring("icd_code", 1, 3).alias("underlying_cause"))
        .agg(
            count("*").alias("deaths"),
            count_if("mentioned").alias("mentioning"),
            safe_divide(count_if("mentioned"), count("*")).alias("share"),
            count_if(col("mentioned") & ~is_underlying_cause).alias("missed"),
        )
    )
