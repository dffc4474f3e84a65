"""Plans for vaccination coverage and for prioritising locations for intervention."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.operators.outcomes import filter_dated_cases
from epiframe.reports import coverage, priorities
from epiframe.study import Study


def coverage_by_state(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute doses per resident for each state, in descending order."""
    study = Study(spark, data_dir, campaign)
    return coverage.coverage_by_state(study.doses(), study.states())


def municipal_coverage(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute doses per resident and per elderly resident for every municipality, including those with no doses."""
    study = Study(spark, data_dir, campaign)
    return coverage.municipal_coverage(study.doses(), study.municipalities())


def coverage_inequality(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Measure coverage inequality across each state's municipalities, which the state-level figure hides."""
    study = Study(spark, data_dir, campaign)
    return coverage.coverage_inequality(study.doses(), study.municipalities())


def demographic_coverage(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compare coverage by state, age band and sex with national coverage, to identify under-vaccinated groups."""
    study = Study(spark, data_dir, campaign)
    return coverage.demographic_coverage(study.doses(), study.population_groups())


def priority_group_coverage(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute each care group's coverage of its target population, and the shortfall, per state and year."""
    study = Study(spark, data_dir, campaign)
    return coverage.priority_group_coverage(
        study.doses(), study.care_group_targets(), campaign
    )


def cumulative_coverage(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Compute cumulative coverage per state and day."""
    study = Study(spark, data_dir, campaign)
    return coverage.cumulative_coverage(study.doses(), study.states(), campaign)


def municipal_service_gaps(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Find periods of at least four weeks in which no resident of a municipality received a dose."""
    study = Study(spark, data_dir, campaign)
    return coverage.service_gaps(study.doses(), study.municipalities(), campaign)


def state_burden(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Count doses and dated admissions per state, including admissions from any month."""
    study = Study(spark, data_dir, campaign)
    return priorities.state_burden(
        study.doses(), filter_dated_cases(study.admissions(), campaign.diagnoses)
    )


def gap_report(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Rank all states by intervention priority, using the national panel."""
    return priorities.gap_ranking(
        Study(spark, data_dir, campaign).panel(["admissions"])
    )


def top_gap_states(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the top ten states by intervention priority, with their coverage."""
    study = Study(spark, data_dir, campaign)
    return priorities.top_gap_states(
        study.doses(),
        filter_dated_cases(study.admissions(), campaign.diagnoses),
        study.states(),
    )


def municipal_gap_ranking(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Rank all inhabited municipalities by intervention priority, using per capita rates."""
    study = Study(spark, data_dir, campaign)
    return priorities.municipal_gap_ranking(
        study.doses(), study.admissions(), study.municipalities(), campaign
    )


def lowest_municipalities(
    spark: SparkSession, data_dir: str, campaign: Campaign = INFLUENZA
) -> DataFrame:
    """Return the twenty municipalities with the fewest doses."""
    return priorities.lowest_municipalities(Study(spark, data_dir, campaign).doses())
