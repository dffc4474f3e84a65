"""Intervention priority reports: locations with few doses, especially those with many admissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from epiframe.campaign import Campaign
from epiframe.functions.ratios import per_100k, safe_divide
from epiframe.operators.aggregation import count_by, count_tables_by, sum_by
from epiframe.operators.ordering import (
    top_n_per_group,
    with_global_rank,
    with_row_number,
)
from epiframe.operators.statistics import with_gap_score
from epiframe.reports.panels import municipal_totals


def gap_ranking(panel: DataFrame) -> DataFrame:
    """Rank non-null states by gap score over the full panel, which only has admissions for months with doses."""
    measures = [name for name in ("doses", "admissions") if name in panel.columns]
    return with_global_rank(
        with_gap_score(sum_by(panel.dropna(subset="state"), ["state"], measures)),
        _gap_score_order("state"),
    )


def yearly_gap_ranking(monthly_totals: DataFrame) -> DataFrame:
    """Rank states with doses by gap score per run year, including admissions from months without doses."""
    state_totals = sum_by(
        monthly_totals.dropna(subset="state"),
        ["run_year", "state"],
        ["doses", "admissions"],
    )
    scored = with_gap_score(state_totals.filter(col("doses") > 0), within=["run_year"])
    return with_row_number(scored, _gap_score_order("state"), within=["run_year"])


def state_burden(doses: DataFrame, admission_cases: DataFrame) -> DataFrame:
    """Count doses and admissions for each non-null state of residence with at least one dose."""
    counts = count_tables_by({"doses": doses, "admissions": admission_cases}, ["state"])
    return counts.filter(col("state").isNotNull() & (col("doses") > 0))


def top_gap_states(
    doses: DataFrame, admission_cases: DataFrame, states: DataFrame, count: int = 10
) -> DataFrame:
    """Return the states with the highest gap scores and their coverage per 100,000 residents."""
    scored = with_gap_score(
        state_burden(doses, admission_cases).join(states, "state", "left")
    )
    coverage = per_100k("doses", "population").alias("per_100k")
    return top_n_per_group(
        scored.select("state", "doses", "admissions", coverage, "gap_score"),
        _gap_score_order("state"),
        count,
    )


def lowest_municipalities(doses: DataFrame, count: int = 20) -> DataFrame:
    """Return the (municipality, state) pairs with the fewest doses, without normalising either value.

    Counts are not adjusted for population, and municipalities with no doses are omitted. Use
    ``coverage.municipal_coverage`` to avoid both limitations.
    """
    keys = ["municipality", "state"]
    return top_n_per_group(
        count_by(doses.dropna(subset=keys), keys), ["doses", *keys], count
    )


def municipal_gap_ranking(
    doses: DataFrame,
    admissions: DataFrame,
    municipalities: DataFrame,
    campaign: Campaign,
) -> DataFrame:
    """Rank inhabited municipalities by gap score, using per-capita rates to control for population size."""
    rates = municipal_totals(
        doses, {"admissions": admissions}, municipalities, campaign
    ).withColumns(
        {
            "dose_rate": safe_divide("doses", "population"),
            "admission_rate": safe_divide("admissions", "population"),
        }
    )
    scored = with_gap_score(rates, "dose_rate", "admission_rate")
    return with_global_rank(
        scored.select("municipality", "state", "doses", "admissions", "gap_score"),
        _gap_score_order("municipality"),
    )


def _gap_score_order(location_col: str) -> list[Column | str]:
    return [desc("gap_score"), location_col]
