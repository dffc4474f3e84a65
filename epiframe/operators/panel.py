"""Panel dataset of doses, admissions and deaths by state and month.

Doses are attributed to the patient's state of residence, and outcomes to the state of their extract. Each source
year is a separate run, so late-arriving records can put the same calendar month in two runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from epiframe.campaign import Campaign
from epiframe.operators.aggregation import count_tables_by, join_counts
from epiframe.operators.outcomes import OutcomeRecords, filter_dated_cases

STATE_MONTH = ("state", "year", "month")
OUTCOMES = ("admissions", "deaths")
MEASURES = ("doses", *OUTCOMES)

PANEL_KEYS = ("run_year", *STATE_MONTH)
PANEL_COLUMNS = {
    "run_year": "string",
    "state": "string",
    "year": "int",
    "month": "int",
    "doses": "bigint",
    "admissions": "bigint",
    "deaths": "bigint",
}


def compute_monthly_totals(
    doses: DataFrame, outcomes: OutcomeRecords, campaign: Campaign
) -> DataFrame:
    """Count doses and dated cases by run, state and month, including months that have only outcomes."""
    cases = {
        name: filter_dated_cases(records, campaign.diagnoses)
        for name, records in outcomes.items()
    }
    totals = count_tables_by({"doses": doses, **cases}, ["source_year", *STATE_MONTH])
    return totals.withColumnRenamed("source_year", "run_year")


def filter_months_with_doses(totals: DataFrame) -> DataFrame:
    """Keep monthly totals that have doses. Outcomes in months without doses are excluded from the panel."""
    return totals.filter(col("doses") > 0)


def build_panel(
    doses: DataFrame, outcomes: OutcomeRecords, campaign: Campaign
) -> DataFrame:
    """Build a panel with one row per run, state and month that has doses. Null states and months get their own rows."""
    return filter_months_with_doses(compute_monthly_totals(doses, outcomes, campaign))


def build_source_state_panels(
    doses: DataFrame, outcomes: OutcomeRecords, campaign: Campaign
) -> DataFrame:
    """Build a separate panel from each source state's data and return them all in one DataFrame.

    A state also vaccinates residents of other states. Those rows have no outcomes, and their keys also appear
    under other source states.
    """
    cases = {
        name: filter_dated_cases(records, campaign.diagnoses).withColumn(
            "source_state", col("state")
        )
        for name, records in outcomes.items()
    }
    totals = count_tables_by(
        {"doses": doses, **cases}, ["source_year", "source_state", *STATE_MONTH]
    )
    return filter_months_with_doses(totals).withColumnRenamed("source_year", "run_year")


def join_outcomes(
    dose_counts: DataFrame,
    admission_counts: DataFrame | None = None,
    death_counts: DataFrame | None = None,
    keys: Sequence[str] = STATE_MONTH,
) -> DataFrame:
    """Left-join separately aggregated outcome counts to dose counts, giving a panel at any grain.

    Every dose count row is kept. An omitted outcome adds no column, and conflicting column names are suffixed with
    the register's abbreviation: ``_sih`` for hospitals and ``_sim`` for deaths.
    """
    return join_counts(
        join_counts(dose_counts, admission_counts, keys, "_sih"),
        death_counts,
        keys,
        "_sim",
    )
