"""Build the analysis reports from the prepared store and export them as CSV."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.jobs.prepare import load_or_prepare
from epiframe.jobs.scope import States, Years, open_study
from epiframe.operators.aggregation import count_by
from epiframe.operators.outcomes import filter_dated_cases, parse_admissions
from epiframe.operators.panel import STATE_MONTH, join_outcomes
from epiframe.operators.statistics import pearson_test
from epiframe.reports import coverage, demographics, priorities, uptake
from epiframe.sources.csv_files import write_csv_tables
from epiframe.sources.errors import MissingInputError, reporting_unreadable_files
from epiframe.sources.filesystem import FileSystem, join
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.schemas import ADMISSIONS, empty_table
from epiframe.sources.workspace import materialize, resolve_output_dir
from epiframe.study import Study

logger = logging.getLogger(__name__)

_RUN_KEYS = ("source_year", *STATE_MONTH)


@reporting_unreadable_files()
def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Write the coverage, demographic, gap and correlation tables to ``analysis`` and return the summary metrics.

    Doses are read from the prepared store, and any missing from it are prepared first. If there is no admissions
    register, the gap and correlation tables are skipped and any left by a previous run are truncated.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    study = open_study(spark, data_dir, years, states, campaign)
    return write_analysis(
        study, load_or_prepare(study, PreparedStore(spark, output_dir)), output_dir
    )


def write_analysis(
    study: Study, prepared_doses: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ``analysis_report`` tables for the given prepared doses and return the summary metrics."""
    analysis_dir = join(output_dir, "analysis")
    # All tables reuse these two aggregates, each of which scans different columns of the dose records.
    dose_counts = materialize(
        count_by(prepared_doses, [*_RUN_KEYS, "age_band", "sex", "race_code"])
    )
    municipality_totals = materialize(uptake.municipality_totals(prepared_doses))
    metrics = uptake.summarize_municipality_totals(municipality_totals, study.campaign)
    tables = {
        "summary_metrics": metrics,
        "coverage_by_state": coverage.coverage_by_state(dose_counts, study.states()),
        "monthly_series": uptake.monthly_series(dose_counts),
        "doses_by_age_band": demographics.doses_by_age_band(dose_counts),
        "doses_by_sex": demographics.doses_by_sex(dose_counts),
        "doses_by_race": demographics.doses_by_race(dose_counts),
        "lowest_municipalities": priorities.lowest_municipalities(municipality_totals),
        **_build_admission_tables(study, dose_counts, analysis_dir),
    }
    write_csv_tables(tables, analysis_dir)
    return metrics


def _build_admission_tables(
    study: Study, dose_counts: DataFrame, analysis_dir: str
) -> dict[str, DataFrame]:
    try:
        return _build_gap_and_correlation_tables(
            study, dose_counts, replace(study, outcomes_optional=False).admissions()
        )
    except MissingInputError as error:
        logger.warning("%s; skipping the gap ranking and the correlation", error)
    empty_admissions = parse_admissions(empty_table(study.spark, ADMISSIONS.columns))
    existing_names = FileSystem(study.spark).names(analysis_dir)
    tables = _build_gap_and_correlation_tables(study, dose_counts, empty_admissions)
    return {
        name: table.limit(0) for name, table in tables.items() if name in existing_names
    }


def _build_gap_and_correlation_tables(
    study: Study, dose_counts: DataFrame, admissions: DataFrame
) -> dict[str, DataFrame]:
    admission_counts = materialize(
        count_by(
            filter_dated_cases(admissions, study.campaign.diagnoses),
            _RUN_KEYS,
            "admissions",
        )
    )
    panel = join_outcomes(
        count_by(dose_counts, _RUN_KEYS), admission_counts, keys=_RUN_KEYS
    )
    return {
        "top_gap_states": priorities.top_gap_states(
            dose_counts, admission_counts, study.states()
        ),
        "pearson_test": pearson_test(panel, "doses", ["admissions"]),
    }
