"""Publish the panel of doses, admissions and deaths."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.functions.dates import period_label
from epiframe.jobs.prepare import rebuild_slices
from epiframe.jobs.scope import States, Years, open_study
from epiframe.operators.panel import (
    MEASURES,
    build_panel,
    compute_monthly_totals,
    filter_months_with_doses,
)
from epiframe.reports.priorities import yearly_gap_ranking
from epiframe.sources.appended_panels import PublishedPanels
from epiframe.sources.csv_files import write_csv
from epiframe.sources.errors import reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.panel_files import YearlyPanels
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.registers import Selection
from epiframe.sources.workspace import materialize, resolve_output_dir


@reporting_unreadable_files()
def national_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Store the prepared doses, combine them with admissions and deaths, and publish one CSV panel per source year.

    All years and states run in a single query plan. Each year's output is overwritten, so it contains only the states
    from the last run that wrote it.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    study = open_study(spark, data_dir, years, states, campaign)
    outcomes = study.outcomes()
    prepared = rebuild_slices(study, PreparedStore(spark, output_dir))
    panel = materialize(build_panel(prepared, outcomes, campaign))
    YearlyPanels(spark, output_dir).write(panel, study.has_delivery)
    return panel


@reporting_unreadable_files()
def yearly_gap_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Publish each source year's panel and rank that year's states by gap score, scanning the registers once."""
    study = open_study(spark, data_dir, years, states, campaign)
    totals = materialize(
        compute_monthly_totals(study.doses(), study.outcomes(), campaign)
    )
    YearlyPanels(spark, resolve_output_dir(spark, output_dir)).write(
        filter_months_with_doses(totals), study.has_delivery
    )
    return yearly_gap_ranking(totals)


@reporting_unreadable_files()
def consolidate_panels(
    spark: SparkSession, output_dir: str, years: Years = None
) -> DataFrame:
    """Union the published and appended yearly panels, add period labels, and export them as a single CSV."""
    return export_consolidated(
        PublishedPanels(spark, output_dir, Selection(years)).read(), output_dir
    )


def export_consolidated(panel: DataFrame, output_dir: str) -> DataFrame:
    """Replace ``consolidated_panel`` by the panel's rows with their periods, in order, and return those."""
    keys = [name for name in panel.columns if name not in MEASURES]
    report = panel.select(*keys, period_label().alias("period"), *MEASURES)
    write_csv(
        report.coalesce(1).sortWithinPartitions(*keys),
        join(output_dir, "consolidated_panel"),
    )
    return report
