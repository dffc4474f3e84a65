"""Export the dashboard tables for a given set of filters."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.jobs.prepare import load_or_prepare
from epiframe.jobs.scope import States, Years, open_study
from epiframe.operators.aggregation import count_by
from epiframe.operators.filters import NO_FILTER, DoseFilter
from epiframe.operators.panel import build_panel
from epiframe.operators.unions import union_with_source_label
from epiframe.reports import associations, demographics, overview, priorities, uptake
from epiframe.sources.appended_panels import PublishedPanels
from epiframe.sources.csv_files import read_csv, write_csv_tables
from epiframe.sources.errors import reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)


@reporting_unreadable_files()
def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
    filters: DoseFilter = NO_FILTER,
) -> DataFrame:
    """Write one CSV table per chart to ``dashboard`` and return the row count of each table.

    Outcome charts use the published or appended panels; missing years are built on the fly. Dose charts use the
    prepared store, after backfilling any missing partitions. ``filters`` applies only to the dose charts.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    study = open_study(spark, data_dir, years, states, campaign)
    store = PreparedStore(spark, output_dir)
    prepared = load_or_prepare(study, store)
    published = PublishedPanels(spark, output_dir, study.selection)
    panel = published.read()
    if missing_years := sorted(
        {year for year, _ in store.slices(study.selection)} - set(published.years)
    ):
        logger.info(
            "Building the panel of %s on the spot, since none is published",
            ", ".join(missing_years),
        )
        missing_study = replace(
            study, selection=replace(study.selection, years=missing_years)
        )
        panel = panel.unionByName(
            build_panel(
                store.read(missing_study.selection), missing_study.outcomes(), campaign
            )
        )

    tables = build_panel_tables(materialize(panel), campaign) | _build_dose_tables(
        filters.apply(prepared)
    )
    dashboard_dir = join(output_dir, "dashboard")
    write_csv_tables(tables, dashboard_dir)
    row_counts = {
        name: read_csv(spark, join(dashboard_dir, name), table.schema).agg(
            count("*").alias("row_count")
        )
        for name, table in tables.items()
    }
    return union_with_source_label(row_counts, "chart")


def build_panel_tables(panel: DataFrame, campaign: Campaign) -> dict[str, DataFrame]:
    """Build the reports derived from the panel, keyed by name."""
    return {
        "overview": overview.overview(panel),
        "outcome_trends": associations.outcome_trends(panel),
        "gap_ranking": priorities.gap_ranking(panel),
        "yearly_comparison": overview.yearly_comparison(panel, campaign.years),
        "yearly_dose_breakdown": uptake.yearly_dose_breakdown(panel),
    }


def _build_dose_tables(doses: DataFrame) -> dict[str, DataFrame]:
    counts = materialize(
        count_by(
            doses, ["year", "month", "region", "age", "age_band", "sex", "race_code"]
        )
    )
    return {
        "demographics": demographics.demographic_profile(counts),
        "campaign_timeline": uptake.campaign_timeline(counts),
        "region_month_matrix": uptake.region_month_pivot(counts),
        "age_histogram": demographics.age_histogram(counts),
        "age_five_numbers": demographics.age_five_numbers(counts),
        "top_priority_groups": uptake.top_priority_groups(doses),
    }
