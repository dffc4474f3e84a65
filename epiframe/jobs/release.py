"""Run the national release from registers to published reports, reconciled against the prepared store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.jobs.dashboard import build_panel_tables
from epiframe.jobs.panels import export_consolidated
from epiframe.jobs.prepare import load_or_prepare
from epiframe.jobs.scope import States, Years, open_study
from epiframe.jobs.state_panels import StatePanels
from epiframe.reports.overview import reconcile_panel
from epiframe.sources.appended_panels import AppendedPanels
from epiframe.sources.csv_files import write_csv_tables
from epiframe.sources.errors import InputError, reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.workspace import materialize, resolve_output_dir


@reporting_unreadable_files()
def national_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Append the unpublished state panels, consolidate them, and write the panel reports to ``release``.

    Existing partitions and completed panels are left unchanged. Returns a reconciliation of the panel totals against
    the dose counts in the prepared store. A mismatch means one of them is stale, so the job raises ``InputError``
    without writing any reports.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    study = open_study(spark, data_dir, years, states, campaign)
    prepared = load_or_prepare(study, PreparedStore(spark, output_dir))
    StatePanels(study, output_dir).finish(resume=True)
    panel = materialize(AppendedPanels(spark, output_dir).read(study.selection))

    totals = materialize(reconcile_panel(panel, prepared))
    mismatches = totals.filter(col("doses") != col("stored_doses"))
    if mismatch := mismatches.orderBy(
        col("level") != "total", "level", "label"
    ).first():
        raise InputError(
            f"The panel has {mismatch.doses} doses for {mismatch.level} '{mismatch.label}', but the prepared store has "
            f"{mismatch.stored_doses}. Refresh the store and rebuild the state panels from the same register"
        )
    export_consolidated(panel, output_dir)
    write_csv_tables(build_panel_tables(panel, campaign), join(output_dir, "release"))
    return totals
