"""Write pre-aggregated tables that serve later queries without rescanning the raw records."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.jobs.scope import States, Years, open_study
from epiframe.reports.sketches import estimate_people, people_sketches
from epiframe.reports.uptake import filter_cube
from epiframe.sources.errors import reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.workspace import resolve_output_dir, store_table


@reporting_unreadable_files()
def report_filter_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Write dose counts for every combination of report filters to ``filter_cube`` as Parquet."""
    cube = filter_cube(
        open_study(spark, data_dir, years, states, campaign).prepared_doses()
    )
    return store_table(cube, join(resolve_output_dir(spark, output_dir), "filter_cube"))


@reporting_unreadable_files()
def approx_people_vaccinated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Write distinct-count sketches per state and month to ``people_sketches`` and estimate the people vaccinated."""
    sketches = people_sketches(
        open_study(spark, data_dir, years, states, campaign).doses()
    )
    return estimate_people(
        store_table(
            sketches, join(resolve_output_dir(spark, output_dir), "people_sketches")
        )
    )
