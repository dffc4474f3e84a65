"""Import prepared doses cached by an external tool to avoid rereading the raw register."""

from pyspark.sql import DataFrame, SparkSession

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.jobs.analysis import write_analysis
from epiframe.reports.ingestion import profile_prepared_partitions
from epiframe.session import changed_settings
from epiframe.sources.errors import reporting_unreadable_files
from epiframe.sources.layouts import (
    NANOS_AS_LONG_SETTINGS,
    list_cached_partitions,
    read_cached_partitions,
)
from epiframe.sources.prepared_store import PreparedStore
from epiframe.sources.workspace import resolve_output_dir, pin_definition
from epiframe.study import Study


@reporting_unreadable_files()
def import_cache(
    spark: SparkSession,
    cache_dir: str,
    output_dir: str | None = None,
    data_dir: str | None = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Import cached doses into the prepared store, write the ``analysis`` tables, and profile the store.

    The cache has one Parquet file or directory per partition, ``cache_pni_<year>/uf_<state>.parquet``, each with legacy
    or current column names. All are validated before any store partition is overwritten. Only ``admissions`` and
    ``states`` are read from ``data_dir``; if it is omitted, the tables that depend on admissions are skipped.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = PreparedStore(spark, output_dir)
    partitions = list_cached_partitions(spark, cache_dir)
    with changed_settings(spark, NANOS_AS_LONG_SETTINGS):
        prepared_doses = read_cached_partitions(spark, partitions)
        pin_definition(spark, store.path, campaign.dose_definition)
        store.write(
            prepared_doses,
            covers=lambda *partition_key: partition_key in partitions,
            regroup=False,
        )
    write_analysis(
        Study(spark, data_dir or cache_dir, campaign), store.read(), output_dir
    )
    return profile_prepared_partitions(store.read())
