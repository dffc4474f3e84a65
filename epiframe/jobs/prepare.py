"""Build, backfill and incrementally refresh the prepared store."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from epiframe.campaign import INFLUENZA, Campaign
from epiframe.functions.ratios import to_decimal
from epiframe.jobs.scope import States, Years, open_study
from epiframe.operators.aggregation import count_by, count_tables_by
from epiframe.operators.preparation import PREPARED_COLUMNS, prepare
from epiframe.reports.uptake import sorted_counts
from epiframe.sources.csv_files import write_csv
from epiframe.sources.errors import MissingInputError, reporting_unreadable_files
from epiframe.sources.filesystem import join
from epiframe.sources.partitioned import Covers
from epiframe.sources.prepared_store import (
    PARTITION_KEYS,
    PreparedStore,
    is_in_partitions,
)
from epiframe.sources.registers import Slice
from epiframe.sources.schemas import DOSES
from epiframe.sources.workspace import materialize, resolve_output_dir, pin_definition
from epiframe.study import Study

logger = logging.getLogger(__name__)


@reporting_unreadable_files()
def prepare_doses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Filter, cast and enrich the campaign's doses, and store them partitioned by source year and source state."""
    study = open_study(spark, data_dir, years, states, campaign)
    return rebuild_slices(
        study, PreparedStore(spark, resolve_output_dir(spark, output_dir))
    )


@reporting_unreadable_files()
def refresh_prepared_doses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Load late-arriving and corrected records into the prepared store, rewriting only the affected partitions."""
    study = open_study(spark, data_dir, years, states, campaign)
    return refresh(study, PreparedStore(spark, resolve_output_dir(spark, output_dir)))


@reporting_unreadable_files()
def monthly_doses_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Years = None,
    states: States = None,
    campaign: Campaign = INFLUENZA,
) -> DataFrame:
    """Store the prepared doses and export sorted counts by state and month to ``monthly_doses`` as CSV."""
    output_dir = resolve_output_dir(spark, output_dir)
    counts = materialize(
        sorted_counts(
            prepare_doses(spark, data_dir, output_dir, years, states, campaign)
        )
    )
    write_csv(counts, join(output_dir, "monthly_doses"))
    return counts


def rebuild_slices(study: Study, store: PreparedStore) -> DataFrame:
    """Overwrite every partition the study has source data for, and read the result back from the store.

    Orphaned partitions, whose source data is no longer in the register, are retained but excluded from the result.
    """
    orphaned_partitions = [
        partition
        for partition in store.slices(study.selection)
        if not study.has_delivery(*partition)
    ]
    if orphaned_partitions:
        logger.warning(
            "Leaving stored slices as they are, for lack of a delivery: %s",
            orphaned_partitions,
        )
    fingerprints = _get_source_fingerprints(study)
    _write_slices(study, store, lit(True), covers=study.has_delivery)
    if fingerprints:
        store.note_current(fingerprints)
    return store.read(study.selection).filter(~is_in_partitions(orphaned_partitions))


def load_or_prepare(study: Study, store: PreparedStore) -> DataFrame:
    """Backfill any missing partitions, then read the study's prepared doses from the store.

    The ``origin`` column is ``stored`` for existing partitions and ``source`` for backfilled ones. The backfill is
    skipped if a streaming job maintains the store, or if the register is missing but the store has matching data.
    """
    existing = store.slices(study.selection)
    if existing:
        pin_definition(study.spark, store.path, study.campaign.dose_definition)
    try:
        if not store.is_streamed and (
            not study.register(DOSES).filed_by_slice
            or set(study.deliveries) - set(existing)
        ):
            _write_slices(study, store, ~_source_slice_filter(existing))
    except MissingInputError as error:
        if not existing:
            raise
        logger.warning("%s; serving only the %d stored slices", error, len(existing))
    return store.read(study.selection).withColumn(
        "origin", when(is_in_partitions(existing), "stored").otherwise("source")
    )


def refresh(study: Study, store: PreparedStore) -> DataFrame:
    """Overwrite partitions whose row counts or values differ from the register, and return a per-partition summary.

    If the register is partitioned by year and state, only partitions whose files changed since the last run are read.
    Fingerprints are saved last, so rerunning an interrupted refresh picks up the unfinished partitions.
    """
    counts_before = materialize(
        count_by(store.read(study.selection), PARTITION_KEYS, "doses_before")
    )
    fingerprints = _get_source_fingerprints(study)
    candidates = (
        store.changed_since_noted(fingerprints) if fingerprints else study.deliveries
    )
    changed = _find_changed_slices(study, store, candidates) if candidates else []
    logger.info(
        "Replacing %d slices of %s, out of %d compared",
        len(changed),
        store.path,
        len(candidates),
    )
    if changed:
        _write_slices(
            study,
            store,
            _source_slice_filter(changed),
            covers=lambda *partition: partition in changed,
        )
    if fingerprints and candidates:
        store.note_current(fingerprints)
    counts = count_tables_by(
        {"doses_before": counts_before, "doses_after": store.read(study.selection)},
        PARTITION_KEYS,
    )
    return counts.withColumn("replaced", is_in_partitions(changed))


def _get_source_fingerprints(study: Study) -> dict[Slice, int]:
    register = study.register(DOSES)
    return register.fingerprints(study.selection) if register.filed_by_slice else {}


def _find_changed_slices(
    study: Study, store: PreparedStore, partitions: list[Slice]
) -> list[Slice]:
    """Find partitions that differ from the register using summed row hashes, which ignore row order and file layout."""
    row_hash = to_decimal(xxhash64(*PREPARED_COLUMNS, *map(isnull, PREPARED_COLUMNS)))
    tables = {
        "stored": store.read(study.selection).filter(is_in_partitions(partitions)),
        "due": _read_and_prepare(study, _source_slice_filter(partitions)),
    }
    checksums = count_tables_by(
        {name: df.withColumn(name, row_hash) for name, df in tables.items()},
        PARTITION_KEYS,
    )
    return [
        tuple(row)
        for row in checksums.filter(col("stored") != col("due"))
        .select(*PARTITION_KEYS)
        .collect()
    ]


def _source_slice_filter(partitions: list[Slice]) -> Column:
    return is_in_partitions(partitions, keys=("ano", "uf"))


def _read_and_prepare(study: Study, partition_filter: Column) -> DataFrame:
    return prepare(
        study.register(DOSES).read(study.selection, partition_filter),
        study.states(),
        study.campaign,
    )


def _write_slices(
    study: Study,
    store: PreparedStore,
    partition_filter: Column,
    covers: Covers | None = None,
) -> None:
    prepared = _read_and_prepare(study, partition_filter)
    pin_definition(study.spark, store.path, study.campaign.dose_definition)
    store.write(prepared, covers, regroup=not study.register(DOSES).filed_by_slice)
