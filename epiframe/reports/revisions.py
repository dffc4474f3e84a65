"""Reconciliation of dose counts between releases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    to_date,
    when,
)

from epiframe.campaign import Campaign
from epiframe.operators.preparation import (
    is_campaign_vaccine,
    is_in_period,
    parse_doses,
)
from epiframe.operators.versions import version, with_cancelled_flag


def count_revisions(
    raw_doses: DataFrame, campaign: Campaign, cutoff_date: date
) -> DataFrame:
    """Reconcile record counts as of the start of ``cutoff_date`` with current counts, per state and month.

    Each release counts a record once, using its latest version, provided that is a non-cancelled campaign dose.
    Records added to a state and month are ``new_entries`` if they had no rows before the cutoff, and ``corrected_in``
    otherwise. Removed records are ``cancelled`` or ``corrected_out``. Null states and months form their own groups.

    A single aggregation by record ID computes both releases, reducing any number of duplicates to one row.
    Each version feeds either ``then`` or ``since``, never both, and the current version is selected after the shuffle.
    """
    is_before_cutoff = coalesce(to_date("entered_at") < cutoff_date, lit(False))
    records = (
        _versions(raw_doses, campaign)
        .select("co_documento", "version", is_before_cutoff.alias("is_early"))
        .groupBy("co_documento")
        .agg(
            F.max(when(col("is_early"), col("version"))).alias("then"),
            F.max(when(~col("is_early"), col("version"))).alias("since"),
        )
        .withColumn("now", greatest("then", "since"))
    )
    state_months = array_distinct(
        array_compact(array(_release_state_month("then"), _release_state_month("now")))
    )
    exploded = records.withColumn("cell", explode(state_months))
    return exploded.groupBy("cell.state", "cell.period").agg(*_revision_count_exprs())


def _versions(raw_doses: DataFrame, campaign: Campaign) -> DataFrame:
    """Parse raw doses and add a ``version`` struct that includes ``counted`` and ``period`` fields.

    Values that cannot affect a count are set to null. The vaccine only breaks ties between rows with the same date, so
    it is irrelevant outside the campaign period. The state only breaks ties between rows with equal ``counted`` flags.
    """
    in_period = is_in_period(campaign)
    is_counted = col("counted")
    versions = (
        with_cancelled_flag(raw_doses)
        .withColumn(
            "counted", in_period & is_campaign_vaccine(campaign) & ~col("cancelled")
        )
        .withColumn("ds_vacina", when(in_period, col("ds_vacina")))
        .withColumn("sg_uf_paciente", when(is_counted, col("sg_uf_paciente")))
        .withColumn("version", version())
    )
    period = when(is_counted, col("period")).alias("period")
    return parse_doses(versions).withColumn(
        "version", struct("version.*", is_counted, period)
    )


def _release_state_month(release: str) -> Column:
    """Return the (state, period) struct a record is counted under in a release, or null if it is not counted."""
    record = col(release)
    return when(
        record["counted"],
        struct(
            record["sg_uf_paciente"].alias("state"), record["period"].alias("period")
        ),
    )


def _revision_count_exprs() -> list[Column]:
    was_in_group, is_in_group = (
        col("cell").eqNullSafe(_release_state_month(release))
        for release in ("then", "now")
    )
    is_new = col("then").isNull()
    is_cancelled = col("now.cancelled")
    conditions = {
        "doses_before": was_in_group,
        "new_entries": is_new,
        "corrected_in": ~was_in_group & ~is_new,
        "cancelled": is_cancelled,
        "corrected_out": ~is_in_group & ~is_cancelled,
        "doses_after": is_in_group,
    }
    return [count_if(condition).alias(name) for name, condition in conditions.items()]
