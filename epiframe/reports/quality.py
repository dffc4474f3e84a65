"""Data quality reports for the dose register: invalid records, false vaccine matches, late entries and replacements."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    max_by,
    struct,
    substring,
    to_date,
    when,
    window,
)

from epiframe.codes import FEMALE, FALSE_POSITIVE_KEYWORDS, MALE, RACE_CODE_LABELS
from epiframe.functions.ages import is_usable_age
from epiframe.functions.dates import iso_date
from epiframe.functions.ratios import safe_divide
from epiframe.functions.text import contains_any_keyword
from epiframe.operators.aggregation import count_by, count_tables_by
from epiframe.operators.graph import connected_components
from epiframe.operators.skew import salted_lookup_join, with_matched_code
from epiframe.sources.workspace import materialize

VALIDATION_RULES = ("date", "folder", "age", "state", "municipality", "sex", "race")


def with_failed_rules(
    raw_doses: DataFrame, states: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Add ``failed_rules`` to raw doses: an array of the validation rules each record fails, empty if it is valid.

    The rules catch errors that preparation silently ignores: dates that are invalid or outside their partition's
    month, non-numeric or implausible ages, and codes missing from the reference data.
    """
    municipality_codes = municipalities.select("municipality")
    enriched = with_matched_code(
        raw_doses, "sg_uf_paciente", states.select("state"), "listed_state"
    )
    enriched = with_matched_code(
        enriched, "co_municipio_paciente", municipality_codes, "listed_municipality"
    )
    has_valid_date = iso_date(col("dt_vacina")).isNotNull()
    checks = {
        "date": has_valid_date,
        "folder": ~has_valid_date
        | (substring("dt_vacina", 1, 7) == concat_ws("-", "ano", "mes")),
        "age": is_usable_age(col("nu_idade_paciente")),
        "state": col("listed_state").isNotNull(),
        "municipality": col("listed_municipality").isNotNull(),
        "sex": col("tp_sexo_paciente").isin(FEMALE, MALE),
        "race": col("co_raca_cor_paciente").isin(*RACE_CODE_LABELS),
    }
    failures = [
        when(~coalesce(checks[rule], lit(False)), lit([rule])).otherwise(array())
        for rule in VALIDATION_RULES
    ]
    return enriched.select(*raw_doses.columns, concat(*failures).alias("failed_rules"))


def count_rule_failures(
    checked_doses: DataFrame, failing_doses: DataFrame
) -> DataFrame:
    """Count checked and failed raw doses per source year, source state and validation rule."""
    source_cols = [col("ano").alias("source_year"), col("uf").alias("source_state")]
    tables = {
        "checked": count_by(checked_doses, source_cols, "checked").withColumn(
            "rule", explode(lit(list(VALIDATION_RULES)))
        ),
        "failed": failing_doses.select(
            *source_cols, explode("failed_rules").alias("rule")
        ),
    }
    return count_tables_by(tables, ["source_year", "source_state", "rule"])


def keyword_exclusion_impact(
    doses: DataFrame, keywords: Iterable[str] = FALSE_POSITIVE_KEYWORDS
) -> DataFrame:
    """Count the dose records per state and age band that excluding these vaccine name keywords would remove."""
    return (
        doses.groupBy("state", "age_band")
        .agg(
            count("*").alias("doses"),
            count_if(contains_any_keyword("vaccine_name", keywords)).alias("excluded"),
        )
        .withColumn("remaining", col("doses") - col("excluded"))
        .withColumn("excluded_share", safe_divide("excluded", "doses"))
    )


def entry_delay_days() -> Column:
    """Return the calendar days from dose date to register entry, negative if the entry predates the dose."""
    return datediff(to_date("entered_at"), "dose_date")


def reporting_delay(doses: DataFrame) -> DataFrame:
    """Bucket dated dose records by entry delay per source state and month. Null or negative delays count as unknown."""
    delay = col("delay")
    return (
        doses.dropna(subset="dose_date")
        .withColumn("delay", when(entry_delay_days() >= 0, entry_delay_days()))
        .groupBy("source_state", "period")
        .agg(
            count("*").alias("doses"),
            count_if(delay == 0).alias("same_day"),
            count_if(delay.between(1, 7)).alias("within_7"),
            count_if(delay.between(8, 30)).alias("within_30"),
            count_if(delay > 30).alias("over_30"),
            count_if(delay.isNull()).alias("unknown_delay"),
            avg(delay).alias("mean_delay"),
        )
    )


def rolling_week_doses(doses: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Count timely and late dose records per source state over seven-day windows that slide by one day.

    Undated doses are excluded. Doses without an entry time count as timely.
    """
    sliding_window = window(col("dose_date").cast("timestamp_ntz"), "7 days", "1 day")
    return (
        doses.withColumn(
            "late", coalesce(entry_delay_days() > late_after_days, lit(False))
        )
        .groupBy("source_state", sliding_window)
        .agg(
            count_if(~col("late")).alias("timely_doses"),
            count_if("late").alias("late_doses"),
        )
        .select(
            "source_state",
            to_date("window.start").alias("first_day"),
            date_sub(to_date("window.end"), 1).alias("last_day"),
            "timely_doses",
            "late_doses",
        )
    )


def group_replacement_records(raw_doses: DataFrame) -> DataFrame:
    """Group records into connected components of the replacement graph and flag the latest record in each.

    Handles chains, branches and cycles. ``family_id`` is the smallest record ID in the component. The latest record
    is chosen by entry time, with ties broken by the highest ID. Edges to records missing from the register are ignored.
    """
    record_id = col("co_documento")
    replaced_id = col("co_troca_documento")
    edges = materialize(
        raw_doses.filter(record_id != replaced_id)
        .select(record_id, replaced_id)
        .distinct()
    )
    node_ids = edges.select(
        explode(array(record_id, replaced_id)).alias("co_documento")
    )
    latest_entries = raw_doses.groupBy(record_id).agg(
        F.max("dt_entrada_rnds").alias("entered_at")
    )
    records = materialize(
        latest_entries.join(node_ids.distinct(), "co_documento", "left_semi")
    )

    target_ids = records.select(record_id.alias("co_troca_documento"))
    valid_edges = materialize(
        salted_lookup_join(
            edges,
            target_ids,
            "co_troca_documento",
            spread_by="co_documento",
            how="left_semi",
        )
    )
    components = connected_components(valid_edges).withColumnRenamed(
        "node", "co_documento"
    )
    component_stats = (
        components.join(records, "co_documento")
        .groupBy("component")
        .agg(
            F.min(record_id).alias("family_id"),
            count("*").alias("family_size"),
            max_by(record_id, struct("entered_at", record_id)).alias("newest"),
        )
    )
    members = salted_lookup_join(
        components, component_stats, "component", spread_by="co_documento"
    )
    return members.select(
        record_id,
        "family_id",
        "family_size",
        (record_id == col("newest")).alias("is_newest"),
    )
