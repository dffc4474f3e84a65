"""Profiling and completeness reports for ingested data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from epiframe.campaign import Campaign
from epiframe.codes import FEMALE
from epiframe.operators.aggregation import sum_by
from epiframe.operators.ordering import top_n_per_group, with_global_row_number
from epiframe.operators.outcomes import has_diagnosis
from epiframe.operators.preparation import is_campaign_vaccine, is_in_period
from epiframe.operators.unions import union_by_name, union_with_source_label

_PREVIEW_COLUMNS = (
    "co_documento",
    "dt_vacina",
    "ds_vacina",
    "sg_uf_paciente",
    "nu_idade_paciente",
)


def dose_funnel(raw_doses: DataFrame, campaign: Campaign) -> DataFrame:
    """Count raw doses per delivery at each filter stage: all rows, campaign vaccine, then campaign period."""
    deliveries = raw_doses.withColumnsRenamed(
        {"ano": "source_year", "uf": "source_state"}
    )
    return _count_funnel_stages(
        deliveries, is_campaign_vaccine(campaign), is_in_period(campaign)
    )


def outcome_funnel(records: DataFrame, campaign: Campaign) -> DataFrame:
    """Count typed records per extract at each filter stage: all rows, campaign diagnosis, then valid event date."""
    extracts = records.withColumnRenamed("state", "source_state")
    return _count_funnel_stages(
        extracts, has_diagnosis(campaign.diagnoses), col("event_date").isNotNull()
    )


def _count_funnel_stages(
    df: DataFrame, is_relevant: Column, is_valid: Column
) -> DataFrame:
    return df.groupBy("source_year", "source_state").agg(
        count("*").alias("rows_read"),
        count_if(is_relevant).alias("influenza_rows"),
        count_if(is_relevant & is_valid).alias("kept_rows"),
    )


def delivery_status(
    registers: Mapping[str, DataFrame], states: DataFrame, campaign: Campaign
) -> DataFrame:
    """Report each register's delivery status by state and campaign year. Panels show missing data only as zeros.

    ``status`` is ``missing`` if there are no rows, ``undated`` if no row has a date, ``unexpected`` for a non-campaign
    year or an unknown state, and ``delivered`` otherwise.

    Args:
        registers: DataFrames with ``source_year``, ``source_state`` and ``date_text``, keyed by register name.
        states: The states expected to deliver data.
        campaign: The campaign that defines the expected years.
    """
    keys = ["register", "source_year", "source_state"]
    tables = {
        name: table.select("source_year", "source_state", "date_text")
        for name, table in registers.items()
    }
    delivered = union_with_source_label(tables, "register").select(
        *keys,
        lit(1).alias("rows_read"),
        isnotnull("date_text").cast("int").alias("rows_with_date"),
    )
    expected = (
        states.select(col("state").alias("source_state"), lit(1).alias("due"))
        .withColumn("register", explode(lit(list(registers))))
        .withColumn("source_year", explode(lit([str(year) for year in campaign.years])))
    )
    status = (
        when(col("rows_read") == 0, "missing")
        .when(col("rows_with_date") == 0, "undated")
        .when(col("due") == 0, "unexpected")
        .otherwise("delivered")
    )
    counts = sum_by(
        union_by_name([delivered, expected]),
        keys,
        ["rows_read", "rows_with_date", "due"],
    )
    return counts.withColumn("status", status).drop("due")


def profile_raw_partitions(raw_doses: DataFrame) -> DataFrame:
    """Return the row count and the min and max date strings for each partition of the raw dose register."""
    return raw_doses.groupBy("ano", "mes", "uf").agg(
        count("*").alias("rows_read"),
        F.min("dt_vacina").alias("min_dt"),
        F.max("dt_vacina").alias("max_dt"),
    )


def distinct_vaccines(raw_doses: DataFrame, campaign: Campaign) -> DataFrame:
    """List the distinct vaccine names matching the campaign keywords, numbered in code point order.

    Names are free text, so their cardinality can grow with the register. Row numbering is therefore distributed.
    """
    names = raw_doses.filter(is_campaign_vaccine(campaign)).select(
        col("ds_vacina").alias("vaccine_name")
    )
    return with_global_row_number(names.distinct(), ["vaccine_name"])


def preview(raw_doses: DataFrame, campaign: Campaign, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` raw records of the campaign vaccine by record ID, regardless of file layout."""
    records = raw_doses.filter(is_campaign_vaccine(campaign)).select(*_PREVIEW_COLUMNS)
    return top_n_per_group(records, _PREVIEW_COLUMNS, limit).select(
        "pos", *_PREVIEW_COLUMNS
    )


def profile_prepared_partitions(prepared: DataFrame) -> DataFrame:
    """Profile each prepared partition by calendar year (including null) to validate an import against its source."""
    count_aliases = {
        "state": "states",
        "municipality": "municipalities",
        "race_code": "race_codes",
        "group_name": "group_names",
    }
    keys = ["source_year", "source_state", "year"]
    # Multiple distinct counts expand every input row, so pre-aggregate by code combination first.
    pre_aggregated = prepared.groupBy(*keys, *count_aliases).agg(
        count("*").alias("doses"),
        count_if(col("sex") == FEMALE).alias("female_doses"),
        F.sum(col("age").cast("double")).alias("years_lived"),
    )
    return pre_aggregated.groupBy(*keys).agg(
        F.sum("doses").alias("doses"),
        *(
            count_distinct(column).alias(alias)
            for column, alias in count_aliases.items()
        ),
        F.sum("female_doses").alias("female_doses"),
        (F.sum("years_lived") / F.sum("doses")).alias("mean_age"),
    )
