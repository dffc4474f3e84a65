"""Filter, parse and enrich a campaign's doses from the raw immunisation register.

All transformations are row-level, so preparation needs no shuffle and supports both batch and streaming input.
"""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, month, when, year

from epiframe.campaign import Campaign
from epiframe.functions.ages import age_band, typed_age
from epiframe.functions.dates import iso_date
from epiframe.functions.text import byte_slice, contains_any_keyword
from epiframe.operators.skew import broadcast_if_small

# Columns copied unchanged from the register, as a mapping of prepared name to source name.
COPIED_COLUMNS = {
    "vaccine_name": "ds_vacina",
    "dose_code": "co_dose_vacina",
    "dose_name": "ds_dose_vacina",
    "state": "sg_uf_paciente",
    "municipality": "co_municipio_paciente",
    "sex": "tp_sexo_paciente",
    "race_code": "co_raca_cor_paciente",
    "category_code": "co_vacina_categoria_atendimento",
    "category_name": "ds_vacina_categoria_atendimento",
    "group_code": "co_vacina_grupo_atendimento",
    "group_name": "ds_vacina_grupo_atendimento",
}
_PARSED_COLUMNS = {"date_text": "dt_vacina", "age_text": "nu_idade_paciente"}
_RECORD_COLUMNS = {
    "source_year": "ano",
    "source_month": "mes",
    "source_state": "uf",
    "site_municipality": "co_municipio_estabelecimento",
    "lot": "co_lote_vacina",
    "entered_at": "dt_entrada_rnds",
}

# The thirteen source columns that the core reports depend on.
ANALYSIS_COLUMNS = (*_PARSED_COLUMNS.values(), *COPIED_COLUMNS.values())

PREPARED_COLUMNS = {
    "source_year": "string",
    "source_state": "string",
    "dose_date": "date",
    "vaccine_name": "string",
    "dose_code": "string",
    "dose_name": "string",
    "state": "string",
    "municipality": "string",
    "sex": "string",
    "race_code": "string",
    "age": "bigint",
    "category_code": "string",
    "category_name": "string",
    "group_code": "string",
    "group_name": "string",
    "age_band": "string",
    "region": "string",
    "year": "int",
    "month": "int",
    "period": "string",
}


def is_in_period(campaign: Campaign) -> Column:
    """Check whether a raw dose is dated within the campaign period.

    The date is compared as an unparsed string to allow predicate pushdown to the Parquet scan. As a result, an
    invalid date such as 2025-13-45 passes, and the last day is excluded if it has a time component.
    """
    return col("dt_vacina").between(
        campaign.first_day.isoformat(), campaign.last_day.isoformat()
    )


def is_campaign_vaccine(campaign: Campaign) -> Column:
    """Check whether a raw dose's vaccine name contains a campaign keyword and no excluded keywords."""
    return contains_any_keyword(
        "ds_vacina", campaign.vaccine_keywords
    ) & ~contains_any_keyword("ds_vacina", campaign.excluded_keywords)


def parse_doses(raw_df: DataFrame) -> DataFrame:
    """Rename raw dose columns to English, parse the date and age, and derive the age band and date parts.

    The unparsed values remain available as ``date_text`` and ``age_text``. Record and patient IDs keep the source
    names ``co_documento`` and ``co_paciente``, which are used to look them up in the register.
    """
    renames = {
        source: target
        for target, source in (
            COPIED_COLUMNS | _PARSED_COLUMNS | _RECORD_COLUMNS
        ).items()
    }
    parsed_cols, derived_cols = _build_dose_expressions(raw_df.sparkSession)
    return (
        raw_df.withColumnsRenamed(renames)
        .withColumns(parsed_cols)
        .withColumns(derived_cols)
    )


@lru_cache(maxsize=1)
def _build_dose_expressions(
    _session: SparkSession,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build the parsed and derived column expressions, cached per session because nearly every plan uses them."""
    date_text = col("date_text").cast("string")
    parsed_cols = {"dose_date": iso_date(date_text), "age": typed_age(col("age_text"))}
    derived_cols = {
        "age_band": age_band("age"),
        "year": year("dose_date"),
        "month": month("dose_date"),
        "period": when(isnotnull("dose_date"), byte_slice(date_text, 1, 7)),
    }
    return parsed_cols, derived_cols


def campaign_doses(raw_df: DataFrame, campaign: Campaign) -> DataFrame:
    """Return parsed doses for the campaign's vaccine and period. Rows are not deduplicated."""
    return parse_doses(
        raw_df.filter(is_in_period(campaign) & is_campaign_vaccine(campaign))
    )


def with_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add the region for each row's ``state``, or null if the state has no exact match in the lookup table."""
    return df.join(
        broadcast_if_small(states.select("state", "region")), "state", "left"
    )


def prepare(raw_df: DataFrame, states: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the campaign's doses in the prepared store's schema."""
    return with_region(campaign_doses(raw_df, campaign), states).select(
        *PREPARED_COLUMNS
    )
