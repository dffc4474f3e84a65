"""Parse hospital and death records into a common schema and select cases by diagnosis.

A parsed record has ``source_year``, ``state``, ``icd_code``, ``date_text`` and ``event_date``. Its state comes from
the source extract, so it is the location of the hospital or the place of death.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, when, year

from epiframe.campaign import Campaign
from epiframe.functions.ages import certificate_age, plausible_age
from epiframe.functions.dates import day_first_date, period_label, year_first_date
from epiframe.functions.text import starts_with_any

# Parsed records keyed by the name of their count column, such as "admissions" or "deaths".
type OutcomeRecords = Mapping[str, DataFrame]

_EXTRACT_COLUMN_RENAMES = {"ano": "source_year", "uf": "state"}


def parse_admissions(raw_df: DataFrame) -> DataFrame:
    """Parse hospital billing lines. The panel counts each line as an admission, though a stay can have many."""
    renames = {
        "sp_naih": "n_aih",
        "sp_cidpri": "icd_code",
        "sp_dtinter": "date_text",
        "sp_m_pac": "municipality",
    }
    records = raw_df.withColumnsRenamed(renames | _EXTRACT_COLUMN_RENAMES)
    return records.withColumn("event_date", year_first_date(col("date_text")))


def parse_hospital_stays(raw_df: DataFrame) -> DataFrame:
    """Parse billing records in the hospital summary layout. ``event_date`` is the admission date."""
    renames = {
        "diag_princ": "icd_code",
        "dt_inter": "date_text",
        "munic_res": "municipality",
        "sexo": "sex",
        "uti_dias": "intensive_days",
        "morte": "died",
    }
    return raw_df.withColumnsRenamed(renames | _EXTRACT_COLUMN_RENAMES).withColumns(
        {
            "event_date": year_first_date(col("date_text")),
            "discharge_date": year_first_date(col("dt_saida")),
            "age": plausible_age(col("idade")),
        }
    )


def parse_deaths(raw_df: DataFrame) -> DataFrame:
    """Parse death certificates. ``icd_code`` is the underlying cause of death."""
    renames = {
        "causabas": "icd_code",
        "dtobito": "date_text",
        "codmunres": "municipality",
        "sexo": "sex",
        "atestado": "all_causes",
    }
    return raw_df.withColumnsRenamed(renames | _EXTRACT_COLUMN_RENAMES).withColumns(
        {
            "event_date": day_first_date(col("date_text")),
            "age": certificate_age(col("idade")),
        }
    )


def has_diagnosis(prefixes: Iterable[str], column: str = "icd_code") -> Column:
    """Check whether the ICD-10 code starts with any prefix. Matching is case-sensitive and does not trim whitespace."""
    return starts_with_any(column, prefixes)


def filter_dated_cases(records: DataFrame, prefixes: Iterable[str]) -> DataFrame:
    """Keep parsed records with a matching diagnosis and a valid date, and add that date's year, month and period."""
    return (
        records.filter(has_diagnosis(prefixes) & col("event_date").isNotNull())
        .withColumns({"year": year("event_date"), "month": month("event_date")})
        .withColumn("period", period_label())
    )


def filter_campaign_cases(
    records: DataFrame, campaign: Campaign, broad: bool = False
) -> DataFrame:
    """Return cases dated within the campaign period, using its narrow or broad case definition."""
    cases = filter_dated_cases(
        records, campaign.broad_diagnoses if broad else campaign.diagnoses
    )
    return cases.filter(
        col("event_date").between(campaign.first_day, campaign.last_day)
    )


def count_monthly_cases_with_undated(
    records: DataFrame, prefixes: Iterable[str]
) -> DataFrame:
    """Count cases by extract and month, defaulting to January of the source year for extracts with no dates.

    Whether an extract has dates is determined from all its records, in the same pass that counts the cases. In an
    extract that has dates, cases with an unparseable date are dropped as usual.
    """
    extract_keys = ["source_year", "state"]
    is_case = has_diagnosis(prefixes)
    case_date = when(is_case, col("event_date"))
    counts = records.groupBy(
        *extract_keys, year(case_date).alias("year"), month(case_date).alias("month")
    ).agg(count_if(is_case).alias("cases"), count("date_text").alias("dates"))
    is_undated = col("undated")
    extract_year = when(
        col("source_year").rlike(r"^\d{4}\z"), col("source_year").try_cast("int")
    )
    return (
        counts.withColumn(
            "undated", F.sum("dates").over(Window.partitionBy(*extract_keys)) == 0
        )
        .withColumn("year", when(is_undated, extract_year).otherwise(col("year")))
        .withColumn("month", when(is_undated, 1).otherwise(col("month")))
        .filter(col("year").isNotNull() & (col("cases") > 0))
        .select(*extract_keys, "year", "month", "undated", "cases")
    )
