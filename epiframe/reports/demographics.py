"""Dose breakdowns by recipient age, sex and race."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, when

from epiframe.codes import (
    OTHER_RACE_CODE_LABEL,
    RACE_CODE_LABELS,
    RACE_LABELS,
    UNKNOWN_RACE_LABEL,
)
from epiframe.functions.ages import age_band_order
from epiframe.functions.ratios import share_of_total
from epiframe.functions.text import decode
from epiframe.operators.aggregation import count_by, count_dated_doses
from epiframe.operators.ordering import with_global_rank, with_row_number
from epiframe.operators.statistics import compute_five_number_summary


def doses_by_age_band(doses: DataFrame) -> DataFrame:
    """Count doses by age band. ``pos`` sorts lexicographically (5-11 after 40-49); ``band_order`` sorts by age."""
    counts = count_by(doses, ["age_band"]).withColumn(
        "band_order", age_band_order(col("age_band"))
    )
    return with_global_rank(counts, ["age_band"])


def doses_by_sex(doses: DataFrame) -> DataFrame:
    """Compute dose counts and shares by raw sex code. Null codes are excluded from both."""
    return count_by(doses.dropna(subset="sex"), ["sex"]).withColumn(
        "share", share_of_total("doses")
    )


def doses_by_race(doses: DataFrame) -> DataFrame:
    """Count doses by race label, ranked highest first. Unmapped and null codes form a single group."""
    race = decode("race_code", RACE_LABELS, UNKNOWN_RACE_LABEL).alias("race")
    return with_global_rank(count_by(doses, [race]), [desc("doses"), "race"])


def doses_by_race_code(doses: DataFrame) -> DataFrame:
    """Count doses by raw race code and add its label. Several codes may map to the same label."""
    return count_by(doses, ["race_code"]).select(
        "race_code", _race_code_label("race_code").alias("race"), "doses"
    )


def demographic_profile(doses: DataFrame) -> DataFrame:
    """Compute dose counts and shares by age band, by sex and by race code in one pass. Nulls form their own group."""
    base = count_by(doses, ["age_band", "sex", col("race_code").alias("race")])
    counts = count_by(
        base.unpivot("doses", ["age_band", "sex", "race"], "dimension", "code"),
        ["dimension", "code"],
    )
    dimension = col("dimension")
    code = col("code")
    return counts.select(
        dimension,
        code,
        when(dimension == "race", _race_code_label("code"))
        .otherwise(code)
        .alias("label"),
        "doses",
        share_of_total("doses", "dimension").alias("share"),
        when(dimension == "age_band", age_band_order(code)).alias("band_order"),
    )


def age_histogram(doses: DataFrame) -> DataFrame:
    """Count doses by calendar year and single year of age, numbered by age. Implausible ages are not filtered out."""
    return with_row_number(
        count_dated_doses(doses, ["year", "age"]), ["age"], within=["year"]
    )


def age_five_numbers(doses: DataFrame) -> DataFrame:
    """Compute the exact five-number summary of age by calendar year and region. Null regions form their own group."""
    histogram = count_dated_doses(doses, ["year", "region", "age"])
    summary = compute_five_number_summary(
        histogram, "age", "doses", within=["year", "region"]
    )
    return summary.withColumnsRenamed({"min": "min_age", "max": "max_age"})


def _race_code_label(code_col: str) -> Column:
    return decode(code_col, RACE_CODE_LABELS, OTHER_RACE_CODE_LABEL)
