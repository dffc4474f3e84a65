"""Estimates of the hospital stays and deaths averted by the campaign.

Uses the static model of Kostova et al. (PLoS ONE, 2013). In a group with vaccination coverage ``c`` and vaccine
effectiveness ``e``, each observed case implies ``c e / (1 - c e)`` averted cases.
Indirect protection (herd immunity) is ignored, so the estimate is conservative.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    inline,
    isnull,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from epiframe.campaign import DAYS_TO_PROTECTION, Campaign
from epiframe.codes import FALSE_POSITIVE_KEYWORDS
from epiframe.functions.ages import age_band, is_usable_age
from epiframe.functions.ratios import safe_divide
from epiframe.functions.text import contains_any_keyword
from epiframe.operators.aggregation import count_tables_by
from epiframe.operators.outcomes import filter_campaign_cases


class Effectiveness(NamedTuple):
    """Vaccine effectiveness (relative risk reduction), as a point estimate with plausible lower and upper bounds."""

    low: float
    estimate: float
    high: float


# Planning assumptions. Doses and outcomes share no join key, so effectiveness cannot be measured from the registries.
ASSUMED_EFFECTIVENESS = {
    "admissions": Effectiveness(0.30, 0.40, 0.50),
    "deaths": Effectiveness(0.25, 0.45, 0.60),
}

_GROUP_KEYS = ("state", "age_band")
_Z_95 = 1.959964


def averted_outcomes(
    doses: DataFrame,
    hospital_stays: DataFrame,
    deaths: DataFrame,
    population_groups: DataFrame,
    campaign: Campaign,
    effectiveness: Mapping[str, Effectiveness] = ASSUMED_EFFECTIVENESS,
    days_to_protection: int = DAYS_TO_PROTECTION,
) -> DataFrame:
    """Return ``observed`` and ``averted`` cases, with lower and upper bounds, per state, age band and outcome.

    Each case is weighted by the coverage on its date. Coverage counts each person once, starting ``days_to_protection``
    days after their first dose. The bounds combine the effectiveness range with a 95% Poisson confidence interval
    for the observed count, so the resulting interval is at least as wide as either would give alone.
    """
    if not all(
        0 <= low <= estimate <= high < 1
        for low, estimate, high in effectiveness.values()
    ):
        raise ValueError(
            "Effectiveness is given as low, estimate and high, in that order, from 0 to below 1"
        )
    sources = {
        "people_vaccinated": _get_first_doses(doses).withColumn(
            "day", date_add("dose_date", days_to_protection)
        ),
        "admissions": _get_first_records(hospital_stays, "n_aih", campaign),
        "deaths": _get_first_records(deaths, "numerodo", campaign),
        "population": population_groups.withColumn("day", lit(campaign.first_day)),
    }
    window = Window.partitionBy(*_GROUP_KEYS)
    coverage = safe_divide(
        F.sum("people_vaccinated").over(window.orderBy("day")),
        F.sum("population").over(window),
    )
    outcomes = [
        struct(
            lit(name).alias("outcome"),
            col(name).alias("cases"),
            lit(list(values)).alias("effectiveness"),
        )
        for name, values in effectiveness.items()
    ]
    daily_outcomes = (
        count_tables_by(sources, [*_GROUP_KEYS, "day"])
        .withColumn("coverage", coverage)
        .dropna(subset="coverage")
        .select("*", inline(array(*outcomes)))
    )

    observed = F.sum("cases")
    low, estimate, high = (
        _averted_per_case(col("effectiveness")[index]) for index in range(3)
    )
    return daily_outcomes.groupBy(*_GROUP_KEYS, "outcome").agg(
        F.sum("population").alias("population"),
        F.sum("people_vaccinated").alias("people_vaccinated"),
        observed.alias("observed"),
        (observed * estimate).alias("averted"),
        (_poisson_limit(observed, -_Z_95) * low).alias("averted_low"),
        (_poisson_limit(observed + 1, _Z_95) * high).alias("averted_high"),
    )


def _get_first_doses(doses: DataFrame) -> DataFrame:
    """Return each person's first dose with a valid age, excluding false-positive vaccine matches.

    A record without a patient id is treated as a separate person.
    """
    valid_doses = doses.dropna(subset=["dose_date", "state"]).filter(
        is_usable_age(col("age_text"))
        & ~contains_any_keyword("vaccine_name", FALSE_POSITIVE_KEYWORDS)
    )
    person_keys = ["co_paciente", when(isnull("co_paciente"), col("co_documento"))]
    return (
        valid_doses.groupBy(*person_keys)
        .agg(F.min(struct("dose_date", *_GROUP_KEYS)).alias("first"))
        .select("first.*")
    )


def _get_first_records(
    records: DataFrame, id_column: str, campaign: Campaign
) -> DataFrame:
    case = struct(
        col("event_date").alias("day"), "state", age_band("age").alias("age_band")
    )
    cases = filter_campaign_cases(records, campaign).dropna(subset="age")
    return cases.groupBy(id_column).agg(F.min(case).alias("first")).select("first.*")


def _averted_per_case(effectiveness: Column) -> Column:
    """Aggregate a group's mean averted cases per observed case. A group with no cases uses its final coverage."""
    prevented_fraction = least("coverage", lit(1.0)) * effectiveness
    odds = prevented_fraction / (1 - prevented_fraction)
    return coalesce(
        safe_divide(F.sum(col("cases") * odds), F.sum("cases")), F.max(odds)
    )


def _poisson_limit(count: Column, z: float) -> Column:
    """Compute a Poisson confidence limit using Byar's approximation.

    Pass the count and a negative ``z`` for the lower limit, or the count plus one and a positive ``z`` for the upper.
    """
    return when(
        count > 0, count * (1 - 1 / (9 * count) + z / (3 * sqrt(count))) ** 3
    ).otherwise(0.0)
