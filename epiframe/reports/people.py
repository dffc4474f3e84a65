"""Person-level vaccination reports.

A placeholder person ID can appear on any share of the records, causing data skew. Each report therefore pre-aggregates
to one row per person and day, or per person and municipality, which bounds the rows that one ID sends to a task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    isnotnull,
    lag,
    lit,
    month,
    row_number,
    struct,
    when,
)

from epiframe.campaign import Campaign
from epiframe.codes import FIRST_DOSE, FALSE_POSITIVE_KEYWORDS, SECOND_DOSE
from epiframe.functions.ages import age_band
from epiframe.functions.dates import period_label
from epiframe.functions.ratios import percent, safe_divide
from epiframe.functions.text import contains_any_keyword
from epiframe.operators.aggregation import count_by, sum_by, total
from epiframe.operators.preparation import with_region
from epiframe.operators.skew import broadcast_if_small, with_matched_code
from epiframe.operators.unions import create_placeholder_row, union_by_name

_AREA_LEVELS = ("region", "state", "municipality")


def filter_identified_doses(doses: DataFrame) -> DataFrame:
    """Return the doses that have both a person ID and a dose date."""
    return doses.dropna(subset=["co_paciente", "dose_date"])


def people_rollup(
    doses: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Roll up dose counts and exact distinct person counts by municipality, state, region and country.

    Areas are based on the municipality of residence, and a person counts once in each area where they appear.
    """
    counts = _people_by_municipality(doses, municipalities, states).withColumn(
        "country", lit("all")
    )
    level_structs = [
        struct(
            lit(level).alias("level"),
            col(level).alias("area"),
            col(f"{level}_people").alias("people"),
        )
        for level in (*_AREA_LEVELS, "country")
    ]
    areas = counts.select(
        inline(array(*level_structs)), "doses", "unidentified_doses"
    ).dropna(subset="area")
    placeholder = create_placeholder_row(
        doses.sparkSession, level="country", area="all"
    )
    return sum_by(
        union_by_name([areas, placeholder]),
        ["level", "area"],
        ["doses", "people", "unidentified_doses"],
    )


def _people_by_municipality(
    doses: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Count the people each municipality contributes to each level, grouping unknown municipalities under null.

    Each person's municipalities are sorted by region and state, and the person is counted on the first row of each
    area. Unlike distinct counts, these counts are additive, so one sort covers all four levels.
    """
    codes = doses.select("co_paciente", col("municipality").alias("code"))
    matched = with_matched_code(
        codes, "code", municipalities.select("municipality"), "municipality"
    )
    state_lookup = broadcast_if_small(municipalities.select("municipality", "state"))
    dose_counts = count_by(matched, ["co_paciente", "municipality"]).join(
        state_lookup, "municipality", "left"
    )

    person_window = Window.partitionBy("co_paciente").orderBy(*_AREA_LEVELS)
    has_person_id = isnotnull("co_paciente")
    is_first_in = {
        area: ~lag(area).over(person_window).eqNullSafe(col(area))
        for area in _AREA_LEVELS
    }
    is_first_in["country"] = row_number().over(person_window) == 1
    return (
        with_region(dose_counts, states)
        .withColumns(
            {
                f"first_in_{level}": has_person_id & is_first
                for level, is_first in is_first_in.items()
            }
        )
        .groupBy(*_AREA_LEVELS)
        .agg(
            total("doses").alias("doses"),
            total(when(~has_person_id, col("doses"))).alias("unidentified_doses"),
            *(
                count_if(f"first_in_{level}").alias(f"{level}_people")
                for level in is_first_in
            ),
        )
    )


def repeat_dose_intervals(doses: DataFrame, min_days: int = 28) -> DataFrame:
    """Compute the intervals between each person's consecutive dose dates, flagging those under ``min_days``."""
    dose_dates = (
        filter_identified_doses(doses).select("co_paciente", "dose_date").distinct()
    )
    person_window = Window.partitionBy("co_paciente").orderBy("dose_date")
    return (
        dose_dates.withColumn("vaccination_number", row_number().over(person_window))
        .withColumn(
            "days_since_previous",
            datediff("dose_date", lag("dose_date").over(person_window)),
        )
        .filter(col("vaccination_number") > 1)
        .withColumn("too_soon", col("days_since_previous") < min_days)
    )


def season_retention(doses: DataFrame, year: int) -> DataFrame:
    """Compute next-year retention for the cohort vaccinated in ``year``, by month of first dose and age band.

    The age band is based on the person's maximum recorded age in the cohort year.
    """
    in_cohort_year = col("year") == year
    cohort = (
        doses.dropna(subset="co_paciente")
        .groupBy("co_paciente")
        .agg(
            F.min(when(in_cohort_year, col("month"))).alias("month"),
            F.max(when(in_cohort_year, col("age"))).alias("age"),
            bool_or(col("year") == year + 1).alias("came_back"),
        )
        .dropna(subset="month")
    )
    return (
        cohort.groupBy("month", age_band("age").alias("age_band"))
        .agg(count("*").alias("people"), count_if("came_back").alias("returned"))
        .select(
            period_label(lit(year)).alias("first_period"),
            "age_band",
            "people",
            "returned",
        )
        .withColumn("retention", safe_divide("returned", "people"))
    )


def series_completion(
    doses: DataFrame, campaign: Campaign, min_days: int = 28, max_days: int = 90
) -> DataFrame:
    """Count started and completed two-dose series by the source state and month of the first dose.

    Young children need two doses in their first season. A series is complete if a second dose falls ``min_days`` to
    ``max_days`` after the person's earliest first dose. Series started in the campaign's last ``max_days`` are
    excluded because their follow-up period is incomplete.
    """
    series_doses = filter_identified_doses(
        doses.filter(col("dose_code").isin(FIRST_DOSE, SECOND_DOSE))
    )
    by_day = series_doses.groupBy("co_paciente", "dose_date", "dose_code").agg(
        F.min("source_state").alias("source_state")
    )
    is_first = col("dose_code") == FIRST_DOSE
    start = F.min(when(is_first, struct("dose_date", "source_state"))).over(
        Window.partitionBy("co_paciente")
    )
    is_valid_second_dose = ~is_first & datediff("dose_date", "start.dose_date").between(
        min_days, max_days
    )
    series = (
        by_day.withColumn("start", start)
        .filter(date_add("start.dose_date", max_days) <= campaign.last_day)
        .groupBy("co_paciente", "start")
        .agg(bool_or(is_valid_second_dose).alias("is_complete"))
    )
    period = period_label(F.year("start.dose_date"), month("start.dose_date"))
    return (
        series.groupBy("start.source_state", period.alias("period"))
        .agg(count("*").alias("started"), count_if("is_complete").alias("completed"))
        .withColumn(
            "dropout_pct", percent(col("started") - col("completed"), "started")
        )
    )


def reconcile_doses_to_people(doses: DataFrame) -> DataFrame:
    """Reconcile the dose counts used for coverage with distinct person counts, by state of residence.

    Each record counts in the first matching category, so the categories sum to ``doses``: ``lookalike`` (false
    positive vaccine matches), ``untraceable`` (no person ID or date), ``same_day_repeats`` (duplicates for a person
    and date), ``later_vaccinations`` (a person's subsequent dose dates) and ``people``.
    """
    is_false_positive = contains_any_keyword("vaccine_name", FALSE_POSITIVE_KEYWORDS)
    is_traceable = (
        ~col("is_lookalike") & isnotnull("co_paciente") & isnotnull("dose_date")
    )
    vaccinations = (
        doses.withColumn("is_lookalike", is_false_positive)
        .withColumns(
            {
                name: when(is_traceable, col(name))
                for name in ("co_paciente", "dose_date")
            }
        )
        .groupBy("state", "co_paciente", "dose_date")
        .agg(count("*").alias("doses"), count_if("is_lookalike").alias("lookalike"))
        .withColumn("days", lit(1))
    )
    by_person = sum_by(
        vaccinations, ["state", "co_paciente"], ["doses", "lookalike", "days"]
    )
    has_person_id = isnotnull("co_paciente")
    n_doses = col("doses")
    n_days = col("days")
    return by_person.groupBy("state").agg(
        total(n_doses).alias("doses"),
        total("lookalike").alias("lookalike"),
        total(when(~has_person_id, n_doses - col("lookalike"))).alias("untraceable"),
        total(when(has_person_id, n_doses - n_days)).alias("same_day_repeats"),
        total(when(has_person_id, n_days - 1)).alias("later_vaccinations"),
        count("co_paciente").alias("people"),
    )


def person_status(doses: DataFrame) -> DataFrame:
    """Return each person's dose count, first and last dose dates, and latest source state (the maximum, if tied)."""
    date_and_state = struct(
        col("dose_date").alias("last_date"), col("source_state").alias("last_state")
    )
    return (
        filter_identified_doses(doses)
        .groupBy("co_paciente")
        .agg(
            count("*").alias("doses"),
            F.min("dose_date").alias("first_date"),
            F.max(date_and_state).alias("last"),
        )
        .select("co_paciente", "doses", "first_date", "last.*")
    )
