"""Vaccination coverage reports. Coverage counts doses, not people, so it can exceed 100%."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc_nulls_last,
    explode,
    greatest,
    lag,
    lit,
    when,
)

from epiframe.campaign import Campaign
from epiframe.codes import ELDERLY_AGE
from epiframe.functions.dates import explode_date_range
from epiframe.functions.ratios import per_100k, percent, safe_divide
from epiframe.operators.aggregation import (
    count_by,
    count_dated_doses,
    join_counts,
    total,
    weight,
)
from epiframe.operators.ordering import with_global_rank, with_row_number
from epiframe.operators.unions import union_by_name


def coverage_by_state(doses: DataFrame, states: DataFrame) -> DataFrame:
    """Compute doses per 100,000 and per 100 residents for each non-null state of residence, ranked highest first.

    Unknown states and states with an unknown population keep their dose counts, have null rates and rank last.
    """
    counts = count_by(doses.dropna(subset="state"), ["state"]).join(
        states, "state", "left"
    )
    rates = counts.select(
        "state",
        "state_name",
        "doses",
        "population",
        per_100k("doses", "population").alias("per_100k"),
        percent("doses", "population").alias("pct"),
    )
    return with_global_rank(rates, [desc_nulls_last("per_100k"), "state"])


def municipal_coverage(doses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute overall and elderly coverage for every municipality, ranked lowest first within each state."""
    dose_weight = weight(doses, "doses")
    counts = doses.groupBy("municipality").agg(
        total(dose_weight).alias("doses"),
        total(when(col("age") >= ELDERLY_AGE, dose_weight)).alias("elderly_doses"),
    )
    rates = join_counts(municipalities, counts, ["municipality"]).select(
        "municipality",
        "state",
        "population",
        "doses",
        "elderly_doses",
        percent("doses", "population").alias("pct"),
        percent("elderly_doses", "elderly_population").alias("elderly_pct"),
    )
    return with_row_number(
        rates,
        [asc_nulls_last("pct"), "municipality"],
        within=["state"],
        name="state_pos",
    )


def coverage_inequality(doses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Measure population-weighted coverage inequality across each state's populated municipalities.

    ``gini`` is 0 when coverage is equal and approaches 1 when all doses go to a small share of the population.
    ``shortfall`` is the number of doses needed to raise every municipality to the state's current coverage.
    """
    populated = municipalities.filter(col("population") > 0)
    counts = join_counts(populated, count_by(doses, ["municipality"]), ["municipality"])
    n_doses = col("doses")
    population = col("population")
    state_window = Window.partitionBy("state")
    cum_doses = F.sum(n_doses).over(
        state_window.orderBy(safe_divide(n_doses, population), "municipality")
    )
    expected_doses = population * safe_divide(
        F.sum(n_doses).over(state_window), F.sum(population).over(state_window)
    )
    return (
        counts.withColumns(
            {
                "lorenz_area": population * (cum_doses - n_doses / 2),
                "lacking": expected_doses - n_doses,
            }
        )
        .groupBy("state")
        .agg(
            count("*").alias("municipalities"),
            count_if(n_doses == 0).alias("without_doses"),
            percent(F.sum(n_doses), F.sum(population)).alias("pct"),
            (
                1
                - 2
                * safe_divide(F.sum("lorenz_area") / F.sum(population), F.sum(n_doses))
            ).alias("gini"),
            F.sum(greatest("lacking", lit(0.0))).alias("shortfall"),
        )
    )


def demographic_coverage(doses: DataFrame, population_groups: DataFrame) -> DataFrame:
    """Compute coverage by state, age band and sex, and compare it with the same group's national coverage."""
    keys = ["state", "age_band", "sex"]
    group_window = Window.partitionBy("age_band", "sex")
    return (
        join_counts(population_groups, count_by(doses, keys), keys)
        .withColumn("pct", percent("doses", "population"))
        .withColumn(
            "national_pct",
            percent(
                F.sum("doses").over(group_window),
                F.sum("population").over(group_window),
            ),
        )
        .withColumn("relative_uptake", safe_divide("pct", "national_pct"))
    )


def priority_group_coverage(
    doses: DataFrame, targets: DataFrame, campaign: Campaign
) -> DataFrame:
    """Compare doses and distinct people with each priority group's target, by calendar year and state of residence.

    Targets apply to every campaign year. Groups with only a target or only doses are included, and null states and
    codes form their own groups. The percentages and ``unreached`` are null unless the target is positive.
    """
    keys = ["year", "state", "group_code"]
    by_person = count_dated_doses(doses, [*keys, "co_paciente"])
    actuals = by_person.groupBy(*keys).agg(
        F.sum("doses").alias("doses"), count("co_paciente").alias("people")
    )
    yearly_targets = targets.withColumn("year", explode(lit(list(campaign.years))))
    grouped = union_by_name([actuals, yearly_targets]).groupBy(*keys)
    counts = grouped.agg(
        F.max("group_name").alias("group_name"),
        F.max("target").alias("target"),
        total("doses").alias("doses"),
        total("people").alias("people"),
    )
    unreached = when(col("target") > 0, greatest(col("target") - col("people"), lit(0)))
    return counts.withColumns(
        {
            "pct": percent("doses", "target"),
            "people_pct": percent("people", "target"),
            "unreached": unreached,
        }
    )


def cumulative_coverage(
    doses: DataFrame, states: DataFrame, campaign: Campaign
) -> DataFrame:
    """Compute doses, their 7-day moving average and cumulative coverage for every state and campaign day."""
    keys = ["state", "dose_date"]
    date_spine = states.withColumn(
        "dose_date", explode_date_range(campaign.first_day, campaign.last_day)
    )
    state_window = Window.partitionBy("state").orderBy("dose_date")
    cum_doses = F.sum("doses").over(
        state_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return join_counts(date_spine, count_by(doses, keys), keys).select(
        *keys,
        "doses",
        avg("doses")
        .over(state_window.rowsBetween(-6, Window.currentRow))
        .alias("avg_7d"),
        cum_doses.alias("cumulative_doses"),
        percent(cum_doses, "population").alias("cumulative_pct"),
    )


def service_gaps(
    doses: DataFrame, municipalities: DataFrame, campaign: Campaign, min_days: int = 28
) -> DataFrame:
    """Find gaps of at least ``min_days`` in which no resident of a municipality received a dose.

    A gap lies between two consecutive dose dates. The days just before and after the campaign act as sentinels, so
    leading and trailing gaps are detected, and a municipality with no doses has one gap spanning the whole campaign.
    """
    locations = municipalities.select("municipality", "state")
    dose_dates = doses.select("municipality", "dose_date").distinct()
    dose_dates = dose_dates.filter(
        col("dose_date").between(campaign.first_day, campaign.last_day)
    )
    end_sentinels = locations.withColumn(
        "dose_date", lit(campaign.last_day + timedelta(days=1))
    )
    previous_date = lag("dose_date").over(
        Window.partitionBy("municipality").orderBy("dose_date")
    )
    return (
        locations.join(dose_dates, "municipality")
        .unionByName(end_sentinels)
        .select(
            "municipality",
            "state",
            coalesce(date_add(previous_date, 1), lit(campaign.first_day)).alias(
                "first_day"
            ),
            date_sub("dose_date", 1).alias("last_day"),
        )
        .withColumn("days", datediff("last_day", "first_day") + 1)
        .filter(col("days") >= min_days)
    )
