"""Hospital burden reports: stay reconciliation, severity, bed occupancy and admission spike alerts."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from epiframe.campaign import Campaign
from epiframe.functions.ages import age_band
from epiframe.functions.dates import explode_date_range, week_start
from epiframe.functions.ratios import to_decimal, percent
from epiframe.operators.aggregation import count_by, join_counts, sum_by, total
from epiframe.operators.outcomes import filter_dated_cases, has_diagnosis
from epiframe.operators.unions import union_by_name

_BED_MEASURES = ("beds", "influenza_beds")


def reconcile_layouts(
    admissions: DataFrame, hospital_stays: DataFrame, campaign: Campaign
) -> DataFrame:
    """Reconcile billing lines with bills for every stay that has a campaign diagnosis in either layout."""
    is_case = has_diagnosis(campaign.diagnoses).cast("int")
    combined = union_by_name(
        [
            admissions.select(
                "n_aih", lit(1).alias("billing_lines"), is_case.alias("influenza_lines")
            ),
            hospital_stays.select(
                "n_aih", lit(1).alias("bills"), is_case.alias("influenza_bills")
            ),
        ]
    )
    has_case_line = col("influenza_lines") > 0
    has_case_bill = col("influenza_bills") > 0
    status = (
        when(col("bills") == 0, "lines_only")
        .when(col("billing_lines") == 0, "stay_only")
        .when(has_case_line & has_case_bill, "agree")
        .otherwise("diagnosis_differs")
    )
    stays = sum_by(
        combined,
        ["n_aih"],
        ["billing_lines", "bills", "influenza_lines", "influenza_bills"],
    )
    return stays.filter(has_case_line | has_case_bill).withColumn("status", status)


def summarize_severity(hospital_stays: DataFrame, campaign: Campaign) -> DataFrame:
    """Summarize ICU use, deaths and length of stay by diagnosis and age band, using the broad case definition.

    Bills are aggregated to one row per stay. Discharge dates after the campaign's last calendar year are treated as
    data entry errors.
    """
    is_valid_discharge = col("discharge_date").between(
        col("event_date"), date(campaign.last_day.year, 12, 31)
    )
    stays = (
        hospital_stays.filter(has_diagnosis(campaign.broad_diagnoses))
        .groupBy("n_aih")
        .agg(
            when(bool_or(has_diagnosis(campaign.diagnoses)), "influenza")
            .otherwise("other")
            .alias("diagnosis"),
            F.max("age").alias("age"),
            F.max(
                when(is_valid_discharge, datediff("discharge_date", "event_date"))
            ).alias("nights"),
            bool_or(col("intensive_days") > 0).alias("intensive"),
            bool_or(col("died") == 1).alias("fatal"),
        )
    )
    return stays.groupBy("diagnosis", age_band("age").alias("age_band")).agg(
        F.count("*").alias("stays"),
        count_if("intensive").alias("intensive_stays"),
        count_if("fatal").alias("died"),
        percent(count_if("fatal"), F.count("*")).alias("fatality_pct"),
        avg("nights").alias("mean_nights"),
    )


def bed_occupancy(hospital_stays: DataFrame, campaign: Campaign) -> DataFrame:
    """Count occupied beds by state and campaign day, under the broad and narrow case definitions.

    To avoid exploding stays into daily rows, each occupancy interval emits a +1 start event and a -1 end event.
    The running sum of these events is the number of occupied beds.
    """
    start_event = struct(col("first_day").alias("day"), lit(1).alias("change"))
    end_event = struct(date_add("last_day", 1).alias("day"), lit(-1).alias("change"))
    daily_deltas = (
        _build_occupancy_intervals(hospital_stays, campaign)
        .select("state", "measure", inline(array(start_event, end_event)))
        .groupBy("state", "day")
        .agg(
            *(
                total(when(col("measure") == name, col("change"))).alias(name)
                for name in _BED_MEASURES
            )
        )
    )
    state_window = Window.partitionBy("state").orderBy("day")
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(state_window) for name in _BED_MEASURES}
        )
        .withColumn("lasts", datediff(lead("day").over(state_window), "day"))
        .filter(col("beds") > 0)
        .withColumn("offset", explode(sequence(lit(0), col("lasts") - 1)))
        .select("state", date_add("day", "offset").alias("stay_date"), *_BED_MEASURES)
    )


def _build_occupancy_intervals(
    hospital_stays: DataFrame, campaign: Campaign
) -> DataFrame:
    """Build non-overlapping date intervals from each stay's bills, per ``measure`` and clipped to the campaign."""
    first_day = col("first_day")
    last_day = col("last_day")
    bills = (
        hospital_stays.filter(
            has_diagnosis(campaign.broad_diagnoses)
            & (col("event_date") <= col("discharge_date"))
        )
        .select(
            "state",
            "n_aih",
            has_diagnosis(campaign.diagnoses).alias("narrow"),
            greatest("event_date", lit(campaign.first_day)).alias("first_day"),
            least("discharge_date", lit(campaign.last_day)).alias("last_day"),
        )
        .distinct()
    )
    stay_window = Window.partitionBy("state", "n_aih", "measure").orderBy(
        first_day, last_day
    )
    covered_until = F.max(last_day).over(
        stay_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bills.filter(first_day <= last_day)
        .withColumn("measure", explode(lit(list(_BED_MEASURES))))
        .filter(col("narrow") | (col("measure") == "beds"))
        .withColumn("first_day", greatest(first_day, date_add(covered_until, 1)))
        .filter(first_day <= last_day)
    )


def weekly_admissions(
    admissions: DataFrame,
    states: DataFrame,
    icd_prefixes: Iterable[str],
    first_week: date,
    last_week: date,
) -> DataFrame:
    """Count dated cases for every known state and week between two Sundays, including weeks with no cases."""
    week_spine = states.select(
        "state", explode_date_range(first_week, last_week, step=7).alias("week_start")
    )
    keys = ["state", week_start("event_date").alias("week_start")]
    counts = count_by(filter_dated_cases(admissions, icd_prefixes), keys, "admissions")
    return join_counts(week_spine, counts, ["state", "week_start"])


def weekly_alerts(
    admissions: DataFrame,
    states: DataFrame,
    campaign: Campaign,
    baseline_weeks: int = 8,
    z_threshold: int = 2,
    min_admissions: int = 5,
) -> DataFrame:
    """Flag full campaign weeks in which a state's admissions spike above a rolling baseline.

    A week triggers an alert if its count is at least ``min_admissions`` and more than ``z_threshold`` sample standard
    deviations above the mean of the preceding ``baseline_weeks``.
    """
    first_week, last_week = campaign.whole_weeks
    history_start = first_week - timedelta(weeks=baseline_weeks)
    weekly_counts = weekly_admissions(
        admissions, states, campaign.diagnoses, history_start, last_week
    )

    # Square and cross-multiply the z-score test so rounding cannot trigger an alert exactly at the threshold.
    count, n = col("admissions"), baseline_weeks
    baseline_window = (
        Window.partitionBy("state").orderBy("week_start").rowsBetween(-n, -1)
    )
    baseline_sum = to_decimal(F.sum(count).over(baseline_window))
    scaled_excess = n * count - baseline_sum
    scaled_variance = (
        n * F.sum(to_decimal(count) * count).over(baseline_window)
        - baseline_sum * baseline_sum
    )
    is_spike = (scaled_excess > 0) & (
        (n - 1) * scaled_excess * scaled_excess > z_threshold**2 * n * scaled_variance
    )
    return weekly_counts.select(
        "*",
        avg(count).over(baseline_window).alias("baseline_mean"),
        stddev_samp(count).over(baseline_window).alias("baseline_sd"),
        ((count >= min_admissions) & is_spike).alias("alert"),
    ).filter(col("week_start") >= first_week)
