"""Correlation tests, trend lines, exact quartiles and the gap score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    floor,
    inline,
    lit,
    regr_count,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from epiframe.functions.ratios import share_of_maximum
from epiframe.functions.statistics import pearson_p_value, pearson_r


def pearson_test(
    df: DataFrame, measure_col: str, outcome_cols: Sequence[str]
) -> DataFrame:
    """Correlate a measure with each outcome column, in a single pass over a DataFrame of any size.

    Always returns one row per outcome, with the number of complete ``pairs``, ``r`` and its two-sided ``p_value``.
    The last two are null if there are fewer than three pairs or the measure is constant.
    """
    x = col(measure_col)
    correlations = [
        struct(
            lit(name).alias("outcome"),
            regr_count(name, x).alias("pairs"),
            pearson_r(x, col(name)).alias("r"),
        )
        for name in outcome_cols
    ]
    return (
        df.agg(array(*correlations).alias("results"))
        .select(inline("results"))
        .withColumn("p_value", pearson_p_value(col("r"), col("pairs")))
    )


def with_trend_line(
    df: DataFrame, x: str, y: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each group's least-squares ``slope``, ``intercept`` and ``r2``, and each row's ``fitted`` value.

    All are null if ``x`` is constant, and ``r2`` is null if ``y`` is constant. Intended for aggregated data, since
    each window partition is processed by a single task.
    """
    window = Window.partitionBy(*within)
    x_varies, y_varies = (
        F.min(name).over(window) < F.max(name).over(window) for name in (x, y)
    )
    return df.withColumns(
        {
            "slope": when(x_varies, regr_slope(y, x).over(window)),
            "intercept": when(x_varies, regr_intercept(y, x).over(window)),
            "r2": when(x_varies & y_varies, regr_r2(y, x).over(window)),
        }
    ).withColumn("fitted", col("intercept") + col("slope") * col(x))


def compute_five_number_summary(
    df: DataFrame, value_col: str, count_col: str, within: Sequence[str]
) -> DataFrame:
    """Compute each group's total count and exact ``min``, ``q1``, ``median``, ``q3`` and ``max`` from a histogram.

    A quartile is the observed value at the nearest rank, rounding half up. For an even count, the median averages
    the two middle values. The input has one row per distinct value, which avoids sorting the underlying records.
    """
    window = Window.partitionBy(*within)
    cumulative_df = df.withColumns(
        {
            "reached": F.sum(count_col).over(window.orderBy(value_col)),
            "last_index": F.sum(count_col).over(window) - 1,
        }
    )
    last_index = col("last_index")

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("reached") > index, col(value_col)))

    return cumulative_df.groupBy(*within).agg(
        F.sum(count_col).alias(count_col),
        F.min(value_col).alias("min"),
        get_value_at(floor(last_index * 0.25 + 0.5)).alias("q1"),
        (
            get_value_at(floor(last_index / 2)) / 2
            + get_value_at(ceil(last_index / 2)) / 2
        ).alias("median"),
        get_value_at(floor(last_index * 0.75 + 0.5)).alias("q3"),
        F.max(value_col).alias("max"),
    )


def with_gap_score(
    df: DataFrame,
    doses_col: str = "doses",
    admissions_col: str = "admissions",
    within: Sequence[str] = (),
) -> DataFrame:
    """Score locations from 0 to 1, where a higher score means fewer doses and more admissions.

    Adds ``doses_norm`` and ``admissions_norm``, each measure divided by its group maximum, and
    ``gap_score = (1 - doses_norm) * admissions_norm``. If the admissions column is missing or a maximum is not
    positive, both normalised columns are null and every score is 0. Expects one row per location.
    """
    admissions = col(admissions_col) if admissions_col in df.columns else lit(0)
    doses_norm = share_of_maximum(doses_col, *within)
    admissions_norm = share_of_maximum(admissions, *within)
    is_scorable = doses_norm.isNotNull() & admissions_norm.isNotNull()
    return df.withColumns(
        {
            "doses_norm": when(is_scorable, doses_norm),
            "admissions_norm": when(is_scorable, admissions_norm),
        }
    ).withColumn(
        "gap_score",
        coalesce((1 - col("doses_norm")) * col("admissions_norm"), lit(0.0)),
    )
