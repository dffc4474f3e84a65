"""Panel totals: overall, by month, by state and by year.

Missing outcome columns and null outcome values are treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lag,
    lit,
    lpad,
    stack,
    when,
)

from epiframe.functions.dates import period_label
from epiframe.operators.aggregation import count_by, sum_by, total
from epiframe.operators.panel import MEASURES, STATE_MONTH
from epiframe.operators.statistics import with_gap_score
from epiframe.operators.unions import create_placeholder_row, union_by_name


def panel_kpis(panel: DataFrame) -> DataFrame:
    """Return one row with total doses, admissions and deaths, and the state count; all zeros for an empty panel."""
    return panel.agg(*_kpi_exprs(panel))


def panel_totals(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum doses, admissions and deaths by any of the panel's keys or ``period``. Rows with a null key are dropped."""
    return (
        panel.withColumn("period", period_label())
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*_measure_sum_exprs(panel))
    )


def overview(panel: DataFrame) -> DataFrame:
    """Compute the ``panel_kpis`` metrics at three levels: ``total``, per ``period`` and per non-null ``state``."""
    labelled = panel.select(
        "*",
        stack(
            lit(3),
            lit("total"),
            lit("all"),
            lit("period"),
            period_label(),
            lit("state"),
            col("state"),
        ).alias("level", "label"),
    )
    placeholder = create_placeholder_row(panel.sparkSession, level="total", label="all")
    return (
        union_by_name([labelled.dropna(subset="label"), placeholder])
        .groupBy("level", "label")
        .agg(*_kpi_exprs(panel))
    )


def reconcile_panel(panel: DataFrame, prepared: DataFrame) -> DataFrame:
    """Compare panel sums with ``stored_doses``, in ``total`` and per non-null ``year``, ``period`` and ``state``.

    State-level rows also include the gap score.
    """
    stored_counts = count_by(prepared, STATE_MONTH, "stored_doses")
    labels = {
        "total": lit("all"),
        "year": lpad("year", 4, "0"),
        "period": period_label(),
        "state": col("state"),
    }
    pairs = (
        column for level, label in labels.items() for column in (lit(level), label)
    )
    combined = union_by_name(
        [
            panel,
            stored_counts,
            create_placeholder_row(panel.sparkSession, stored_doses=0),
        ]
    )
    labelled = combined.select(
        "*", stack(lit(len(labels)), *pairs).alias("level", "label")
    ).dropna(subset="label")
    totals = sum_by(labelled, ["level", "label"], [*MEASURES, "stored_doses"])
    gap_score = when(col("level") == "state", col("gap_score")).alias("gap_score")
    return with_gap_score(totals, within=["level"]).select(*totals.columns, gap_score)


def yearly_kpis(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the ``panel_kpis`` metrics for each given calendar year; all zeros for a year with no panel rows."""
    year_spine = create_placeholder_row(panel.sparkSession, years=list(years)).select(
        explode("years").alias("year")
    )
    return (
        union_by_name([panel.filter(col("year").isin(list(years))), year_spine])
        .groupBy("year")
        .agg(*_kpi_exprs(panel))
    )


def yearly_comparison(panel: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute yearly KPIs with their year-over-year change.

    Partial years are not adjusted, so a May-to-May campaign compares eight months with five. Use
    ``uptake.same_month_comparison`` for a like-for-like comparison.
    """
    year_window = Window.orderBy("year")
    yoy_changes = [
        (col(name) - lag(name).over(year_window)).alias(f"{name}_change")
        for name in MEASURES
    ]
    return yearly_kpis(panel, years).select(
        "year", "doses", "states", "admissions", "deaths", *yoy_changes
    )


def _measure_sum_exprs(panel: DataFrame) -> list[Column]:
    return [
        total(name if name in panel.columns else lit(0)).alias(name)
        for name in MEASURES
    ]


def _kpi_exprs(panel: DataFrame) -> list[Column]:
    return [*_measure_sum_exprs(panel), count_distinct("state").alias("states")]
