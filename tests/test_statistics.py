import math
import random
import statistics

import pytest
from pyspark.sql.functions import lit

from epiframe.functions.statistics import pearson_p_value
from epiframe.operators.aggregation import count_by
from epiframe.operators.statistics import (
    compute_five_number_summary,
    pearson_test,
    with_gap_score,
    with_trend_line,
)
from tests.support.comparison import rows


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        ([1, 2, 3, 4], [1, 3, 2, 4], (4, 0.8, 0.2)),
        ([1, 2, 3, 4, 5], [2, 1, 4, 3, 5], (5, 0.8, 0.104088039)),
        ([1, 2, 3, 4, None, 9], [1, 3, 2, 4, 9, None], (4, 0.8, 0.2)),
        ([1, 2, 3], [1, 2, 1], (3, 0.0, 1.0)),
        ([0.1, 0.2, 0.7], [-0.3, -0.6, -2.1], (3, -1.0, 0.0)),
        ([1, 2], [1, 3], (2, None, None)),
        ([1, 2, 3, 4, 5, 6, None], [0.1] * 6 + [7], (6, None, None)),
        ([], [], (0, None, None)),
    ],
)
def test_pearson(table, x, y, expected):
    (result,) = rows(
        pearson_test(table("x double, y double", *zip(x, y, strict=True)), "x", ["y"])
    )
    assert result[1:] == pytest.approx(expected)


def test_tiny_p_values_preserve_relative_accuracy(spark):
    # With 2m degrees of freedom, the p-value is |r| times the tail (terms k >= m) of the series for 1 / sqrt(1 - x).
    r, sample_size = 0.98, 402
    terms = [math.comb(2 * k, k) / 4**k * (1 - r * r) ** k for k in range(200, 215)]
    p_value = (
        spark.range(1).select(pearson_p_value(lit(r), lit(sample_size))).first()[0]
    )
    assert 0 < p_value < 1e-280
    assert math.isclose(p_value, r * sum(terms), rel_tol=1e-9)


@pytest.mark.parametrize(
    ("x", "y", "expected"),
    [
        ([1, 2, 3, 4], [1, 3, 2, 4], (0.8, 0.5, 0.64, 1.3)),
        ([1, 2, 3], [7, 7, 7], (0.0, 7.0, None, 7.0)),
        ([1, 1, 1], [1, 2, 3], (None, None, None, None)),
    ],
)
def test_trend_line(table, x, y, expected):
    trend_df = with_trend_line(table("x int, y int", *zip(x, y, strict=True)), "x", "y")
    assert rows(trend_df)[0][2:] == pytest.approx(expected)


def test_five_number_summary_matches_python_reference(table):
    rng = random.Random(0)
    groups = {
        size: sorted(rng.randrange(-2, 30) for _ in range(size))
        for size in range(1, 14)
    }
    groups[0] = [10, 20, 30, 40]
    ages_df = table(
        "g int, age int",
        *((group, age) for group, ages in groups.items() for age in ages)
    )

    def nearest_quantile(ages: list[int], quantile: float) -> int:
        return ages[math.floor((len(ages) - 1) * quantile + 0.5)]

    result = rows(
        compute_five_number_summary(
            count_by(ages_df, ["g", "age"]), "age", "doses", ["g"]
        )
    )
    assert result[0] == (0, 4, 10, 20, 25.0, 30, 40)
    assert result == [
        (
            group,
            len(ages),
            ages[0],
            nearest_quantile(ages, 0.25),
            statistics.median(ages),
            nearest_quantile(ages, 0.75),
            ages[-1],
        )
        for group, ages in sorted(groups.items())
    ]


def test_gap_score_is_highest_for_low_doses_and_high_admissions(table):
    scored_df = with_gap_score(
        table("doses int, admissions int", (100, 10), (50, 20), (25, 0))
    )
    assert rows(scored_df) == [
        (25, 0, 0.25, 0.0, 0.0),
        (50, 20, 0.5, 1.0, 0.5),
        (100, 10, 1.0, 0.5, 0.0),
    ]


@pytest.mark.parametrize(
    ("schema", "places"),
    [
        ("doses int, admissions int", [(9, 0), (1, 0)]),
        ("doses int, admissions int", [(0, 9), (0, 1)]),
        ("doses int", [(9,), (1,)]),
    ],
)
def test_gap_score_is_zero_when_a_metric_is_missing_or_all_zero(table, schema, places):
    scored_df = with_gap_score(table(schema, *places))
    assert (
        rows(scored_df, "doses_norm", "admissions_norm", "gap_score")
        == [(None, None, 0.0)] * 2
    )
