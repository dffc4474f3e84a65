"""Poisson regression with step halving to prevent divergence.

Spark ML's solver always takes full steps and overflows when a few cases occur in locations with extreme feature
values, as happens early in a season. This solver halves each step until it improves the likelihood.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from epiframe.functions.literals import array_literal

_TOLERANCE = 1e-12


def fit_poisson(
    df: DataFrame,
    count: str,
    exposure: str,
    features: Sequence[str],
    max_iter: int = 500,
) -> list[float]:
    """Fit ``count ~ exposure * exp(linear term)`` by maximum likelihood and return the intercept and coefficients.

    Each Newton iteration runs one aggregation that returns a single row, so ``df`` should be materialized. If the
    coefficients are not identifiable, one of the equally good solutions is returned.

    Args:
        df: Training data with no nulls in the columns below.
        count: The column of observed counts, which must not all be zero.
        exposure: The exposure (rate denominator) column, which must be positive.
        features: The feature columns.
        max_iter: The maximum number of iterations before raising an error.
    """
    terms = [lit(1.0), *map(col, features)]
    log_rate = sum(
        (col("coefficients")[index] * term for index, term in enumerate(terms)),
        lit(0.0),
    )
    observed = col(count)
    expected = col(exposure) * exp(log_rate)
    aggregates = [
        F.sum(observed * log_rate - expected).alias("likelihood"),
        array(*(F.sum((observed - expected) * term) for term in terms)).alias(
            "gradient"
        ),
        array(*(array(*(F.sum(expected * a * b) for a in terms)) for b in terms)).alias(
            "information"
        ),
    ]

    def evaluate(candidate: np.ndarray) -> Row:
        return (
            df.withColumn("coefficients", array_literal(candidate.tolist(), "double"))
            .agg(*aggregates)
            .first()
        )

    overall_rate = df.agg(F.sum(count) / F.sum(exposure)).first()[0]
    coefficients = np.array([math.log(overall_rate)] + [0.0] * len(features))
    best_log_likelihood = -math.inf
    step = np.zeros(len(terms))
    for _ in range(max_iter):
        stats = evaluate(coefficients + step)
        if stats.likelihood >= best_log_likelihood - _TOLERANCE * abs(
            best_log_likelihood
        ):
            coefficients = coefficients + step
            best_log_likelihood = stats.likelihood
            step = np.linalg.lstsq(stats.information, stats.gradient)[0]
            if step @ stats.gradient < _TOLERANCE:
                return (coefficients + step).tolist()
        else:
            step /= 2
    raise RuntimeError(f"The regression did not settle in {max_iter} steps")
