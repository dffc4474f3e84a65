"""Column expressions for Pearson correlation and its p-value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    reflect,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)

MIN_PAIRS = 3

# Floating-point error can leave the correlation of perfectly linear data a few ULPs away from 1.
_PERFECT_CORRELATION = 1 - 1e-15


def pearson_r(x: Column, y: Column) -> Column:
    """Return an aggregate expression for the Pearson correlation over rows where both values are non-null.

    The result is null with fewer than three such rows or if either column is constant, where ``corr`` would raise.
    """
    is_complete = x.isNotNull() & y.isNotNull()
    is_defined = (
        (regr_count(y, x) >= MIN_PAIRS)
        & _is_non_constant(when(is_complete, x))
        & _is_non_constant(when(is_complete, y))
    )
    r = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(
        is_defined, when(F.abs(r) >= _PERFECT_CORRELATION, signum(r)).otherwise(r)
    )


def _is_non_constant(measure: Column) -> Column:
    """Compare min and max, since a constant column's variance may not be exactly zero after merging partitions."""
    return F.min(measure) < F.max(measure)


def pearson_p_value(r: Column, num_pairs: Column) -> Column:
    """Return the two-sided p-value of a correlation, using Student's t with ``num_pairs - 2`` degrees of freedom.

    This equals the regularised incomplete beta function ``I(1 - r^2; (num_pairs - 2) / 2, 1 / 2)``, evaluated in the
    JVM by Apache Commons Math, which ships with Spark. Avoiding ``1 - CDF`` keeps very small p-values accurate.
    """
    beta = reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        (1 - r) * (1 + r),
        (num_pairs - 2) / 2,
        lit(0.5),
    )
    return when(F.abs(r) == 1, 0.0).when(r.isNotNull(), beta.cast("double"))
