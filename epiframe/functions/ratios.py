"""Rate and share expressions that return null for an invalid denominator instead of raising or returning NaN."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import signum, try_divide, when


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return when(signum(denominator) > 0, try_divide(numerator, denominator))


def percent(count: Column | str, population: Column | str) -> Column:
    """Return the count as a percentage of the population. The result is not capped at 100."""
    return safe_divide(count, population) * 100


def per_100k(count: Column | str, population: Column | str) -> Column:
    """Return the rate per 100,000 population."""
    return safe_divide(count, population) * 100_000


def share_of_total(measure: Column | str, *partition_cols: str) -> Column:
    """Return each row's share of its group total. Use on aggregated data, as each group is processed in one task."""
    return safe_divide(
        measure, F.sum(measure).over(Window.partitionBy(*partition_cols))
    )


def share_of_maximum(measure: Column | str, *partition_cols: str) -> Column:
    """Divide each row's measure by its group maximum. Use on aggregated data, as with ``share_of_total``."""
    return safe_divide(
        measure, F.max(measure).over(Window.partitionBy(*partition_cols))
    )


def to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that products in threshold comparisons do not overflow or lose precision."""
    return count.cast("decimal(20, 0)")
