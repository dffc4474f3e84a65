"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    date_add,
    date_sub,
    dayofweek,
    explode,
    lit,
    lpad,
    sequence,
    transform,
    try_to_date,
    when,
)

from epiframe.functions.text import byte_slice, is_digit_at


def iso_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    # Spark's parser alone would also accept "2025", "2025-5-1" and the year 0000. Checking three bytes rejects
    # those at a fraction of the cost of a regular expression or a format pattern.
    text = text.cast("string")
    well_formed = (
        (byte_slice(text, 5) == "-")
        & (byte_slice(text, 8) == "-")
        & is_digit_at(text, 10)
        & (text >= "0001")
    )
    return when(well_formed, try_to_date(byte_slice(text, 1, 10)))


def year_first_date(text: Column) -> Column:
    """Parse an eight-digit ``yyyyMMdd`` date, returning null if invalid."""
    return _parse_compact_date(text, year_at=1, month_at=5, day_at=7)


def day_first_date(text: Column) -> Column:
    """Parse an eight-digit ``ddMMyyyy`` date, returning null if invalid."""
    return _parse_compact_date(text, year_at=5, month_at=3, day_at=1)


def _parse_compact_date(
    text: Column, year_at: int, month_at: int, day_at: int
) -> Column:
    year = byte_slice(text, year_at, 4)
    month = byte_slice(text, month_at, 2)
    day = byte_slice(text, day_at, 2)
    return when(
        text.rlike(r"^\d{8}\z") & (year != "0000"),
        try_to_date(concat_ws("-", year, month, day)),
    )


def period_label(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Format a year and month as ``yyyy-MM``, returning null if either is null."""
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month, 2, "0"))


def week_start(day: Column | str) -> Column:
    """Return the start (Sunday) of the epidemiological week containing ``day``."""
    return date_sub(day, dayofweek(day) - 1)


def explode_date_range(start_date: date, end_date: date, step: int = 1) -> Column:
    """Explode each row into one row every ``step`` days from ``start_date`` to ``end_date`` inclusive."""
    if end_date < start_date:
        return explode(array().cast("array<date>"))
    offsets = sequence(lit(0), lit((end_date - start_date).days), lit(step))
    return explode(transform(offsets, lambda offset: date_add(lit(start_date), offset)))


def seconds_since(day: Column, timestamp: Column) -> Column:
    """Return whole seconds from the start of ``day`` to a ``timestamp_ntz`` value, or null if it precedes ``day``."""
    day_start = day.cast("timestamp_ntz")
    return when(timestamp >= day_start, (timestamp - day_start).cast("long"))
