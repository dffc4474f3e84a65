"""Column expressions for parsing, validating and banding ages."""

from bisect import bisect_right
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    octet_length,
    substring_index,
    when,
)

from epiframe.codes import AGE_BANDS, MAX_PLAUSIBLE_AGE
from epiframe.functions.literals import array_literal
from epiframe.functions.text import is_digit_at

# Spark's cast alone would also accept "30d", "1e2" and "NaN".
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"


def typed_age(text: Column) -> Column:
    """Parse a free-text age into whole years, truncating toward zero. Missing or unparseable ages default to 0."""
    text = text.cast("string")
    is_one_or_two_digits = (
        (octet_length(text) <= 2) & is_digit_at(text, 1) & is_digit_at(text, -1)
    )
    integer_part = when(is_one_or_two_digits, text).when(
        text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1)
    )
    return coalesce(integer_part.try_cast("long"), lit(0))


def is_usable_age(text: Column) -> Column:
    """Check whether a free-text age is a dot-decimal number in the plausible range. Never returns null."""
    parsed_age = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return coalesce(parsed_age.between(0, MAX_PLAUSIBLE_AGE), lit(False))


def plausible_age(age: Column) -> Column:
    """Return the numeric age if it is between 0 and ``MAX_PLAUSIBLE_AGE``, otherwise null."""
    return when(age.between(0, MAX_PLAUSIBLE_AGE), age)


def certificate_age(code: Column) -> Column:
    """Decode a death certificate's age code into years, or null if the age is unknown.

    The first of the three digits is the unit: 0 to 3 mean less than a year, 4 means years and 5 means years
    over 100. Codes from 400 to 599 therefore equal the age plus 400.
    """
    return when(
        code.rlike(r"^[0-5]\d\d\z"), greatest(code.try_cast("int") - 400, lit(0))
    )


def age_band(age: Column | str, bands: Mapping[str, int] = AGE_BANDS) -> Column:
    """Map an age in whole years to its band label. Negative ages fall in the first band, and nulls are preserved.

    ``bands`` maps each label to its lower bound, in ascending order. An array lookup is used because a CASE WHEN
    chain would reparse the age in every branch when Spark pushes a filter on the band down to the raw string.
    """
    labels = list(bands)
    lower_bounds = list(bands.values())
    label_by_age = [
        labels[bisect_right(lower_bounds, years, lo=1) - 1]
        for years in range(lower_bounds[-1] + 1)
    ]
    index = least(greatest(age, lit(0)), lit(lower_bounds[-1])).cast("int")
    return when(isnotnull(age), get(array_literal(label_by_age, "string"), index))


def age_band_order(band: Column, bands: Mapping[str, int] = AGE_BANDS) -> Column:
    """Return the 1-based sort position of an age band, youngest first, or null for an unknown label."""
    return nullif(array_position(lit(list(bands)), band), lit(0)).cast("int")
