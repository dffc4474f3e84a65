"""Column expressions for string matching and code lookups."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    create_map,
    lit,
    startswith,
    substring,
    try_element_at,
    upper,
)

# Letters that upper() only produces from their own ASCII upper- or lowercase form, rarest in Portuguese first.
_LETTERS_BY_RARITY = "KXZQBGVPCUMDROE"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR, returning false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def contains_any_keyword(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword. Matching is case-insensitive but accent-sensitive."""
    return any_of(_contains_ignore_case(text, keyword.upper()) for keyword in keywords)


def _contains_ignore_case(text: Column | str, keyword: str) -> Column:
    """Match a keyword, prefiltering on its rarest letter because upper-casing accented text dominates scan cost."""
    contains_keyword = contains(upper(text), lit(keyword))
    rarest_letter = next(
        (letter for letter in _LETTERS_BY_RARITY if letter in keyword), None
    )
    if rarest_letter is None:
        return contains_keyword
    return (
        contains(text, lit(rarest_letter.lower())) | contains(text, lit(rarest_letter))
    ) & contains_keyword


def starts_with_any(code: Column | str, prefixes: Iterable[str]) -> Column:
    """Check whether the raw, unnormalised code starts with any prefix. Supports Parquet predicate pushdown."""
    return any_of(startswith(code, lit(prefix)) for prefix in prefixes)


def byte_slice(text: Column, start: int, length: int = 1) -> Column:
    """Slice a string by byte offset, assuming ASCII. Avoids the per-character scan of a string ``substring``."""
    return substring(text.cast("binary"), start, length).cast("string")


def is_digit_at(text: Column, position: int) -> Column:
    """Check whether the byte at a 1-based position is a digit. Negative positions count from the end."""
    return byte_slice(text, position).between("0", "9")


def decode(code: Column | str, labels: Mapping[str, str], default: str) -> Column:
    """Map a code to its label, falling back to ``default`` for null or unmapped codes."""
    lookup = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return coalesce(try_element_at(lookup, code), lit(default))
