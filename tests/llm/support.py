"""Reference implementations of shared operator logic, and synthetic text generators."""

import random
from itertools import accumulate, product
from pathlib import Path

import pyarrow.parquet as pq
import regex

from epiframe.definitions import get_report_sql
from tests.support.comparison import assert_matches_sql

VOCABULARY = [
    "".join(letters) for letters in product("bdkmprst", "aeiou", "lnrñ", "aeiouö")
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\n\t\r\n",
    "!!! --- ???",
    "İstanbul ẞ Ⱥ ǅ ΟΔΟΣ e\u0301 x²",
    "汉字 かな 🙂🙂 \u00a0\u2028 \x00 \ufeff",
    "a" * 30_000,
    "word " * 20_000,
]


def tokenize_words(text: str | None) -> list[str]:
    """Lowercase each character and split the text into runs of Unicode letters, digits and marks."""
    return regex.findall(
        r"[\p{L}\p{N}\p{M}]+", "".join(character.lower()[0] for character in text or "")
    )


def generate_words(rng: random.Random, length: int) -> list[str]:
    """Sample words from the vocabulary following a Zipf distribution."""
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=length)


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.sample(
            VOCABULARY, rng.randrange(2)
        )
    return words


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def assert_matches_definition(spark, query, data_dir: str, table_name: str) -> None:
    """Assert that the query returns the same rows as its SQL definition on the sample table ``table_name``."""
    sql = f"WITH {table_name} AS (FROM '{Path(data_dir, table_name)}.parquet') FROM ({get_report_sql(query)})"
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
