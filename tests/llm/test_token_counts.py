import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from epiframe.llm.queries import token_counts
from epiframe.llm.token_counts import (
    count_tokens,
    tokens_in_prefix,
    truncated_text,
    with_prefix_counts,
)
from epiframe.llm.tokenization import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows
from tests.support.comparison import rows

TOKENIZER_JSON = read_tokenizer("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
FRAGMENTS = [
    *"aaeer1  \n\n\t\r.,!'\"<|-=é\u0301\u00a0\u0085\u2028\u3000\x1c\x00汉🙂",
    *(
        "'ll",
        "'re",
        "'s",
        " the",
        "international",
        "000",
        "....",
        "<|endoftext|>",
        "<|endof",
    ),
]


def count(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_reference_tokenizer(documents):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)]
    prefix_counts_df = with_prefix_counts(documents(enumerate(texts)), TOKENIZER_JSON)
    result_df = prefix_counts_df.select(
        "text", "prefix_tokens", tokens_in_prefix(7), truncated_text(4)
    )
    for text, counts, prefix_count, truncated in result_df.collect():
        expected = [count(text[:end]) for end in range(len(text) + 1)]
        assert counts == expected[1:], text
        assert prefix_count == count(text[:7])
        assert (
            truncated
            == text[
                : max(end for end, n_tokens in enumerate(expected) if n_tokens <= 4)
            ]
        )


def test_counts_match_reference_tokenizer_across_full_vocabulary(documents):
    token_ids = list(range(REFERENCE_TOKENIZER.get_vocab_size()))
    random.Random(2).shuffle(token_ids)
    texts = [
        REFERENCE_TOKENIZER.decode(token_ids[start : start + 100])
        for start in range(0, len(token_ids), 100)
    ]
    counts_df = count_tokens(documents(enumerate(texts)), TOKENIZER_JSON, limit=1000)
    assert rows(counts_df, "doc_id", "n_tokens") == list(enumerate(map(count, texts)))


def test_finds_longest_prefix_within_limit_when_counts_are_non_monotonic(documents):
    assert count(" internationa") > count(" international") == 1
    counts_df = count_tokens(
        documents([(1, " international law"), (2, " law"), (3, "汉")]),
        TOKENIZER_JSON,
        limit=1,
    )
    assert rows(counts_df, "doc_id", "over_limit", "chars_within_limit") == [
        (1, True, 14),
        (2, False, 4),
        (3, True, 0),
    ]


def test_sample_document_counts_match_reference_tokenizer(spark, sample_dir):
    records = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        for doc_id, text in records
        for n_tokens in [count(text)]
    ]
    assert (
        rows(
            token_counts(spark, sample_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_edge_case_rows_are_counted_independently(documents):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
    ]
    counts_df = count_tokens(
        documents(records).withColumn("n_tokens", lit("clash")), TOKENIZER_JSON, limit=5
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, count(text)) for doc_id, text in records
    ]
    assert count_tokens(documents([]), TOKENIZER_JSON, limit=5).collect() == []
    assert rows(count_tokens(documents([(1, None)]), TOKENIZER_JSON, limit=5)) == [
        (1, None, 0, 0, False, 0)
    ]


def test_rejects_tokenizer_with_normalizer(documents):
    with pytest.raises(ValueError, match="plain byte-level"):
        count_tokens(documents([]), read_tokenizer("word_bpe_49k.json"), limit=5)
