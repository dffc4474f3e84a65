import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from epiframe.llm.batches import slices, apply_text_udf
from epiframe.llm.joins import (
    sample_labelled_documents,
    bloom_prefilter,
    bloom_anti_join,
)
from epiframe.llm.words import Words, ngrams
from tests.llm.support import tokenize_words
from tests.support.comparison import rows

TEXTS = st.lists(
    st.text("aaaabAB01 \n.,-_éÉİẞȺ\u0301汉🙂\u00a0\x00", max_size=40), max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_regex_tokenizer(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize_words(text)]
    word_indices = words.starts.argsort()
    spans = zip(words.owners, *words.character_spans(word_indices, word_indices))
    raw_words = [texts[text_index][start:end] for text_index, start, end in spans]

    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert [tokenize_words(word)[0] for word in raw_words] == expected
    assert words.capitalised.tolist() == [word[0].isupper() for word in raw_words]
    assert (
        len(set(words.hashes))
        == len(set(expected))
        == len(set(zip(words.hashes, expected)))
    )


def test_ngrams_respect_text_boundaries_and_word_order():
    words = Words(pa.array(["a b c", "a", "", "B, a: b"]))
    hashes, offsets = ngrams(words.hashes, words.offsets, 2)
    assert offsets.tolist() == [0, 2, 2, 2, 4]
    assert hashes[0] == hashes[3] and len(set(hashes)) == 3


def test_slices_cover_input_without_splitting_oversized_texts():
    texts = pa.array(["ab", "cd", "x" * 10, "", "e"])
    assert list(slices(texts, max_bytes=4)) == [slice(0, 2), slice(2, 3), slice(3, 5)]


def test_invalid_utf8_bytes_separate_words(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert rows(
        malformed_df.select(
            apply_text_udf(lambda texts: pa.array(Words(texts).counts), "long")
        )
    ) == [(2,)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    input_df = spark.range(50_000).select(
        col("id").cast("int"), lit(1).alias("word"), lit(2).alias("likely")
    )
    keys_df = spark.range(0, 50_000, 5)
    candidate_ids = {row[0] for row in bloom_prefilter(input_df, keys_df).collect()}
    assert candidate_ids >= set(range(0, 50_000, 5)) and len(candidate_ids) < 10_100
    assert rows(bloom_anti_join(input_df, keys_df)) == [
        (key, 1, 2) for key in range(50_000) if key % 5
    ]


def test_labelled_sample_is_bounded_and_deduplicated(table):
    docs_df = table(
        "doc_id long, text string",
        (1, "a"),
        (1, "b"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (None, "e"),
    )
    labels_df = table(
        "doc_id long, toxic int", (1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)
    )
    assert rows(sample_labelled_documents(docs_df, labels_df, 10)) == [
        (1, 1, "b"),
        (2, 0, None),
    ]
    assert sample_labelled_documents(docs_df, labels_df, 1).count() <= 1
