import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from epiframe.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from epiframe.llm.queries import line_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    assert_matches_definition,
    apply_random_edits,
    generate_words,
    tokenize_words,
)
from tests.support.comparison import rows


def brute_force_line_dedup(texts: list[str], threshold: Fraction) -> list[tuple]:
    seen_word_sets, results, (numerator, denominator) = (
        [],
        [],
        threshold.as_integer_ratio(),
    )
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(tokenize_words(line))
            overlaps = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
                if words
            )
            if not any(
                overlap * denominator >= (total_size - overlap) * numerator
                for overlap, total_size in overlaps
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    ("threshold", "list_size"), [("0.8", 50_000), ("0.8", 10), ("0.5", 40)]
)
def test_similarity_join_matches_brute_force_deduplication(
    documents, threshold, list_size
):
    rng = random.Random(1)
    base_lines = [generate_words(rng, length) for length in (3, 6, 12, 12, 30, 80)]
    lines = [
        apply_random_edits(rng, base_line, rng.randrange(len(base_line)))
        for base_line in base_lines
        for _ in range(110)
    ]
    # Sketches are not very selective for lines this long, so many candidates fail verification.
    long_base_line = rng.sample(VOCABULARY, 400)
    lines += [
        apply_random_edits(rng, long_base_line, rng.randrange(40, 110))
        for _ in range(60)
    ]
    lines += [generate_words(rng, rng.randrange(8)) for _ in range(280)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]

    deduplicated_df = deduplicate_lines(
        documents(enumerate(texts)), float(threshold), list_size
    )
    assert rows(deduplicated_df) == brute_force_line_dedup(texts, Fraction(threshold))


def test_detects_pairs_at_exact_threshold_for_any_differing_sketch_bit(documents):
    short_lines = [f"a{i} b{i} c{i} d{i}" for i in range(2000)]
    long_lines = [f"{line} e{i}" for i, line in enumerate(short_lines)]
    deduplicated_df = deduplicate_lines(
        documents(enumerate(map("\n".join, [short_lines, long_lines])))
    )
    assert rows(deduplicated_df, "removed_lines") == [(0,), (2000,)]


def test_deduplicates_against_removed_lines_and_drops_blank_documents(documents):
    texts = [
        "a b c d\n\n---",
        "A, b; c d e!\n---\nown",
        "a b c d e f\n \na b c d e f",
        "a b c x\na b c x",
    ]
    deduplicated_df = drop_repeated_lines(
        documents(enumerate(texts)).withColumn("removed_lines", lit("kept"))
    )
    assert rows(deduplicated_df) == [
        (0, "a b c d\n\n---", "kept"),
        (1, "---\nown", "kept"),
        (3, "a b c x", "kept"),
    ]


def test_handles_edge_case_rows(documents):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "one\ntwo\none")] * 2,
        (21, "same\n" * 100_000 + "two"),
        (None, "one"),
    ]
    deduplicated_df = deduplicate_lines(
        documents(records).withColumns({"lines": lit("clash"), "row": lit(0)})
    )
    assert rows(deduplicated_df, "doc_id", "text", "row", "lines", "removed_lines") == [
        *(
            (doc_id, text, 0, 0 if text is None else text.count("\n") + 1, 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[(20, "one\ntwo", 0, 3, 1)] * 2,
        (21, "same", 0, 100_001, 100_000),
        (None, "one", 0, 1, 0),
    ]


def test_deduplicates_lines_across_different_texts_with_same_id(documents):
    deduplicated_df = deduplicate_lines(
        documents([(1, "shared\nfirst"), (1, "second\nshared")])
    )
    assert sorted(
        line for (text,) in rows(deduplicated_df, "text") for line in text.split()
    ) == ["first", "second", "shared"]


def test_empty_input_returns_no_rows(documents):
    assert deduplicate_lines(documents([])).collect() == []


def test_matches_sql_definition_on_sample_documents(spark, sample_dir):
    assert_matches_definition(spark, line_dedup, sample_dir, "documents")
