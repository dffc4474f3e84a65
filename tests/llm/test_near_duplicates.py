import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from epiframe.llm.arrays import lengths_to_offsets
from epiframe.llm.bag_minhash import Bags, compute_signatures
from epiframe.llm.crowded_buckets import filter_candidate_members
from epiframe.llm.jaccard import JaccardThreshold
from epiframe.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from epiframe.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_definition,
    apply_random_edits,
    generate_words,
)
from tests.support.comparison import rows


def bags(*weights: dict[int, int]) -> Bags:
    elements = np.array([element for bag in weights for element in bag], np.uint64)
    return Bags(
        elements,
        np.array([n for bag in weights for n in bag.values()]),
        lengths_to_offsets(list(map(len, weights))),
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 1}, {1: 7, 3: 2}),
        ({1: 700, 2: 3}, {1: 1000, 2: 90}),
        ({1: 40_000_000}, {1: 50_000_000}),
        (dict.fromkeys(range(1, 901), 1), dict.fromkeys(range(101, 1001), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_collision_rate_approximates_weighted_jaccard(first, second):
    expected = (Counter(first) & Counter(second)).total() / (
        Counter(first) | Counter(second)
    ).total()
    first_signature, second_signature = compute_signatures(bags(first, second), 8192)
    assert np.mean(first_signature == second_signature) == pytest.approx(
        expected, abs=0.02
    )


def test_signature_is_independent_of_other_bags_in_batch():
    rng = random.Random(1)
    batch = [
        {rng.getrandbits(48): rng.randint(1, 20) for _ in range(size)}
        for size in range(1, 60)
    ]
    assert np.array_equal(
        compute_signatures(bags(*batch), 125),
        np.vstack([compute_signatures(bags(bag), 125) for bag in batch]),
    )


def brute_force_duplicate_clusters(texts: list[list[str]]) -> list[int]:
    shingle_counts = [
        Counter(zip(*(words[start:] for start in range(5)))) for words in texts
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(
        enumerate(shingle_counts), 2
    ):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if 9 * overlap >= 4 * (left.total() + right.total()):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize("block_size", [1000, 12])
def test_clusters_match_brute_force_comparison(documents, block_size):
    rng = random.Random(2)
    base_texts = [generate_words(rng, length) for length in (40, 90, 90, 300)]
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(len(base_text) // 12))
        for base_text in base_texts
        for _ in range(60)
    ]
    boilerplate = generate_words(rng, 60)
    sliding_window_source = generate_words(rng, 400)
    texts += [boilerplate + generate_words(rng, rng.randint(4, 25)) for _ in range(60)]
    texts += [sliding_window_source[start : start + 100] for start in range(0, 300, 10)]
    # These texts have the same set of shingles but different shingle counts.
    texts += [list("abcde") * repeats for repeats in (10, 12, 30)]
    rng.shuffle(texts)

    clusters_df = cluster_near_duplicates(
        documents(enumerate(map(" ".join, texts))),
        SimilarityConfig(block_size=block_size),
    )
    expected = brute_force_duplicate_clusters(texts)
    assert rows(clusters_df) == [
        (doc_id, label, doc_id != label) for doc_id, label in enumerate(expected)
    ]
    assert 50 < len(set(expected)) < 250


def make_templated_words(doc_id: int, num_unique_words: int) -> list[str]:
    """Return a shared 100-shingle template followed by words unique to ``doc_id``."""
    return [f"t{i}" for i in range(104)] + [
        f"d{doc_id}w{i}" for i in range(num_unique_words)
    ]


def test_oversized_bucket_keeps_only_members_that_can_reach_threshold(documents, table):
    # The bucket centre has 5 unique shingles, so a member with 20 has a Jaccard similarity of exactly 0.8 to it.
    unique_word_counts = [
        (0, 40),
        (1, 21),
        (2, 20),
        (3, 5),
        (3, 5),
        (4, 60),
        (4, 6),
        (5, 30),
    ]
    records = [
        (doc_id, " ".join(make_templated_words(doc_id, count)))
        for doc_id, count in unique_word_counts
    ] + [(6, " ".join(make_templated_words(5, 31)))]
    members_df = table(
        "bucket long, doc_id long, group long",
        *((9, doc_id, min(doc_id, 5)) for doc_id in range(7)),
    )
    candidates_df = filter_candidate_members(
        members_df, documents(records), JaccardThreshold(0.8), shingle_words=5
    )
    assert rows(candidates_df, "doc_id", "centre") == [(2, 3), (3, 3), (4, 3)]


def test_bucket_pruning_preserves_matches_between_templated_documents(documents):
    texts = [
        make_templated_words(doc_id, 14 + doc_id % 12) for doc_id in range(150)
    ] + [make_templated_words(150, 8)]
    texts += [[*texts[doc_id], "more"] for doc_id in range(10, 150, 12)]
    clusters_df = cluster_near_duplicates(
        documents(enumerate(map(" ".join, texts))), SimilarityConfig(block_size=8)
    )
    expected = brute_force_duplicate_clusters(texts)
    assert rows(clusters_df, "doc_id", "class_id") == list(enumerate(expected))
    assert len(set(expected)) == 99


def test_handles_edge_case_rows(documents):
    extra_records = [
        (20, "Two words"),
        (21, "two, WORDS"),
        (22, "words two"),
        (23, "!!! --- ???"),
        (24, "word " * 19_000),
    ]
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *extra_records,
        (25, "twice"),
        (25, "twice"),
        (26, "twice"),
        (26, "twice"),
        (None, "twice"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(records).withColumn("class_id", lit("kept"))
    )
    assert rows(deduplicated_df) == [
        (*record, "kept") for record in records if record[0] not in (1, 21, 23, 24, 26)
    ]


def test_assigns_cluster_to_every_row_with_non_null_id(documents):
    clusters_df = cluster_near_duplicates(
        documents([(-5, "a"), (2, "a"), (2, "b"), (3, "b"), (None, "a")])
    )
    assert rows(clusters_df) == [
        (-5, -5, False),
        (2, -5, True),
        (2, -5, True),
        (3, -5, True),
        (None, None, False),
    ]


def test_empty_input_returns_no_clusters(documents):
    assert cluster_near_duplicates(documents([])).collect() == []


def test_matches_sql_definition_on_sample_documents(spark, sample_dir):
    assert_matches_definition(spark, near_duplicates, sample_dir, "documents")
