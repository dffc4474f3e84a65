import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from epiframe.llm.queries import toxicity_scores
from epiframe.llm.toxicity import (
    ExtremeValueLaw,
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, read_sample_rows
from tests.support.comparison import rows

# Nonsense words stand in for insults.
INSULTS = ["grolk", "snurf", "blarg", "zwonk", "fnord", "krunk"]


@pytest.fixture(scope="module")
def model(documents, table):
    rng, texts = random.Random(1), []
    for doc_id in range(600):
        words = generate_words(rng, rng.randint(30, 200)) + rng.sample(
            INSULTS, 3 * (doc_id % 6 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
    texts += [f"{texts[0]} bystander onlooker witness"] * 100
    labels_df = table(
        "doc_id long, toxic int",
        *((i, int(i % 6 == 0 or i >= 600)) for i in range(700)),
    )
    return fit_toxicity(documents(enumerate(texts)), labels_df)


def best_segments(scores: list[float], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment by brute force (shortest on ties), then recurse on both sides."""
    spans = combinations(range(start, end + 1), 2)
    total, _, left, right = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    return [
        *best_segments(scores, start, left),
        (left, right - 1, total),
        *best_segments(scores, right, end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 0, 0, 0, 2, 3, 5]), max_size=30))
def test_maximal_segments_match_brute_force_search(weights):
    positions = [position for position, weight in enumerate(weights) if weight]
    segments = find_maximal_segments(
        positions, [weights[position] for position in positions], toll=1
    )
    assert segments == best_segments(
        [weight - 1 for weight in weights], 0, len(weights)
    )


def test_extreme_value_fit_recovers_exponential_tail():
    distribution = ExtremeValueLaw.fit(
        np.random.default_rng(1).exponential(0.5, 20_000), 20_000, clean_words=2_000_000
    )
    assert distribution.decay == pytest.approx(2, rel=0.1)
    assert np.exp(-distribution.surprise(3.0, np.array(1000))) == pytest.approx(
        10 * np.exp(-6), rel=0.3
    )


def test_locates_all_toxic_passages_in_long_text(documents, model):
    filler = " ".join(generate_words(random.Random(2), 20_000))
    text = f"{filler} Grolk, you snurf blarg! {filler} zwonk fnord grolk"
    toxic_row, clean_row = (
        score_toxicity(documents([(1, text), (2, filler)]), model)
        .orderBy("doc_id")
        .collect()
    )
    # A maximal segment may also include nearby words that are slightly more common in the toxic examples.
    first, second = (
        text[passage.start : passage.end]
        for passage in toxic_row.passages
        if passage.score > 5
    )
    assert (
        "Grolk, you snurf blarg" in first
        and second.endswith("zwonk fnord grolk")
        and len(first + second) < 500
    )
    assert (toxic_row.predicted, clean_row.predicted) == (1, 0)


@pytest.mark.parametrize(("gap", "counted_gap"), [(1, 51), (20, 60), (50, 100)])
def test_repeated_insult_is_ignored_within_fifty_words_of_last_counted_occurrence(
    model, gap, counted_gap
):
    texts = [
        " ".join("xxxxx" if i % step else "grolk" for i in range(2000))
        for step in (gap, counted_gap)
    ]
    dense_result, sparse_result = model.judge(
        pa.array(texts), max_e_value=np.inf
    ).to_pylist()
    assert dense_result == sparse_result
    assert dense_result["passages"][-1]["end"] == texts[1].rindex("grolk") + len(
        "grolk"
    )


def test_duplicate_toxic_examples_do_not_bias_neutral_words(documents, model):
    assert rows(
        score_toxicity(documents([(1, "bystander onlooker witness")]), model),
        "predicted",
    ) == [(0,)]


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "toxic"))
    scored_rows = rows(
        toxicity_scores(spark, large_dir).filter("held_out"), "doc_id", "predicted"
    )
    actual, predicted = np.array(
        [
            (labels[doc_id], predicted)
            for doc_id, predicted in scored_rows
            if doc_id in labels
        ]
    ).T
    assert predicted[actual == 1].mean() > 0.85 and predicted[actual == 0].mean() < 0.01


def test_edge_case_rows_are_scored_independently(documents, model):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "grolk snurf blarg")] * 2,
        (None, "no id"),
    ]
    docs_df = documents(records).withColumn("score", lit("clash"))
    scored_rows = rows(score_toxicity(docs_df, model), "doc_id", "predicted", "score")
    assert [row[:2] for row in scored_rows] == [
        (doc_id, int(doc_id == 20)) for doc_id, _ in records
    ]
    assert all(0 <= score <= 1 for _, _, score in scored_rows)
    assert rows(drop_toxic(docs_df, model)) == [
        (*record, "clash") for record in records if record[0] != 20
    ]


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(2, 0)]], ids=["no labels", "a clean text", "a null text"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(
    documents, table, labels
):
    docs_df = documents([(1, "grolk snurf"), (2, None)])
    model = fit_toxicity(docs_df, table("doc_id long, toxic int", *labels))
    assert rows(score_toxicity(docs_df, model, threshold=0.3), "predicted") == [
        (0,),
        (0,),
    ]
    assert score_toxicity(documents([]), model).collect() == []
