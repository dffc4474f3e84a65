import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, struct

from epiframe.llm.logistic import fit_logistic, sigmoid
from epiframe.llm.quality import (
    Condition,
    RuleEnsemble,
    fit_quality_rules,
    score_quality,
)
from epiframe.llm.queries import quality_scores
from epiframe.llm.text_statistics import text_statistics
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, read_sample_rows
from tests.support.comparison import rows


def generate_text(rng: random.Random, kind: int) -> str:
    """Generate prose (kinds 0 and 1), pipe-delimited words (kind 2) or repeated words (kind 3)."""
    words = generate_words(rng, rng.randint(20, 90))
    return (
        " | ".join(words)
        if kind == 2
        else " ".join(sorted(words[:5] * 9) if kind == 3 else words)
    )


@pytest.fixture(scope="module")
def model(documents, table):
    rng = random.Random(1)
    labels_df = table(
        "doc_id long, quality int",
        *((doc_id, int(doc_id % 4 < 2)) for doc_id in range(400))
    )
    return fit_quality_rules(
        documents((doc_id, generate_text(rng, doc_id % 4)) for doc_id in range(400)),
        labels_df,
    )


def test_text_statistics_match_hand_computed_values(documents):
    (row,) = (
        documents([(1, "Go go, far 42!\n\ngo GO far # 42\nlonger")])
        .select(text_statistics())
        .first()
    )
    assert row.asDict() == pytest.approx(
        {
            "words": 9,
            "bytes_per_word": 24 / 9,
            "short_word_share": 8 / 9,
            "distinct_word_share": 4 / 9,
            "top_word_share": 4 / 9,
            "doubled_word_share": 2 / 9,
            "repeated_trigram_share": 2 / 7,
            "words_per_line": 3,
            "repeated_line_share": 1 / 3,
            "capital_share": 3 / 37,
            "digit_share": 4 / 37,
            "space_share": 10 / 37,
            "symbol_share": 1 / 37,
            "stops_per_word": 1 / 9,
            "commas_per_word": 1 / 9,
        }
    )


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 12)) < 0.4
    labels = rng.random(3000) < sigmoid(2.0 * features[:, 0] - 1.5 * features[:, 1])
    intercept, weights = fit_logistic(features, labels, lasso=30, ridge=1e-9)
    gradient = (sigmoid(intercept + features @ weights) - labels) @ features
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-30, 30], abs=0.2)
        and abs(gradient[2:]).max() <= 30
    )


def test_rule_ensemble_sums_weights_of_matching_rules(table):
    is_long = Condition("words", True, 10)
    has_few_symbols = Condition("symbol_share", False, 0.5)
    model = RuleEnsemble(-1.0, {(is_long,): 0.5, (is_long, has_few_symbols): 2.0})
    statistics_df = table(
        "words double, symbol_share double", (10, 0.5), (11, 0.6), (11, 0.5)
    )
    scores = [
        score for (score,) in rows(statistics_df.select(model.probability(struct("*"))))
    ]
    assert scores == pytest.approx(sigmoid(np.array([-1, -0.5, 1.5])))
    assert (
        str(model)
        == "-1.00\n+2.00 if words > 10 and symbol_share <= 0.5\n+0.50 if words > 10"
    )


def test_sparse_model_classifies_unseen_texts(documents, model):
    rng = random.Random(2)
    scored_df = score_quality(
        documents((doc_id, generate_text(rng, doc_id % 4)) for doc_id in range(100)),
        model,
    )
    assert rows(scored_df, "doc_id", "predicted") == [
        (doc_id, int(doc_id % 4 < 2)) for doc_id in range(100)
    ]
    assert 0 < len(model.weights) <= 15


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = rows(
        quality_scores(spark, sample_dir).filter("held_out"), "doc_id", "predicted"
    )
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, predicted in scored_rows
                if doc_id in labels
            ]
        )
        > 0.97
    )


def test_edge_case_rows_are_scored_independently(documents, model):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
        (None, "no id"),
    ]
    scored_rows = rows(
        score_quality(documents(records).withColumn("score", lit("clash")), model),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, _ in scored_rows] == [doc_id for doc_id, _ in records]
    assert (
        all(0 <= score <= 1 for _, score in scored_rows)
        and scored_rows[0][1] == scored_rows[1][1]
    )


def test_score_is_constant_with_fewer_than_two_classes(documents, table):
    docs_df = documents([(1, "some text"), (2, None)])
    empty_model = fit_quality_rules(documents([]), table("doc_id long, quality int"))
    negative_only_model = fit_quality_rules(
        docs_df, table("doc_id long, quality int", (1, 0), (2, 0))
    )
    assert rows(score_quality(docs_df, empty_model), "score") == [(0.5,), (0.5,)]
    assert rows(score_quality(docs_df, negative_only_model), "predicted") == [
        (0,),
        (0,),
    ]
    assert score_quality(documents([]), empty_model).collect() == []
