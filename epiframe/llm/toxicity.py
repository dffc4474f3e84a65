"""Toxic passage detection using maximal-scoring segments of word log-odds.

1. Each token is scored by its log-odds of occurring in toxic versus clean documents, with a Dirichlet prior, minus two
   standard errors (Monroe, Colaresi and Quinn, 2008). A word takes the higher score of two tokens, itself and its stem,
   so rare inflections of an insult also match. A per-word penalty (``toll``) gives ordinary text a negative score.
2. A single linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa, 1999).
3. In a clean text of n words, ``K n exp(-lambda s)`` segments are expected to score at least s, so the top score
   follows an extreme-value distribution (Karlin and Altschul, 1990). This expectation is the segment's E-value. It
   limits false positives in long clean texts and keeps a short insult from being diluted by the surrounding text.
4. Each text's log E-values are aggregated and mapped to a probability by logistic regression.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, lit, log, sqrt

from epiframe.llm.arrays import (
    HashLookup,
    list_array,
    offsets_to_segment_ids,
    run_start_mask,
    struct_array,
)
from epiframe.llm.batches import map_slices, apply_text_udf, with_text_fields
from epiframe.llm.joins import sample_labelled_documents
from epiframe.llm.logistic import fit_logistic, sigmoid
from epiframe.llm.words import Words, distinct_per_segment, ngrams
from epiframe.sources.workspace import materialize

_PASSAGES_SCHEMA = (
    "array<struct<start: long, end: long, score: double, e_value: double>>"
)
_STEM_BYTES = 5
_STANDARD_ERRORS = 2
_MIN_WORD_PENALTY = 0.01
# A word repeated within this many words of its last counted occurrence adds no evidence and is ignored.
_REPEAT_DISTANCE = 50
# Number of top-scoring clean segments used to fit the extreme-value distribution, per clean example.
_TAIL_SHARE = 0.1


class _Segments(NamedTuple):
    """Segments of a batch of texts, as parallel arrays: text index, first and last word index in the batch, score."""

    texts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Sorted keys of the tokens that indicate toxicity, their log-odds, and the per-word penalty (``toll``)."""

    keys: np.ndarray
    log_odds: np.ndarray
    toll: float

    def segments(self, words: Words) -> _Segments:
        """Return all maximal-scoring segments of each text."""
        token_indices, lexicon_indices = HashLookup(self.keys).find(
            _token_keys(_hash_words_and_stems(words))
        )
        positions, first_tokens = np.unique(token_indices // 2, return_index=True)
        log_odds = np.maximum.reduceat(self.log_odds[lexicon_indices], first_tokens)
        text_ids, hashes = (
            np.searchsorted(words.offsets, positions, "right") - 1,
            words.hashes[positions],
        )
        order = np.argsort(hashes, kind="stable")
        order = order[log_odds[order] > self.toll]
        counted = np.sort(
            order[
                _counted_occurrence_mask(
                    positions[order], run_start_mask(hashes[order], text_ids[order])
                )
            ]
        )
        positions, text_ids, log_odds = (
            positions[counted],
            text_ids[counted],
            log_odds[counted].tolist(),
        )

        relative_positions = (positions - words.offsets[text_ids]).tolist()
        boundaries = [*np.flatnonzero(run_start_mask(text_ids)).tolist(), len(text_ids)]
        segment_rows = [
            (text_ids[start], *segment)
            for start, end in zip(boundaries, boundaries[1:])
            for segment in find_maximal_segments(
                relative_positions[start:end], log_odds[start:end], self.toll
            )
        ]
        columns = np.array(segment_rows).reshape(-1, 4).T
        texts, firsts, lasts = columns[:3].astype(np.int64)
        return _Segments(
            texts,
            words.offsets[texts] + firsts,
            words.offsets[texts] + lasts,
            columns[3],
        )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of scores: clean text has ``exp(log_rate - decay * s)`` segments per word scoring s or more."""

    decay: float
    log_rate: float

    @classmethod
    def fit(
        cls, clean_scores: np.ndarray, clean_texts: int, clean_words: int
    ) -> "ExtremeValueLaw":
        """Fit the distribution to the top scores by peaks over threshold, adding one unit excess as a prior."""
        sorted_scores = np.append(np.sort(clean_scores)[::-1], 0.0)
        tail_size = min(int(_TAIL_SHARE * clean_texts), len(clean_scores))
        decay = (tail_size + 1) / (
            np.sum(sorted_scores[:tail_size] - sorted_scores[tail_size]) + 1
        )
        return cls(
            float(decay),
            float(
                np.log((tail_size + 1) / (clean_words + 1))
                + decay * sorted_scores[tail_size]
            ),
        )

    def surprise(
        self, scores: np.ndarray | float, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the negative log E-value of each score, given the word count of its text."""
        return (
            self.decay * scores
            - self.log_rate
            - np.log(np.maximum(word_counts, _REPEAT_DISTANCE))
        )

    def evidence(
        self, text_ids: np.ndarray, scores: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return two log-scaled features per text: the max and the sum of its negative log E-values, floored at 0."""
        neg_log_e_values = self.surprise(scores, word_counts[text_ids]).clip(min=0)
        max_per_text = np.zeros(len(word_counts))
        np.maximum.at(max_per_text, text_ids, neg_log_e_values)
        return np.log1p(
            np.column_stack(
                [
                    max_per_text,
                    np.bincount(text_ids, neg_log_e_values, len(word_counts)),
                ]
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the distribution of its segment scores in clean text, and the logistic regression coefficients."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    weights: np.ndarray

    def judge(self, texts: pa.Array, max_e_value: float = 0.05) -> pa.Array:
        """Return the toxicity ``score`` and the significant ``passages`` of each text."""
        words = Words(texts)
        segments = self.lexicon.segments(words)
        features = self.law.evidence(segments.texts, segments.scores, words.counts)
        e_values = np.exp(
            -self.law.surprise(segments.scores, words.counts[segments.texts])
        )
        selected = np.flatnonzero(e_values <= max_e_value)
        starts, ends = words.character_spans(
            segments.firsts[selected], segments.lasts[selected]
        )
        passages = struct_array(
            start=starts,
            end=ends,
            score=segments.scores[selected],
            e_value=e_values[selected],
        )
        return struct_array(
            score=sigmoid(self.intercept + (features * self.weights).sum(axis=1)),
            passages=list_array(
                passages,
                np.searchsorted(segments.texts[selected], np.arange(len(texts) + 1)),
            ),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_tokens: int = 200_000,
    prior: float = 3.0,
) -> ToxicityModel:
    """Fit the lexicon and calibrate the model. With no training examples, every text scores 0.

    Examples are deduplicated, since ordinary words in repeated texts would otherwise be learned as toxic. Calibration
    scores each example with leave-one-out counts, so that its scores are representative of unseen texts.

    Args:
        documents: ``doc_id`` and ``text``. The words of the text are the model's only input.
        labels: Two columns: ``doc_id`` and the label (1 for toxic, 0 for clean); see ``joins.sample_labelled_documents``.
        max_examples: Maximum number of labelled rows to train on.
        max_tokens: Maximum size of the lexicon, which is shipped to the executors. The top-scoring tokens are kept.
        prior: The Dirichlet prior's pseudo-count per word, split between the classes in proportion to their sizes.
    """
    sample = materialize(
        sample_labelled_documents(documents, labels, max_examples).withColumn(
            "family", _near_duplicate_key()
        )
    )
    deduplicated_ids = (
        sample.groupBy("family", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    examples = sample.join(broadcast(deduplicated_ids), "doc_id").select(
        "doc_id", "label", "text"
    )
    lexicon, *leave_one_out_lexicons = _fit_lexicons(examples, max_tokens, prior)

    def score_leave_one_out(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        labels = batch["label"].to_numpy()
        segments_by_label = [
            variant.segments(words) for variant in leave_one_out_lexicons
        ]
        score_lists = [
            list_array(s.scores, np.searchsorted(s.texts, np.arange(len(batch) + 1)))
            for s in segments_by_label
        ]
        scores = pa.concat_arrays(score_lists).take(
            labels * len(batch) + np.arange(len(batch))
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": labels,
                "words": words.counts,
                "scores": scores,
            }
        )

    schema = f"doc_id {dict(examples.dtypes)['doc_id']}, label int, words long, scores array<double>"
    return _calibrate_model(
        lexicon,
        map_slices(examples, score_leave_one_out, schema).toArrow().sort_by("doc_id"),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    max_e_value: float = 0.05,
) -> DataFrame:
    """Add each document's ``score``, its toxic ``passages``, and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score is the probability that the text is toxic. Passages are all maximal segments up to ``max_e_value``, in
    order, each with ``start`` and ``end`` (zero-based character offsets, end exclusive), ``score`` and ``e_value``.

    A null or empty text has no passages and scores the same as any text without them. Rows are scored independently,
    without a shuffle, so duplicate rows and null ids are preserved and empty input gives empty output. Existing columns
    with the same names are overwritten.
    """
    fields = {"score": "double", "passages": _PASSAGES_SCHEMA}
    scored = with_text_fields(
        documents, lambda texts: model.judge(texts, max_e_value), fields
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, with the schema unchanged."""
    return documents.filter(
        apply_text_udf(lambda texts: model.judge(texts).field("score"), "double")
        < threshold
    )


def find_maximal_segments(
    positions: Sequence[int], gains: Sequence[float], toll: float
) -> list[tuple[int, int, float]]:
    """Return the first position, last position and score of every maximal-scoring segment, in O(len(gains)) time.

    Every word scores ``-toll``. Words at the ascending ``positions`` also add their gain, which must exceed ``toll``.
    """
    # Each stack entry holds a segment's first and last position, the cumulative scores before and after it, and the
    # index of the nearest earlier entry with a lower starting score.
    stack, total_gain = [], 0.0
    for position, gain in zip(positions, gains):
        first, start_score = position, total_gain - toll * position
        total_gain += gain
        end_score, lower_index = total_gain - toll * (position + 1), len(stack) - 1
        while True:
            while lower_index >= 0 and stack[lower_index][2] >= start_score:
                lower_index = stack[lower_index][4]
            if lower_index < 0 or stack[lower_index][3] >= end_score:
                break
            first, _, start_score, _, next_lower_index = stack[lower_index]
            del stack[lower_index:]
            lower_index = next_lower_index
        stack.append((first, position, start_score, end_score, lower_index))
    return [
        (first, last, end_score - start_score)
        for first, last, start_score, end_score, _ in stack
    ]


def _counted_occurrence_mask(positions: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Mask out nearby repeats. ``positions`` ascend within each (word, text) group, whose start ``is_first`` marks."""
    mask = np.zeros(len(positions), bool)
    last_counted = 0
    for index, (position, is_group_start) in enumerate(
        zip(positions.tolist(), is_first.tolist())
    ):
        if is_group_start or position - last_counted > _REPEAT_DISTANCE:
            mask[index], last_counted = True, position
    return mask


def _hash_words_and_stems(words: Words) -> np.ndarray:
    """Return interleaved hashes: each word followed by its stem."""
    return np.column_stack([words.hashes, words.stem_hashes(_STEM_BYTES)]).ravel()


def _token_keys(hashes: np.ndarray) -> np.ndarray:
    """Shift the 48 hash bits kept by ``distinct_per_segment`` into the high bits, which ``HashLookup`` checks first."""
    return hashes << 16


def _near_duplicate_key() -> Column:
    """Build a key shared by exact duplicates and most near-duplicates: the sum of the two smallest trigram hashes."""

    def compute_dedup_keys(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        trigrams, _, offsets = distinct_per_segment(
            *ngrams(words.hashes, words.offsets, 3)
        )
        keys = np.diff(np.append(np.uint64(0), words.hashes.cumsum())[words.offsets])
        long_text_ids = np.flatnonzero(np.diff(offsets) >= _REPEAT_DISTANCE)
        keys[long_text_ids] = (
            trigrams[offsets[long_text_ids]] + trigrams[offsets[long_text_ids] + 1]
        )
        return pa.array(keys.view(np.int64))

    return apply_text_udf(compute_dedup_keys, "long")


def _document_frequencies(examples: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(examples["text"])
    token_hashes, _, offsets = distinct_per_segment(
        _hash_words_and_stems(words), 2 * words.offsets
    )
    keys, key_indices, doc_counts = np.unique(
        _token_keys(token_hashes), return_inverse=True, return_counts=True
    )
    toxic_counts = np.bincount(
        key_indices, examples["label"].to_numpy()[offsets_to_segment_ids(offsets)]
    ).astype(np.int64)
    return pa.record_batch(
        {
            "token": keys.view(np.int64),
            "toxic": toxic_counts,
            "clean": doc_counts - toxic_counts,
        }
    )


def _fit_lexicons(examples: DataFrame, max_tokens: int, prior: float) -> list[Lexicon]:
    """Fit the full lexicon and its two leave-one-out variants, for a held-out clean and a held-out toxic example."""
    batch_counts = map_slices(
        examples, _document_frequencies, "token long, toxic long, clean long"
    )
    counts = materialize(
        batch_counts.groupBy("token").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic_total, clean_total = (
        (total or 0) + 1 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_prior = prior * toxic_total / (toxic_total + clean_total)
    clean_prior = prior - toxic_prior

    def log_odds(held_out_toxic: int, held_out_clean: int) -> Column:
        toxic = greatest(col("toxic") - held_out_toxic, lit(0)) + toxic_prior
        clean = greatest(col("clean") - held_out_clean, lit(0)) + clean_prior
        estimate = log(toxic / toxic_total) - log(clean / clean_total)
        return greatest(
            estimate - _STANDARD_ERRORS * sqrt(1 / toxic + 1 / clean), lit(0.0)
        )

    variants = {
        "all": log_odds(0, 0),
        "less_a_clean": log_odds(0, 1),
        "less_a_toxic": log_odds(1, 0),
    }
    informative_tokens = counts.withColumns(variants).filter(col("less_a_clean") > 0)
    table = (
        informative_tokens.orderBy(desc("less_a_clean"), "token")
        .limit(max_tokens)
        .toArrow()
    )
    table = table.take(np.argsort(table["token"].to_numpy().view(np.uint64)))
    # This penalty makes the scores log-likelihood ratios of a word distribution exponentially tilted by the lexicon.
    tilt = (
        np.sum(
            (table["clean"].to_numpy() + clean_prior)
            * np.expm1(table["all"].to_numpy())
        )
        / clean_total
    )
    penalty = max(float(np.log1p(tilt)), _MIN_WORD_PENALTY)
    return [
        Lexicon(
            table["token"].to_numpy().view(np.uint64), table[name].to_numpy(), penalty
        )
        for name in variants
    ]


def _calibrate_model(lexicon: Lexicon, scored_examples: pa.Table) -> ToxicityModel:
    """Fit the null distribution and the logistic regression to the examples' labels, word counts and segment scores."""
    labels = scored_examples["label"].to_numpy()
    word_counts = scored_examples["words"].to_numpy()
    score_lists = scored_examples["scores"].combine_chunks()
    text_ids = score_lists.value_parent_indices().to_numpy()
    scores = score_lists.flatten().to_numpy()
    is_clean = labels == 0
    distribution = ExtremeValueLaw.fit(
        scores[is_clean[text_ids]],
        int(is_clean.sum()),
        int(word_counts[is_clean].sum()),
    )
    intercept, weights = fit_logistic(
        distribution.evidence(text_ids, scores, word_counts), labels, ridge=1.0
    )
    return ToxicityModel(
        lexicon, distribution, intercept if len(labels) else -np.inf, weights
    )
