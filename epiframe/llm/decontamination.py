"""Finding benchmark items in documents, word for word or with other numbers, names and units.

Both sides are cut into overlapping windows, of their words and of their templates, and joined on the windows' hashes.
Template windows that line up with an item at one offset are then checked together: a re-parameterised question
replaces its values one for one, so that every Tom becomes Ann and nobody else does. It also leaves some of the item
unchanged, which tells it from a table that only has the same run of names, numbers and units.

A Bloom filter of the benchmark's windows, of bounded size, is applied in the scan. So only windows that may match are
shuffled, and the benchmark may be of any size.
"""

from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from epiframe.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from epiframe.llm.batches import select_document_texts, map_slices
from epiframe.llm.joins import bloom_anti_join
from epiframe.llm.templates import Canonicaliser, Template
from epiframe.llm.words import Words, ngrams
from epiframe.operators.skew import broadcast_if_small
from epiframe.sources.workspace import materialize

_WINDOW_SCHEMA = (
    "owner long, words long, key long, position long, first_word long, end_word long, "
    "width long, whole boolean, slots array<long>, literal_words array<long>"
)
# Shorter word sequences occur by chance too often to identify an item.
_MIN_ITEM_WORDS = 5
# Minimum number of unchanged tokens needed to identify an item when its entire template matches.
_MIN_UNCHANGED_WORDS = 3
_BROADCAST_BYTES = 16 * 2**20
# The Bloom filter uses at least four 64-bit words per window, capped at 16 MB. Each key sets three bits in one word.
_MAX_BLOOM_FILTER_WORDS = 2**21
_BLOOM_FILTER_BIT_SHIFTS = (40, 46, 52)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the item's ``matched_words`` count.

    ``reparameterised`` is true if verbatim matches alone would not have been enough. Case and punctuation are ignored.
    Null or empty texts, items shorter than five words and documents with a null id never match. Duplicate rows count
    once, documents that share an id are treated as one, other columns are ignored, and empty input returns no rows.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        window: Number of tokens per window, any of which may be slots. Each alignment must have at least half this
            many unchanged tokens (literal words or distinct values), or three if it covers the entire item.
            Items shorter than a window are matched in full, both verbatim and by template.
        min_words: Minimum number of item words that matching windows must cover. Half the item is always enough.
        min_consistency: Minimum ratio of distinct slot values (on the side with fewer) to distinct substitutions
            within an alignment. The ratio is 1 if values are substituted one-to-one.
    """
    items = benchmark.select(
        xxhash64("item_id", "text").alias("owner"), "item_id", "text"
    ).distinct()
    word_widths = range(min(_MIN_ITEM_WORDS, window), window + 1)
    template_widths = range(min(_MIN_UNCHANGED_WORDS, window), window + 1)
    extractor = _WindowExtractor(
        word_widths, template_widths, lambda keys: np.arange(len(keys))
    )
    item_windows = materialize(
        map_slices(items.drop("item_id"), extractor, _WINDOW_SCHEMA)
        .filter(
            (col("width") == window)
            | (col("whole") & (col("words") >= _MIN_ITEM_WORDS))
        )
        .join(items.drop("text"), "owner")
    )

    is_verbatim = size("slots") == 0
    used_widths = item_windows.agg(
        *(collect_set(when(cond, col("width"))) for cond in (is_verbatim, ~is_verbatim))
    )
    word_widths, template_widths = ({window, *widths} for widths in used_widths.first())
    extractor = _WindowExtractor(
        word_widths, template_widths, _build_bloom_filter(item_windows)
    )
    doc_windows = map_slices(
        select_document_texts(documents).toDF("owner", "text"),
        extractor,
        _WINDOW_SCHEMA,
    )
    matches = doc_windows.selectExpr(
        "owner AS doc_id", "key", "position AS found_at", "slots AS found_slots"
    ).join(broadcast_if_small(item_windows, _BROADCAST_BYTES), "key")

    threshold = least(lit(min_words), col("words") / 2)
    return (
        _compute_coverage(matches, min_consistency, min_unchanged=window / 2)
        .filter(col("matched_words") >= threshold)
        .select(
            "doc_id",
            "item_id",
            "matched_words",
            (col("words_as_written") < threshold).alias("reparameterised"),
        )
    )


def flag_contaminated(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return a ``contaminated`` flag and the finding with the most matched words for each row of ``documents``.

    Ties are broken by the smallest ``item_id``. The finding columns are null for uncontaminated documents.
    """
    finding_cols = ["item_id", "matched_words", "reparameterised"]
    top_findings = findings.groupBy("doc_id").agg(
        F.min(struct(-col("matched_words"), *finding_cols)).alias("finding")
    )
    flagged = documents.select("doc_id").join(top_findings, "doc_id", "left")
    contaminated = col("finding").isNotNull().alias("contaminated")
    return flagged.select(
        "doc_id", contaminated, *(f"finding.{name}" for name in finding_cols)
    )


def drop_contaminated(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` that have no findings, preserving all columns."""
    return bloom_anti_join(documents, materialize(findings.select("doc_id").distinct()))


class _WindowExtractor:
    """Task function that extracts sliding windows from texts, keeping those whose keys pass ``key_filter``."""

    def __init__(
        self,
        word_widths: Collection[int],
        template_widths: Collection[int],
        key_filter: Callable[[np.ndarray], np.ndarray],
    ) -> None:
        self._word_widths = word_widths
        self._template_widths = template_widths
        self._screen = key_filter
        self._canonicalise = Canonicaliser()

    def __call__(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            list(self._windows(rows["owner"], Words(rows["text"])))
        )

    def _windows(self, owner_ids: pa.Array, words: Words) -> Iterator[pa.RecordBatch]:
        count = len(words.hashes)
        verbatim = Template(
            words.hashes,
            np.zeros(count, bool),
            words.hashes,
            np.arange(count + 1),
            words.offsets,
        )
        window_configs = [(verbatim, width, 0) for width in self._word_widths]
        canonical = self._canonicalise(words)
        window_configs += [(canonical, width, 1) for width in self._template_widths]
        for template, width, min_slots in window_configs:
            keys, offsets = ngrams(template.tokens, template.offsets, width)
            key_indices = self._screen(keys)
            text_indices = np.searchsorted(offsets, key_indices, "right") - 1
            starts = (
                template.offsets[text_indices] + key_indices - offsets[text_indices]
            )
            token_indices = concat_ranges(starts, np.full(len(starts), width)).reshape(
                -1, width
            )
            is_slot = template.is_slot[token_indices]
            slot_values = template.values[token_indices[is_slot]].view(np.int64)
            slot_counts = is_slot.sum(axis=1)
            word_positions = (
                template.word_offsets[token_indices] - words.offsets[text_indices, None]
            )
            columns = {
                "owner": owner_ids.take(text_indices),
                "words": words.counts[text_indices],
                "key": keys[key_indices].view(np.int64),
                "position": key_indices - offsets[text_indices],
                "first_word": word_positions[:, 0],
                "end_word": template.word_offsets[starts + width]
                - words.offsets[text_indices],
                "width": np.full(len(starts), width),
                "whole": np.diff(template.offsets)[text_indices] == width,
                "slots": list_array(slot_values, lengths_to_offsets(slot_counts)),
                "literal_words": list_array(
                    word_positions[~is_slot], lengths_to_offsets(width - slot_counts)
                ),
            }
            yield pa.record_batch(columns).filter(slot_counts >= min_slots)


def _build_bloom_filter(windows: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of the window keys, as a task function that returns the indices of possible matches."""
    bitset = np.zeros(
        min(4 << windows.count().bit_length(), _MAX_BLOOM_FILTER_WORDS), np.uint64
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BLOOM_FILTER_BIT_SHIFTS
        )
    )
    word_masks = (
        windows.groupBy(col("key").bitwiseAND(len(bitset) - 1))
        .agg(bit_or(mask))
        .toArrow()
    )
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy().view(np.uint64)

    def filter_keys(keys: np.ndarray) -> np.ndarray:
        set_bits = bitset[keys.view(np.int64) & (len(bitset) - 1)]
        indices = np.flatnonzero(set_bits != 0)
        for shift in _BLOOM_FILTER_BIT_SHIFTS:
            indices = indices[
                set_bits[indices] >> (keys[indices] >> shift & 63) & 1 == 1
            ]
        return indices

    return filter_keys


def _compute_coverage(
    matches: DataFrame, min_consistency: float, min_unchanged: float
) -> DataFrame:
    """For each document and item, count the item words covered by any valid alignment and by verbatim windows."""

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    group_cols = ["doc_id", "owner", "item_id", "words"]
    alignment = when(size("slots") > 0, col("found_at") - col("position")).alias(
        "alignment"
    )
    alignments = matches.groupBy(*group_cols, alignment).agg(
        collect_union(sequence("first_word", col("end_word") - 1)).alias("covered"),
        collect_union(arrays_zip("slots", "found_slots")).alias("replacements"),
        size(collect_union(col("literal_words"))).alias("literals"),
    )
    distinct_count = least(
        *(
            size(array_distinct(f"replacements.{side}"))
            for side in ("slots", "found_slots")
        )
    )
    unchanged_value_count = size(
        F.filter("replacements", lambda pair: pair["slots"] == pair["found_slots"])
    )
    unchanged_count = col("literals") + unchanged_value_count
    is_full_match = (size("covered") == col("words")) & (
        unchanged_count >= _MIN_UNCHANGED_WORDS
    )
    return (
        alignments.filter(distinct_count >= min_consistency * size("replacements"))
        .filter(
            col("alignment").isNull()
            | (unchanged_count >= min_unchanged)
            | is_full_match
        )
        .groupBy(*group_cols)
        .agg(
            size(collect_union(col("covered"))).alias("matched_words"),
            size(collect_union(when(col("alignment").isNull(), col("covered")))).alias(
                "words_as_written"
            ),
        )
    )
