"""Document-level statistics for separating prose from low-quality text in any whitespace-delimited language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from epiframe.llm.arrays import get_bytes_and_offsets, mix64, struct_array
from epiframe.llm.batches import apply_text_udf
from epiframe.llm.words import Words, distinct_per_segment, ngrams

STATISTICS = (
    "words",
    "bytes_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "capital_share",
    "digit_share",
    "space_share",
    "symbol_share",
    "stops_per_word",
    "commas_per_word",
)

_BYTE_CLASSES = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\n",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "stop": b".!?",
    "comma": b",;:",
}


def text_statistics(text_col: Column | str = "text") -> Column:
    """Compute ``STATISTICS`` as a struct of doubles. Ratios with a zero denominator (e.g. null or empty text) are 0."""
    return apply_text_udf(
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        text_col,
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    statistics = (
        _word_statistics(words)
        | _line_statistics(words)
        | _byte_statistics(texts, words.counts)
    )
    return struct_array(**{name: statistics[name].astype(float) for name in STATISTICS})


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    def average_per_word(values: np.ndarray) -> np.ndarray:
        return _share(_reduce_segments(np.add, values, words.offsets), words.counts)

    lengths = words.ends - words.starts
    _, occurrences, distinct_offsets = distinct_per_segment(words.hashes, words.offsets)
    same_as_previous = np.zeros(len(lengths), bool)
    same_as_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return {
        "words": words.counts,
        "bytes_per_word": average_per_word(lengths),
        "short_word_share": average_per_word(lengths <= 3),
        "distinct_word_share": _share(np.diff(distinct_offsets), words.counts),
        "top_word_share": _share(
            _reduce_segments(np.maximum, occurrences, distinct_offsets), words.counts
        ),
        "doubled_word_share": average_per_word(same_as_previous),
        "repeated_trigram_share": _duplicate_share(
            *ngrams(words.hashes, words.offsets, 3)
        ),
    }


def _line_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute line statistics, ignoring lines with no words. Lines with the same words count as duplicates."""
    line_offsets = np.unique(
        np.append(
            0, np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        )
    )
    offsets = np.searchsorted(line_offsets, words.offsets)
    return {
        "words_per_line": _share(words.counts, np.diff(offsets)),
        "repeated_line_share": _duplicate_share(
            np.add.reduceat(mix64(words.hashes), line_offsets[:-1]), offsets
        ),
    }


def _byte_statistics(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    data, offsets = get_bytes_and_offsets(texts)
    raw, counts = data.tobytes(), {}
    for name, members in _BYTE_CLASSES.items():
        is_member = np.frombuffer(
            raw.translate(bytes(byte in members for byte in range(256))), bool
        )
        counts[name] = np.diff(np.searchsorted(np.flatnonzero(is_member), offsets))
    return {
        **{
            f"{name}_share": _share(counts[name], np.diff(offsets))
            for name in ("capital", "digit", "space", "symbol")
        },
        **{
            f"{name}s_per_word": _share(counts[name], word_counts)
            for name in ("stop", "comma")
        },
    }


def _duplicate_share(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    _, _, distinct_offsets = distinct_per_segment(hashes, offsets)
    return _share(np.diff(offsets) - np.diff(distinct_offsets), np.diff(offsets))


def _reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the sum or maximum of each segment, or 0 for empty segments."""
    return np.where(
        np.diff(offsets) > 0, operation.reduceat(np.append(values, 0), offsets[:-1]), 0
    )


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
