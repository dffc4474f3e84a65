"""Vectorized tokenization of a batch of texts into arrays of 64-bit word hashes.

A word is a lowercased run of Unicode letters, digits and marks. All operators share this definition and treat
two words as equal when their hashes match.
"""

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epiframe.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_WORD_BYTE_TABLE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of texts tokenized into words, in their original order.

    Attributes:
        data: UTF-8 bytes of the lowercased texts, each followed by a line feed.
        text_offsets: Start offset of each text in ``data``, followed by the end offset of the last one.
        starts: Start offset of each word in ``data``.
        ends: End offset of each word in ``data``.
        offsets: Index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._as_written = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n"
        )
        self.data, self.text_offsets = get_bytes_and_offsets(
            pc.utf8_lower(self._as_written)
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all its bytes in 8-byte chunks."""
        lengths = self.ends - self.starts
        hashes = mix64(_leading_bytes(self.data, self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunks = _leading_bytes(
            self.data,
            self.starts[word_ids] + chunk_offsets,
            lengths[word_ids] - chunk_offsets,
        )
        np.add.at(
            hashes, word_ids, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return hashes

    @cached_property
    def capitalised(self) -> np.ndarray:
        """Whether each word starts with an uppercase letter in the original text."""
        original, _ = get_bytes_and_offsets(self._as_written)
        original_lead_mask = original & 0xC0 != 0x80
        lead_mask = self.data & 0xC0 != 0x80
        starts = self.starts
        if not np.array_equal(original_lead_mask, lead_mask):
            # Lowercasing changes the UTF-8 width of some characters, so remap the offsets to the original bytes.
            starts = np.flatnonzero(original_lead_mask)[lead_mask.cumsum()[starts] - 1]
        widths = _character_widths(self.data[self.starts])
        return _leading_bytes(original, starts, widths) != _leading_bytes(
            self.data, self.starts, widths
        )

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each word's first ``length`` bytes (at most 8). A stem hashes differently from an identical word."""
        return mix64(
            ~_leading_bytes(
                self.data, self.starts, np.minimum(self.ends - self.starts, length)
            )
        )

    def character_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word ranges to zero-based, end-exclusive character offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_ids = np.searchsorted(self.offsets, first_words, "right") - 1
        byte_offsets = np.stack(
            [
                self.text_offsets[text_ids],
                self.starts[first_words],
                self.ends[last_words],
            ]
        )
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return starts - text_starts, ends - text_starts


def word_hashes(text: str) -> np.ndarray:
    """Return the word hashes of a single text."""
    return Words(pa.array([text])).hashes


def ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram within each text, and the offsets of each text's n-grams."""
    rolling_hashes = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for position in range(n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[position : position + len(rolling_hashes)]
    counts = (np.diff(offsets) - n + 1).clip(min=0)
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values, their counts, and the new segment offsets.

    Values are truncated to their low 48 bits, so that a single sort handles up to 65,536 segments.
    """
    keys, counts = np.unique(
        offsets_to_segment_ids(offsets).view(np.uint64) << 48
        | values & _LOW_BYTE_MASKS[6],
        return_counts=True,
    )
    return (
        keys & _LOW_BYTE_MASKS[6],
        counts,
        np.searchsorted((keys >> 48).view(np.int64), np.arange(len(offsets))),
    )


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a letter, digit or mark. The input must be valid UTF-8."""
    mask = np.frombuffer(bytearray(data).translate(_WORD_BYTE_TABLE), bool)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = _character_widths(data[lead_offsets])
    characters = pa.array(
        _leading_bytes(data, lead_offsets, widths)
    ).dictionary_encode()
    decoded = (
        code.to_bytes(4, "little").decode()[0]
        for code in characters.dictionary.to_pylist()
    )
    is_separator = np.array(
        [unicodedata.category(character)[0] not in "LNM" for character in decoded], bool
    )
    separator_mask = is_separator[characters.indices.to_numpy()]
    mask[concat_ranges(lead_offsets[separator_mask], widths[separator_mask])] = False
    return mask


def _character_widths(lead_bytes: np.ndarray) -> np.ndarray:
    return 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)


def _leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first 8 bytes of each span into a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
