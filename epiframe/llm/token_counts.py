"""Compute exact token counts for every prefix of a text by dynamic programming over a byte-level BPE vocabulary.

Prefix counts cannot be derived from the full text's tokens: a truncated word is encoded differently and may need more
tokens than the full word. However, a token sequence is a valid BPE encoding if and only if each adjacent pair is the
encoding of its own bytes. So exactly one of the tokens that end a prefix is compatible with the last token of the
remaining, shorter prefix, and the count is that shorter prefix's count plus one.

Counts match the ``tokenizers`` library with no special tokens added; a special token's string within a text counts as
one token. Rows are processed independently, without a shuffle, so duplicate rows and null ids are preserved and empty
input produces empty output. Null text is treated as empty. Existing columns with the same names are overwritten.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    least,
    lit,
    size,
    transform,
    when,
)
from tokenizers.pre_tokenizers import ByteLevel

from epiframe.llm.arrays import get_bytes_and_offsets, list_array, struct_array
from epiframe.llm.batches import cache_per_worker, apply_text_udf, with_text_fields
from epiframe.llm.tokenization import ChunkEncoder

# Use larger slices than usual, since cost scales with the number of distinct chunks per slice.
_SLICE_BYTES = 2**22
_COUNT_FIELDS = {
    "n_bytes": "long",
    "n_tokens": "long",
    "over_limit": "boolean",
    "chars_within_limit": "long",
}


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_within_limit`` columns.

    ``chars_within_limit`` is the truncation point: the length of the longest prefix with at most ``limit`` tokens.

    Args:
        documents: Rows with a ``text`` column.
        tokenizer_json: JSON definition of a byte-level BPE tokenizer; see ``tokenization.read_tokenizer``.
        limit: Maximum number of tokens per text.
    """
    count_prefixes = _make_prefix_counter(documents.sparkSession, tokenizer_json)

    def summarise(texts: pa.Array) -> pa.Array:
        counts, offsets = count_prefixes(texts)
        max_chars = np.diff(offsets)
        totals = np.zeros(len(texts), np.int64)
        totals[max_chars > 0] = counts[offsets[1:][max_chars > 0] - 1]
        for row in np.flatnonzero(totals > limit):
            max_chars[row] = (
                np.flatnonzero(counts[offsets[row] : offsets[row + 1]] <= limit).max(
                    initial=-1
                )
                + 1
            )
        sizes = pc.binary_length(texts).cast(pa.int64())
        return struct_array(
            n_bytes=sizes,
            n_tokens=totals,
            over_limit=totals > limit,
            chars_within_limit=max_chars,
        )

    return with_text_fields(documents, summarise, _COUNT_FIELDS, _SLICE_BYTES)


def with_prefix_counts(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``prefix_tokens``: an array whose n-th entry is the token count of the text's first n characters.

    Once it is stored, ``tokens_in_prefix`` and ``truncated_text`` work for any limit without a tokenizer.
    """
    count_prefixes = _make_prefix_counter(documents.sparkSession, tokenizer_json)
    counts_col = apply_text_udf(
        lambda texts: list_array(*count_prefixes(texts)),
        "array<int>",
        max_bytes=_SLICE_BYTES,
    )
    return documents.withColumn("prefix_tokens", counts_col)


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the token count of the first ``num_chars`` characters (or all, if fewer) in ``prefix_tokens``."""
    index = least(lit(num_chars), size("prefix_tokens")).cast("int") - 1
    return coalesce(get("prefix_tokens", index), lit(0))


def truncated_text(max_tokens: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``max_tokens`` tokens, using ``prefix_tokens``."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, index: when(count <= max_tokens, index + 1)
    )
    return F.left("text", coalesce(array_max(valid_lengths), lit(0)))


def _make_prefix_counter(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build an executor-side function that returns the token count after each character, and per-text offsets."""
    merges, special_tokens = _parse_tokenizer(tokenizer_json)
    encoder = cache_per_worker(
        spark, lambda: ChunkEncoder(_ChunkTokenCounter(merges, special_tokens).steps)
    )

    def count_prefixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        deltas, byte_offsets = get_bytes_and_offsets(encoder(texts))
        offsets = byte_offsets // 2
        running_totals = np.zeros(offsets[-1] + 1, np.int32)
        np.cumsum(deltas.view(np.int16), out=running_totals[1:])
        return (
            running_totals[1:]
            - np.repeat(running_totals[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    return count_prefixes


def _parse_tokenizer(
    tokenizer_json: str,
) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Return the BPE merges in rank order and the special token strings."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported = [
        config["normalizer"],
        splitter.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], splitter.get("type"), splitter.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported):
        raise ValueError(
            "Prefix counts need a plain byte-level BPE tokenizer, without a normaliser"
        )
    # Vocabulary files store visible Latin-1 bytes as is and remap all other bytes to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin = dict(enumerate(remapped_bytes, start=0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(to_latin).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return merges, [token["content"] for token in added_tokens]


class _WordTokenCounter:
    """Computes prefix token counts for a single pre-tokenized word by dynamic programming."""

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._merges = merges
        self._pair_rank = {pair: rank for rank, pair in enumerate(merges)}
        self._token_rank = {
            left + right: rank for (left, right), rank in self._pair_rank.items()
        }
        self._token_rank |= {bytes([byte]): -1 for byte in range(256)}
        self._beginnings = {
            token[:end]
            for token in self._token_rank
            for end in range(1, len(token) + 1)
        }
        self._advance = lru_cache(2**17)(self._advance)
        self._stay_apart = lru_cache(2**18)(self._stay_apart)

    def counts(self, word: bytes) -> list[int]:
        """Return the token count of every prefix, including the empty prefix and the full word."""
        advance = self._advance
        is_valid_pair = self._stay_apart
        last_tokens, counts, state = [b""], [0], b""
        for end, byte in enumerate(word, start=1):
            state, candidates = advance(state, byte)
            for token, length in candidates:
                if length == end or is_valid_pair(last_tokens[-length], token):
                    break
            last_tokens.append(token)
            counts.append(counts[-length] + 1)
        return counts

    def _advance(
        self, state: bytes, byte: int
    ) -> tuple[bytes, list[tuple[bytes, int]]]:
        """Consume a byte; return the longest suffix that is a token prefix, and tokens ending here, longest first."""
        state += bytes([byte])
        while state not in self._beginnings:
            state = state[1:]
        suffixes = (state[start:] for start in range(len(state)))
        return state, [
            (suffix, len(suffix)) for suffix in suffixes if suffix in self._token_rank
        ]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Check whether BPE encodes ``left + right`` as exactly these two tokens.

        Undo their merges in reverse order, checking at each step that no merge across the boundary takes priority.
        """
        rank_limit = inf
        while self._pair_rank.get((left, right), inf) >= rank_limit:
            left_rank = self._token_rank[left]
            right_rank = self._token_rank[right]
            if left_rank > right_rank:
                left = self._merges[left_rank][1]
                rank_limit = left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right = self._merges[right_rank][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False


class _ChunkTokenCounter:
    """Computes prefix token counts for chunks, which are first pre-tokenized into special tokens and words."""

    def __init__(
        self, merges: list[tuple[bytes, bytes]], special_tokens: list[str]
    ) -> None:
        self._byte_counts = _WordTokenCounter(merges).counts
        self._specials = set(special_tokens)
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._around_specials = re.compile(f"({special_pattern or '(?!)'})").split
        self._splitter = ByteLevel(add_prefix_space=False)

    def steps(self, chunks: list[str]) -> Iterator[bytes]:
        """Yield each chunk's per-character token count deltas, packed as 16-bit integers."""
        for chunk in chunks:
            counts = self._prefix_counts(chunk)
            yield array("h", map(sub, counts[1:], counts)).tobytes()

    def _prefix_counts(self, chunk: str) -> list[int]:
        if (
            chunk.isascii()
            and chunk.removeprefix(" ").isalpha()
            and chunk not in self._specials
        ):
            return self._byte_counts(chunk.encode())
        counts, total, total_before_prev, prev_word = [0], 0, 0, ""
        for word in self._split(chunk):
            word_prefix_counts = self._character_counts(word)
            counts += [total + count for count in word_prefix_counts]
            for end in self._unstable_cuts(prev_word, word):
                recount = sum(
                    self._character_counts(part)[-1]
                    for part in self._split(prev_word + word[:end])
                )
                counts[end - len(word) - 1] = total_before_prev + recount
            total_before_prev, total, prev_word = (
                total,
                total + word_prefix_counts[-1],
                word,
            )
        return counts

    def _unstable_cuts(self, prev_word: str, word: str) -> range:
        """Return the positions in a word where truncation changes how the preceding text is pre-tokenized.

        A truncated special token or contraction such as ``'ll`` splits into several words, and trailing whitespace
        merges with the preceding whitespace.
        """
        if word in self._specials or (len(word) == 3 and word[0] == "'"):
            return range(1, len(word))
        return range(1, 1 + prev_word.isspace())

    def _character_counts(self, word: str) -> list[int]:
        if word in self._specials:
            return [1] * len(word)
        encoded = word.encode()
        counts = self._byte_counts(encoded)
        return [
            count
            for count, next_byte in zip(counts[1:], encoded[1:] + b" ")
            if next_byte & 0xC0 != 0x80
        ]

    def _split(self, text: str) -> Iterator[str]:
        for part in self._around_specials(text):
            if part in self._specials:
                yield part
            else:
                yield from (
                    part[start:end]
                    for _, (start, end) in self._splitter.pre_tokenize_str(part)
                )
