"""Encode texts as deduplicated, cached chunks, so that each frequent word is tokenized only once.

Chunk boundaries fall between a visible character and a space or newline, and between an ASCII letter or digit and
closing punctuation. Tokenizers that split text into words before merging never produce a token across these boundaries.
"""

import os
import re
import struct
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from epiframe.llm.arrays import binary_array, get_bytes_and_offsets
from epiframe.llm.words import is_word_byte

# Enough for about half a million chunks and their encoded results.
_MAX_CACHE_BYTES = 20 * 2**20
_CHUNKS_PER_BATCH = 4096

# A chunk boundary falls between bytes a and b if _BEFORE_BOUNDARY_FLAGS[a] & _AFTER_BOUNDARY_FLAGS[b] is non-zero.
_AT_SPACE, _AT_PUNCTUATION = 1, 2
_BEFORE_BOUNDARY_FLAGS = bytes(
    (0x20 < byte < 0x7F) * _AT_SPACE + bytes([byte]).isalnum() * _AT_PUNCTUATION
    for byte in range(256)
)
_AFTER_BOUNDARY_FLAGS = bytes(
    (byte in b" \n") * _AT_SPACE + (byte in b'.,;:!?)"#$%&*') * _AT_PUNCTUATION
    for byte in range(256)
)

_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+").fullmatch
_VALIDATION_TEXT = 'It\'s 1,024.5%  of "Zoë" (a*b);\n\n  x.y: né!\nend. '


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a ``tokenizers`` JSON definition. The directory defaults to the ``TOKENIZER_DIR`` environment variable.

    The definition is shipped to executors with the job, so only the driver needs the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


class ChunkEncoder:
    """Encodes each text by concatenating the encoded bytes of its chunks. Results are cached up to a size limit."""

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._encode_chunks = encode_chunks
        # Arrow arrays use a quarter of the memory of a dict, and release it when they are freed.
        self._known = pa.table(
            {"chunk": pa.array([], pa.string()), "result": pa.array([], pa.binary())}
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = get_bytes_and_offsets(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = binary_array(data, chunk_offsets).view(pa.string()).dictionary_encode()
        encoded, offsets = get_bytes_and_offsets(
            self._encode(chunks.dictionary).take(chunks.indices)
        )
        pa.default_memory_pool().release_unused()
        return binary_array(
            encoded, offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _encode(self, chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["chunk"], value_set=chunks)
        cached_results = self._known["result"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        misses = chunks.take(miss_indices)
        batches = (
            misses[i : i + _CHUNKS_PER_BATCH].to_pylist()
            for i in range(0, len(misses) + 1, _CHUNKS_PER_BATCH)
        )
        new_results = pa.concat_arrays(
            [
                pa.array(list(self._encode_chunks(batch)), pa.binary())
                for batch in batches
            ]
        )
        if self._known.nbytes < _MAX_CACHE_BYTES and len(misses):
            self._known = pa.concat_tables(
                [self._known, pa.table({"chunk": misses, "result": new_results})]
            )
        results = pa.concat_arrays([*cached_results.chunks, new_results])
        return results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def build_token_id_encoder(tokenizer_json: str) -> ChunkEncoder:
    """Build an encoder that maps texts to little-endian 32-bit token ids, with no special tokens added.

    Raises:
        ValueError: If the tokenizer produces tokens that span chunk boundaries.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    char_map = _build_translation_table(tokenizer)

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_chunk(chunk: str) -> bytes:
        # Fast path: plain words bypass normalisation and pre-tokenization, which dominate the library's runtime.
        ids = (
            [token.id for token in tokenize(chunk.translate(char_map))]
            if _PLAIN_WORD(chunk)
            else encode_text(chunk)
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    encoder = ChunkEncoder(lambda chunks: map(encode_chunk, chunks))
    sample_text = " ".join(
        [
            _VALIDATION_TEXT,
            _LETTERS,
            *map(str, tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    if get_bytes_and_offsets(encoder(pa.array([sample_text])))[0].view(
        "<u4"
    ).tolist() != encode_text(sample_text):
        raise ValueError(
            "The tokenizer must split text at spaces and punctuation, and only there, before it merges"
        )
    return encoder


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain-word letter, and the leading space, to its normalised and pre-tokenized form."""

    def preprocess(text: str) -> str:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )

    return str.maketrans(
        {letter: preprocess(letter) for letter in _LETTERS}
        | {" ": preprocess(" a").removesuffix("a")}
    )


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    raw = data.tobytes()
    before = (
        np.frombuffer(raw.translate(_BEFORE_BOUNDARY_FLAGS), np.uint8)
        | is_word_byte(data).view(np.uint8) * _AT_SPACE
    )
    after = np.frombuffer(raw.translate(_AFTER_BOUNDARY_FLAGS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before[:-1] & after[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
