import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from epiframe.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_sum_of_squares,
)
from epiframe.llm.queries import sequence_packing
from epiframe.llm.tokenization import read_tokenizer, build_token_id_encoder
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows
from tests.support.comparison import rows

TOKENIZER_JSON = read_tokenizer("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = build_token_id_encoder(TOKENIZER_JSON)
FRAGMENTS = [
    *"aB1 \n.,!'\"Σİé\u0301\u00a0汉🙂",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_token_ids(text: str | None) -> list[int]:
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]


def build_expected_chunks(records, capacity: int) -> list[tuple]:
    return [
        (doc_id, start // capacity, start, len(chunk), np.array(chunk, "<u4").tobytes())
        for doc_id, token_ids in (
            (doc_id, reference_token_ids(text)) for doc_id, text in records
        )
        for start in range(0, len(token_ids), capacity)
        for chunk in [token_ids[start : start + capacity]]
    ]


def count_valid_sequences(placements: list[tuple], capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    encoded = ENCODER(pa.array(texts)).to_pylist()
    assert [np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded] == [
        reference_token_ids(text)[:-1] for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 9), max_size=60))
def test_each_chunk_placement_minimizes_sum_of_squares(lengths):
    gaps = []
    for length, sequence_id in zip(
        lengths, pack_sum_of_squares(np.array(lengths, int), 9)
    ):
        candidate_gaps = [*gaps, 9]
        costs = {}
        for candidate in (
            candidate for candidate, gap in enumerate(candidate_gaps) if gap >= length
        ):
            gap_counts = Counter(
                gap - length * (i == candidate) for i, gap in enumerate(candidate_gaps)
            )
            costs[candidate] = (
                sum(count**2 for gap, count in gap_counts.items() if 0 < gap < 9),
                candidate_gaps[candidate],
            )
        assert costs[sequence_id] == min(costs.values())
        gaps = candidate_gaps if sequence_id == len(gaps) else gaps
        gaps[sequence_id] -= length


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 9"):
        pack_sum_of_squares(np.array([10]), 9)


def test_packs_sample_documents_losslessly_and_near_optimally(spark, sample_dir):
    expected = build_expected_chunks(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    packed_rows = rows(sequence_packing(spark, sample_dir))
    assert [row[:5] for row in packed_rows] == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected
    )
    min_sequences = sum(chunk[3] for chunk in expected) / 2048
    assert (
        count_valid_sequences([(row[5], row[6], row[3]) for row in packed_rows], 2048)
        <= 1.02 * min_sequences
    )


def test_edge_case_rows_round_trip_through_packed_sequences(documents):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a " * 63),
        (21, "a " * 64),
        (22, "twice"),
        (22, "twice"),
        (None, "no id"),
    ]
    chunks_df = tokenize_and_split(
        documents(records).withColumn("piece", lit("clash")), TOKENIZER_JSON, 64
    )
    packed_df = pack_pieces(
        chunks_df.withColumns({"offset": lit("clash"), "key": lit("kept")}),
        64,
        shard_pieces=500,
    )
    sequences = {
        sequence_id: token_ids
        for sequence_id, token_ids, _ in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    unpacked_chunks = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert Counter(unpacked_chunks) == Counter(build_expected_chunks(records, 64))
    assert {row.key for row in packed_rows} == {"kept"}
    count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    )


def test_sharding_is_independent_of_input_partitioning(table):
    rng = random.Random(1)
    chunks_df = table(
        "doc_id long, piece int, length long",
        *((doc_id, 0, rng.randint(1, 30)) for doc_id in range(900))
    )
    assert rows(pack_pieces(chunks_df.coalesce(1), 50, 200)) == rows(
        pack_pieces(chunks_df.repartition(5), 50, 200)
    )


def test_empty_input_returns_no_sequences(documents):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(documents([]), TOKENIZER_JSON, 64), 64)
        ).collect()
        == []
    )
