"""Pack tokenised documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with exactly g free token slots. Each piece is placed to minimise the sum of
N(g)**2, with ties broken by best fit. This keeps gaps of many sizes open, so later pieces can fill them exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from epiframe.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from epiframe.llm.batches import map_slices, cache_per_worker
from epiframe.llm.tokenization import build_token_id_encoder
from epiframe.sources.workspace import materialize


def tokenize_and_split(
    documents: DataFrame, tokenizer: str, capacity: int, separator_id: int = 0
) -> DataFrame:
    """Tokenise each full text, append the separator, and split the result only if it exceeds ``capacity``.

    Each output row is a piece with its ``doc_id``, 0-based ``piece`` index, ``start`` token offset in the document,
    ``length``, and token ``ids`` as little-endian 32-bit integers. Only a document's last piece can be shorter than
    ``capacity``.

    A null or empty text produces one piece containing only the separator. Duplicate rows and rows with a null id each
    produce their own pieces. Other columns are ignored, and empty input produces empty output.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer: Tokenizer definition; see ``tokenization.read_tokenizer``.
        capacity: Maximum number of tokens per piece.
        separator_id: Token id appended to every document.
    """
    encode = cache_per_worker(
        documents.sparkSession, lambda: build_token_id_encoder(tokenizer)
    )

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, byte_offsets = get_bytes_and_offsets(encode(batch["text"]))
        token_ids = np.insert(data.view("<u4"), byte_offsets[1:] // 4, separator_id)
        doc_lengths = np.diff(byte_offsets) // 4 + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        columns = [
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            lengths,
        ]
        names = ["doc_id", "piece", "start", "length", "ids"]
        return pa.record_batch(
            [*columns, binary_array(token_ids, lengths_to_offsets(lengths))], names
        )

    texts = documents.select(col("doc_id").cast("long"), "text")
    return map_slices(
        texts,
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Pieces are hash-partitioned into shards by id, regardless of source or length, and each shard is packed by one
    task that receives only ids and lengths. The result is independent of the input partitioning unless ids are null.
    Every row is packed, including duplicates. The added columns overwrite existing columns with the same names.

    Args:
        pieces: DataFrame with ``doc_id``, a ``piece`` index and a ``length`` between 1 and ``capacity``.
        capacity: Maximum number of tokens per sequence.
        shard_pieces: Average number of pieces per shard. Larger shards leave slightly less unused capacity.
    """
    keyed_pieces = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("key")
        )
    )
    num_shards = keyed_pieces.count() // shard_pieces + 1
    shard = pmod(
        xxhash64(coalesce("row.doc_id", "key"), "row.piece"), lit(num_shards)
    ).alias("shard")

    def pack_shard(shard_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = rows["length"].to_numpy()
        local_ids = pack_with_refinement(lengths, capacity)
        global_ids = shard_key[0].as_py() << 32 | local_ids
        return pa.table(
            {
                "key": rows["key"],
                "sequence_id": global_ids,
                "offset": _compute_offsets(local_ids, lengths),
            }
        )

    assignments = (
        keyed_pieces.select(
            shard,
            "key",
            "row.doc_id",
            "row.piece",
            col("row.length").cast("long").alias("length"),
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "key long, sequence_id long, offset long")
    )
    input_columns = [
        col("row")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return keyed_pieces.join(assignments, "key").select(
        *input_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and document start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids, col("pieces.offset").alias("offsets")
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack pieces in the given order and return each piece's 0-based sequence id."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"A piece must have from 1 to {capacity} tokens")
    # Change in the sum of squares when a gap size loses or gains a sequence. Full and empty sequences are not counted.
    infeasible_cost = 2**30
    remove_cost = np.full(capacity + 1, infeasible_cost, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence_ids, num_sequences = [], 0
    for length in lengths.tolist():
        gap = length + int((remove_cost[length:] + add_cost[:-length]).argmin())
        sequence_ids.append(
            num_sequences if gap == capacity else sequences_by_gap[gap].pop()
        )
        num_sequences += gap == capacity
        sequences_by_gap[gap - length].append(sequence_ids[-1])
        for changed_gap in (gap, gap - length):
            if 0 < changed_gap < capacity:
                count = len(sequences_by_gap[changed_gap])
                remove_cost[changed_gap], add_cost[changed_gap] = (
                    1 - 2 * count if count else infeasible_cost
                ), 1 + 2 * count
    return np.array(sequence_ids, np.int64)


def pack_with_refinement(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack pieces given longest first, then repack underfilled sequences until the sequence count stops decreasing."""
    sequence_ids = pack_sum_of_squares(lengths, capacity)
    while True:
        repack_indices = np.flatnonzero(
            np.bincount(sequence_ids, lengths)[sequence_ids] < capacity
        )
        repacked_ids = pack_sum_of_squares(lengths[repack_indices], capacity)
        if len(np.unique(repacked_ids)) >= len(np.unique(sequence_ids[repack_indices])):
            return np.unique(sequence_ids, return_inverse=True)[1]
        sequence_ids[repack_indices] = repacked_ids + sequence_ids.max() + 1


def _compute_offsets(sequence_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(sequence_ids, kind="stable")
    prefix_sums = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = prefix_sums - np.maximum.accumulate(
        np.where(run_start_mask(sequence_ids[order]), prefix_sums, 0)
    )
    return offsets
