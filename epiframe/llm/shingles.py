"""Build bags (multisets) of word shingles and compare them by exact Jaccard similarity within a block."""

from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from epiframe.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from epiframe.llm.bag_minhash import Bags
from epiframe.llm.jaccard import JaccardThreshold
from epiframe.llm.words import Words, distinct_per_segment, ngrams

_MATRIX_CELLS = 2**22


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Return each text's shingles of ``shingle_size`` words, weighted by occurrence count.

    A shorter text yields a single shingle: all its words, or all its characters if it has no words.
    """
    words = Words(texts)
    shingles, offsets = ngrams(words.hashes, words.offsets, shingle_size)

    def hash_text(row: int) -> int:
        content = (
            words.hashes[words.offsets[row] : words.offsets[row + 1]].tobytes()
            or texts[row].as_py().encode()
        )
        return int.from_bytes(blake2b(content, digest_size=8).digest())

    short_rows = np.flatnonzero(words.counts < shingle_size)
    shingles = np.insert(
        shingles,
        offsets[short_rows],
        np.array([hash_text(row) for row in short_rows], np.uint64),
    )
    return Bags(
        *distinct_per_segment(
            shingles, lengths_to_offsets(np.diff(offsets).clip(min=1))
        )
    )


def bags_to_occurrence_sets(bags: Bags) -> list[np.ndarray]:
    """Expand each bag into a set with one member per occurrence, so that set overlap equals multiset overlap."""
    members = np.repeat(mix64(bags.elements), bags.weights) + concat_ranges(
        0, bags.weights
    ).view(np.uint64)
    return np.split(members, lengths_to_offsets(bags.totals)[1:-1])


def cluster_similar_sets(
    sets: Sequence[np.ndarray], probes: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Match the sets at indices ``probes`` against all sets; label each with its connected component's lowest index."""
    sizes = np.array([len(members) for members in sets])
    match_matrix = threshold.is_met(
        _compute_intersection_sizes(sets, sizes, probes), sizes[probes, None] + sizes
    )
    cluster_ids = np.arange(len(sets))
    for matches in match_matrix[match_matrix.sum(axis=1) > 1]:
        should_merge = np.zeros(len(sets), bool)
        should_merge[cluster_ids[matches]] = True
        cluster_ids[should_merge[cluster_ids]] = should_merge.argmax()
    return cluster_ids


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute each probe's intersection size with each set by multiplying incidence matrices of the shared members."""
    members = np.concatenate(sets)
    order = np.argsort(members)
    same_as_next = np.append(members[order[1:]] == members[order[:-1]], False)
    same_as_previous = np.roll(same_as_next, 1)
    is_shared = same_as_next | same_as_previous
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~same_as_previous[is_shared]) - 1

    overlaps = np.zeros((len(probes), len(sets)), np.int64)
    batch_size = _MATRIX_CELLS // len(sets) + 1
    for first_column in range(0, columns.max(initial=-1) + 1, batch_size):
        start, end = np.searchsorted(columns, [first_column, first_column + batch_size])
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - first_column] = 1
        overlaps += (incidence[probes] @ incidence.T).astype(np.int64)
    overlaps[np.arange(len(probes)), probes] = sizes[probes]
    return overlaps
