"""Executor-side logic for the set-similarity join on lines: build postings and search one bucket of posting lists.

Each line is treated as a set of words, ordered from rarest to most common. If two lines match, their first shared word
falls in a short prefix of both (Xiao et al., 2008), so each line is indexed only under its prefix words. Postings have
a fixed size: instead of words, they store a 128-bit sketch in which each word flips one bit. The Hamming distance
between two sketches is at most the number of words in which the lines differ, which prunes most pairs with no false
negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from epiframe.llm.arrays import mix64, concat_ranges, run_start_mask
from epiframe.llm.jaccard import JaccardThreshold
from epiframe.llm.words import Words, distinct_per_segment

POSTING = np.dtype(
    [
        (name, np.int64)
        for name in ("token", "digest", "low_sketch", "high_sketch", "doc_id", "line")
    ]
    + [(name, np.int32) for name in ("size", "position")]
)
CANDIDATE_POSTING_SCHEMA = """
    doc_id long, line long, token long, low_sketch long, high_sketch long, size long, position long, part long,
    parts long, is_copy boolean, distance long, earlier_doc_id long, earlier_line long, earlier_size long
"""

# A token packs a word's frequency level into the high bits and its hash into the low 40 bits. There are four levels
# per doubling in frequency, and level 0 means that the word occurs once in the whole corpus.
_HASH_BITS = 40
_LEVELS_PER_DOUBLING = 4
# Sentinel position for a posting that only marks its line as having the same word set as an earlier line.
_DUPLICATE_MARKER = -1
_PAIRS_PER_BATCH = 2**17
# Stop searching once a posting has this many candidates. The rest of its list is kept in case the best candidate fails
# verification.
_CANDIDATE_LIMIT = 4
_NO_CANDIDATE = np.iinfo(np.int64).max


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Quantise word counts to the logarithmic frequency levels used to order tokens."""
    return np.ceil(_LEVELS_PER_DOUBLING * np.log2(counts.clip(min=1))).astype(np.uint8)


@dataclass(frozen=True)
class PrefixJoin:
    """Prefix-filter join settings shared by the map and reduce sides of the shuffle.

    Attributes:
        threshold: Minimum Jaccard similarity for two lines to match.
        list_size: Approximate maximum size of a posting list partition. Lists of more frequent words are split.
    """

    threshold: JaccardThreshold
    list_size: int

    def postings(
        self,
        texts: pa.Array,
        doc_ids: np.ndarray,
        line_ids: np.ndarray,
        levels: np.ndarray,
    ) -> np.ndarray:
        """Build postings for a batch of lines. A duplicate of an earlier line in the batch emits one marker instead."""
        words = Words(texts)
        word_levels = levels[words.hashes.view(np.int64) & (len(levels) - 1)].astype(
            np.uint64
        )
        word_tokens = word_levels << _HASH_BITS | words.hashes >> (64 - _HASH_BITS)
        tokens, _, offsets = distinct_per_segment(word_tokens, words.offsets)
        nonempty = np.flatnonzero(words.counts)
        starts = offsets[nonempty]
        token_hashes = mix64(tokens).view(np.int64)
        bits = 1 << (token_hashes & 63)

        lines = np.zeros(len(nonempty), POSTING)
        lines["doc_id"], lines["line"], lines["size"] = (
            doc_ids[nonempty],
            line_ids[nonempty],
            np.diff(offsets)[nonempty],
        )
        lines["digest"] = np.add.reduceat(token_hashes, starts)
        lines["high_sketch"] = np.bitwise_xor.reduceat(
            bits & (token_hashes >> 63), starts
        )
        lines["low_sketch"] = (
            np.bitwise_xor.reduceat(bits, starts) ^ lines["high_sketch"]
        )
        originals, duplicates = _split_originals_and_duplicates(lines)

        markers = lines[duplicates]
        markers["position"] = _DUPLICATE_MARKER
        markers["token"] = (
            mix64(
                mix64(markers["doc_id"].view(np.uint64))
                + markers["line"].view(np.uint64)
            )
            >> 24
        )
        sizes = lines["size"][originals].astype(np.int64)
        prefix_lengths = sizes - self.threshold.least_overlap(sizes) + 1
        line_indices = np.repeat(originals, prefix_lengths)
        positions = concat_ranges(0, prefix_lengths)
        prefix_tokens = tokens[starts[line_indices] + positions]
        is_shared = prefix_tokens >> _HASH_BITS > 0
        postings = lines.take(line_indices[is_shared])
        postings["token"], postings["position"] = (
            prefix_tokens[is_shared],
            positions[is_shared],
        )
        return np.concatenate([postings, markers])

    def list_ids(self, postings: np.ndarray) -> np.ndarray:
        """Hash each posting's token and list partition. Lines with the same word set map to the same partition."""
        partition = postings["digest"] % self._parts(postings)
        return mix64(
            mix64(postings["token"].view(np.uint64)) + partition.view(np.uint64)
        )

    def contested(self, postings: np.ndarray) -> pa.Table:
        """Select candidate postings from complete posting lists, as rows of ``CANDIDATE_POSTING_SCHEMA``.

        The result contains duplicates of earlier lines; postings that pass all filters against an earlier line, each
        with the closest such line; the postings they might match; and all postings of partitioned lists.
        """
        markers, postings = (
            postings[postings["position"] == _DUPLICATE_MARKER],
            postings[postings["position"] != _DUPLICATE_MARKER],
        )
        originals, duplicates = _split_originals_and_duplicates(
            postings, self.list_ids(postings), postings["size"]
        )
        duplicates = np.concatenate(
            [markers, postings[duplicates[postings["position"][duplicates] == 0]]]
        )
        postings = postings.take(originals)

        closest, is_needed = self._search(postings)
        selected_indices = np.flatnonzero(
            is_needed | (closest != _NO_CANDIDATE) | (self._parts(postings) > 1)
        )
        rows = np.concatenate([postings[selected_indices], duplicates])
        closest = np.append(
            closest[selected_indices], np.full(len(duplicates), _NO_CANDIDATE)
        )
        is_unmatched = closest == _NO_CANDIDATE
        num_partitions = self._parts(rows)
        earlier_indices = pa.array(closest & 0xFFFFFFFF, mask=is_unmatched)
        posting_fields = (
            "doc_id",
            "line",
            "token",
            "low_sketch",
            "high_sketch",
            "size",
            "position",
        )
        return pa.table(
            {
                **{name: rows[name].astype(np.int64) for name in posting_fields},
                "part": rows["digest"] % num_partitions,
                "parts": num_partitions,
                "is_copy": np.arange(len(rows)) >= len(selected_indices),
                "distance": pa.array(closest >> 32, mask=is_unmatched),
                **{
                    f"earlier_{name}": pa.array(postings[name].astype(np.int64)).take(
                        earlier_indices
                    )
                    for name in ("doc_id", "line", "size")
                },
            }
        )

    def _parts(self, postings: np.ndarray) -> np.ndarray:
        partitions_by_level = np.ceil(
            np.exp2(np.arange(200) / _LEVELS_PER_DOUBLING) / self.list_size
        ).astype(np.int64)
        return partitions_by_level[postings["token"] >> _HASH_BITS]

    def _search(self, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each posting's closest candidate and a mask of the postings that others may need as candidates.

        Postings must be sorted by list and size. Each candidate is encoded with the sketch Hamming distance in the
        high bits and its index in the low 32 bits.
        """
        # NumPy counts the bits of a signed number's absolute value, so the sketches must be unsigned.
        low, high = (
            postings[name].astype(np.uint64) for name in ("low_sketch", "high_sketch")
        )
        doc_ids, line_ids, sizes = (
            postings[name].astype(np.int64) for name in ("doc_id", "line", "size")
        )
        suffix_sizes = sizes - postings["position"]
        min_sizes = self.threshold.least_overlap(sizes)
        max_sizes = self.threshold.largest_match(sizes, suffix_sizes)
        list_keys = run_start_mask(self.list_ids(postings)).cumsum() << 40
        cursors = np.searchsorted(list_keys + sizes, list_keys + min_sizes)
        ends = np.searchsorted(list_keys + sizes, list_keys + max_sizes, "right")
        max_distance = (
            (self.threshold.largest_match(sizes, sizes) - sizes)
            .clip(max=128)
            .astype(np.uint8)
        )

        closest = np.full(len(sizes), _NO_CANDIDATE)
        is_needed = np.zeros(len(sizes), bool)
        candidate_counts = np.zeros(len(sizes), np.int64)
        active = np.flatnonzero(cursors < ends)
        while len(active):
            steps = np.minimum(
                ends[active] - cursors[active], _PAIRS_PER_BATCH // len(active) + 4
            )
            left = np.repeat(active, steps)
            right = concat_ranges(cursors[active], steps)
            distance = np.bitwise_count(low[left] ^ low[right]) + np.bitwise_count(
                high[left] ^ high[right]
            )
            close_pairs = np.flatnonzero(distance <= max_distance[left])
            left = left[close_pairs]
            right = right[close_pairs]
            distance = distance[close_pairs].astype(np.int64)

            size_sums = sizes[left] + sizes[right]
            max_overlap = np.minimum(
                np.minimum(suffix_sizes[left], suffix_sizes[right]),
                (size_sums - distance) // 2,
            )
            same_document = doc_ids[right] == doc_ids[left]
            is_earlier = np.where(
                same_document,
                line_ids[right] < line_ids[left],
                doc_ids[right] < doc_ids[left],
            )
            is_candidate = is_earlier & self.threshold.is_met(max_overlap, size_sums)
            np.minimum.at(
                closest,
                left[is_candidate],
                distance[is_candidate] << 32 | right[is_candidate],
            )
            np.add.at(candidate_counts, left[is_candidate], 1)
            is_needed[right[is_candidate]] = True

            cursors[active] += steps
            active = active[
                (cursors[active] < ends[active])
                & (candidate_counts[active] < _CANDIDATE_LIMIT)
            ]

        start_counts, end_counts = (
            np.bincount(bounds[cursors < ends], minlength=len(sizes) + 1)
            for bounds in (cursors, ends)
        )
        return closest, is_needed | ((start_counts - end_counts).cumsum()[:-1] > 0)


def _split_originals_and_duplicates(
    records: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the earliest record per group and word set, and the indices of later duplicate lines."""
    keys = [*group_keys, records["digest"], records["doc_id"], records["line"]]
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    is_original = run_start_mask(*keys[:-2])
    return order[is_original], order[~is_original & run_start_mask(*keys[-2:])]
