"""Detect licence texts and notices using the Dice coefficient of their word bigrams.

Texts and templates use the same normalisation: case, punctuation, comment markers and line breaks are ignored, and
British spellings are mapped to American ones. A passage with bigram set A matches a template with bigram set B if
``2|A ∩ B| / (|A| + |B|)`` meets the threshold t. This requires ``|B| t/(2-t) <= |A ∩ B|`` and ``|A| <= |B| (2-t)/t``.
The first bound prunes nearly all templates for a text up front; the second ends the scan from each start position.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from epiframe.llm.arrays import HashLookup, list_array, concat_ranges, struct_array
from epiframe.llm.batches import apply_text_udf
from epiframe.llm.license_templates import LICENSE_TEMPLATES
from epiframe.llm.words import Words, ngrams, word_hashes

# Spelling variants treated as equivalent in licence text.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
}
_MATCHES_SCHEMA = "array<struct<license: string, dice: double, start: long, end: long>>"
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``license_matches``, sorted by descending score, and the ``license`` and ``dice`` of the best match.

    Each match has a ``license``, a ``dice`` coefficient, and zero-based ``start`` and exclusive ``end`` character
    offsets. It can be up to four times as long as its template and occur anywhere in a text of any length. Its score
    is its Dice coefficient times the number of bigrams shared with the template. When matches overlap, only the
    highest-scoring one is kept; ties are broken by the earlier passage, then the earlier template.

    Texts with no match, including null and empty ones, get an empty array and a null ``license`` and ``dice``. Rows
    are scanned independently without a shuffle, so duplicate rows and null ids are preserved and empty input returns
    no rows. The added columns overwrite existing columns with the same names.

    Args:
        documents: DataFrame with a ``text`` column.
        templates: Template texts for each licence, serialized with the job. Templates under two words never match.
        threshold: Minimum Dice coefficient for a match, in (0, 1].
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    scanned = documents.withColumn(
        "license_matches",
        apply_text_udf(_LicenseScanner(templates, threshold), _MATCHES_SCHEMA),
    )
    best_match = get("license_matches", 0)
    return scanned.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


class _Match(NamedTuple):
    """Matched passage spanning bigrams ``first`` to ``last`` inclusive. Sorts by ``weakness``, the negated score."""

    weakness: float
    first: int
    last: int
    template: int
    dice: float


class _LicenseScanner:
    """Task function that finds licence matches using an inverted index from bigrams to templates."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], threshold: float
    ) -> None:
        self._threshold = threshold
        self._respellings = [
            word_hashes(f"{variant} {canonical}")
            for variant, canonical in _SPELLING_VARIANTS.items()
        ]
        self._licenses = [name for name, texts in templates.items() for _ in texts]
        texts = pa.array(
            [text for texts in templates.values() for text in texts], pa.string()
        )
        bigrams, offsets = self._bigrams(Words(texts))
        self._sets = [
            set(bigrams[start:end].tolist()) for start, end in zip(offsets, offsets[1:])
        ]
        self._least_shared = (
            np.array([len(hashes) for hashes in self._sets])
            * threshold
            / (2 - threshold)
            - _EPSILON
        )

        index = sorted(
            (bigram, template_id)
            for template_id, hashes in enumerate(self._sets)
            for bigram in hashes
        )
        keys, self._holders = np.array(index, np.uint64).reshape(-1, 2).T
        unique_keys, self._first_holder, self._holder_count = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._known = HashLookup(unique_keys)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        bigrams, offsets = self._bigrams(words)
        matches_by_row: dict[int, list[_Match]] = {}
        for row, template_id, hits in self._candidates(bigrams, offsets):
            row_bigrams = bigrams[offsets[row] : offsets[row + 1]]
            matches_by_row.setdefault(row, []).extend(
                self._passages(row_bigrams, hits - offsets[row], template_id)
            )
        records = [
            (row, *match)
            for row, matches in matches_by_row.items()
            for match in _drop_overlapping_matches(matches)
        ]

        columns = np.array(records).reshape(-1, 6).T
        rows, _, first_pos, last_pos, template_ids = columns[:5].astype(np.int64)
        starts, ends = words.character_spans(
            words.offsets[rows] + first_pos, words.offsets[rows] + last_pos + 1
        )
        names = pa.array(self._licenses, pa.string()).take(template_ids)
        matches = struct_array(license=names, dice=columns[5], start=starts, end=ends)
        return list_array(matches, np.searchsorted(rows, np.arange(len(texts) + 1)))

    def _bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        hashes = words.hashes.copy()
        for variant, canonical in self._respellings:
            hashes[hashes == variant] = canonical
        return ngrams(hashes, words.offsets, 2)

    def _candidates(
        self, bigrams: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (text index, template index, shared bigram positions) for each pair with enough overlap to match."""
        positions, key_indices = self._known.find(bigrams)
        template_ids = self._holders[
            concat_ranges(
                self._first_holder[key_indices], self._holder_count[key_indices]
            )
        ].astype(np.int64)
        positions = np.repeat(positions, self._holder_count[key_indices])
        pair_ids = (np.searchsorted(offsets, positions, "right") - 1) * len(
            self._sets
        ) + template_ids
        order = np.argsort(pair_ids, kind="stable")
        pair_ids, starts, hit_counts = np.unique(
            pair_ids[order], return_index=True, return_counts=True
        )
        for i in np.flatnonzero(
            hit_counts >= self._least_shared[template_ids[order[starts]]]
        ):
            yield *divmod(int(pair_ids[i]), len(self._sets)), positions[
                order[starts[i] : starts[i] + hit_counts[i]]
            ]

    def _passages(
        self, bigrams: np.ndarray, hits: np.ndarray, template_id: int
    ) -> Iterator[_Match]:
        """Yield the passage with the highest Dice coefficient starting at each hit, if it meets the threshold."""
        template_bigrams = self._sets[template_id]
        offset = int(hits[0])
        template_size = len(template_bigrams)
        bigrams = bigrams[offset : hits[-1] + 1].tolist()
        max_unmatched = (
            template_size * (2 - self._threshold) / self._threshold
            - template_size
            + _EPSILON
        )
        # Passages can repeat bigrams, as templates do, so the total length needs its own limit.
        max_length = 4 * template_size
        for first in (hits - offset).tolist():
            shared, unmatched, best = set(), set(), None
            for last, bigram in enumerate(
                bigrams[first : first + max_length], start=first
            ):
                if bigram not in template_bigrams:
                    unmatched.add(bigram)
                    if len(unmatched) > max_unmatched:
                        break
                elif bigram not in shared:
                    shared.add(bigram)
                    dice = (
                        2 * len(shared) / (len(shared) + len(unmatched) + template_size)
                    )
                    if dice >= self._threshold and (best is None or dice > best.dice):
                        best = _Match(
                            -dice * len(shared),
                            offset + first,
                            offset + last,
                            template_id,
                            dice,
                        )
            if best:
                yield best


def _drop_overlapping_matches(matches: list[_Match]) -> Iterator[_Match]:
    covered_positions: set[int] = set()
    for match in sorted(matches):
        positions = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            yield match
