"""Jaccard threshold checks in integer arithmetic, so rounding never drops a pair exactly at the threshold."""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column


class JaccardThreshold:
    """Minimum Jaccard similarity for two sets or multisets to match, in (0, 1] and accurate to four decimal places."""

    def __init__(self, value: float) -> None:
        self._part, self._whole = (
            Fraction(value).limit_denominator(10_000).as_integer_ratio()
        )
        if not 0 < self._part <= self._whole:
            raise ValueError("The threshold must be above 0 and at most 1")

    def is_met[Counts: (Column, np.ndarray)](
        self, overlap: Counts, total_size: Counts
    ) -> Counts:
        """Return whether two sets meet the threshold, given their intersection size and the sum of their sizes."""
        return overlap * (self._part + self._whole) >= total_size * self._part

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        return -(-sizes * self._part // self._whole)

    def largest_match(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given each set's size and an upper bound on the overlap."""
        return overlaps * (self._part + self._whole) // self._part - sizes
