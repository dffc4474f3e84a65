"""Canonicalise texts into templates: numbers, names and units become typed placeholders, with values stored separately.

"Tom walks 3.5 miles" and "Mary Ann walks twelve km" both map to ``<name> walks <number> <unit>``. Words are classified
independently of their neighbours, so a passage has the same template regardless of its context.
"""

from typing import NamedTuple

import numpy as np

from epiframe.llm.arrays import HashLookup, mix64, concat_ranges
from epiframe.llm.words import Words, word_hashes

LITERAL, NUMBER, UNIT, NAME = range(4)

# English numerals.
_NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
half twice thrice
"""

# Units of length, mass, volume, time, money and speed, and other measures.
_UNIT_WORDS = """
mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
kilometres inch inches ft foot feet yard yards mile miles
mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
ml l milliliter milliliters liter liters litre litres cup cups pint pints quart quarts gallon gallons
ms sec second seconds min minute minutes hr hrs hour hours day days week weeks month months year years
cent cents dollar dollars usd euro euros eur gbp yen
mph kph percent degree degrees celsius fahrenheit calorie calories watt watts volt volts kb mb gb
"""

# Common sentence starters, which should not be classified as names even when capitalised.
_COMMON_SENTENCE_STARTERS = """
a an the this that these those there each every some all no any
i you he she it we they my your his her its our their
how what when where which who whose why
and but or if then so as because since while after before although
at by for from in of on to with without
is are was were do does did has have can could should would
assume calculate compute determine find give given let solve suppose write
"""


class Template(NamedTuple):
    """Template tokens for a batch of texts. A token is a literal word or a slot of consecutive words of the same type.

    Attributes:
        tokens: Hash of the word for literals, or of the type for slots.
        is_slot: Whether each token is a slot.
        values: Hash of each token's original words.
        word_offsets: Index of each token's first word in the batch, followed by the total word count.
        offsets: Index of each text's first token, followed by the total token count.
    """

    tokens: np.ndarray
    is_slot: np.ndarray
    values: np.ndarray
    word_offsets: np.ndarray
    offsets: np.ndarray


class Canonicaliser:
    """Replaces numbers (numerals or a leading digit), known units and names (other capitalised words) with slots."""

    def __init__(self) -> None:
        lexicons = {
            LITERAL: _COMMON_SENTENCE_STARTERS,
            NUMBER: _NUMBER_WORDS,
            UNIT: _UNIT_WORDS,
        }
        entries = sorted(
            (word, kind)
            for kind, text in lexicons.items()
            for word in word_hashes(text).tolist()
        )
        hashes, self._listed_kinds = np.array(entries, np.uint64).T
        self._listed = HashLookup(hashes.copy())

    def __call__(self, words: Words) -> Template:
        kinds = self._kinds(words)
        is_continuation = np.zeros(len(kinds) + 1, bool)
        is_continuation[1:-1] = (kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)
        is_continuation[words.offsets] = False
        word_offsets = np.flatnonzero(~is_continuation)
        starts = word_offsets[:-1]

        tokens = words.hashes[starts]
        is_slot = kinds[starts] != LITERAL
        values = tokens.copy()
        slots = np.flatnonzero(is_slot)
        tokens[slots] = mix64(kinds[starts[slots]].astype(np.uint64))
        continuation_counts = word_offsets[slots + 1] - starts[slots] - 1
        word_slots = np.repeat(slots, continuation_counts)
        positions = concat_ranges(1, continuation_counts)
        np.add.at(
            values,
            word_slots,
            mix64(
                words.hashes[starts[word_slots] + positions] + positions.view(np.uint64)
            ),
        )
        return Template(
            tokens,
            is_slot,
            values,
            word_offsets,
            np.searchsorted(word_offsets, words.offsets),
        )

    def _kinds(self, words: Words) -> np.ndarray:
        kinds = words.capitalised.view(np.uint8) * NAME
        first_bytes = words.data[words.starts]
        kinds[(first_bytes >= ord("0")) & (first_bytes <= ord("9"))] = NUMBER
        word_indices, lexicon_indices = self._listed.find(words.hashes)
        kinds[word_indices] = self._listed_kinds[lexicon_indices]
        return kinds
