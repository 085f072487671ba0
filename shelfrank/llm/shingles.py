"""Word shingling, and Jaccard threshold checks in integer arithmetic."""

from fractions import Fraction
from itertools import pairwise

import numpy as np

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    list_parent_indices,
    sums,
)
from shelfrank.llm.texts import Texts, chain_hash


def shingle_sets(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, and their offsets.

    Text is split on whitespace, with ASCII letters lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = texts.lower().words()
    word_hashes = words.hashes()
    text_indices = list_parent_indices(words.offsets)
    words_left = words.offsets[1:][text_indices] - np.arange(len(text_indices))
    ngrams = word_hashes
    for step in range(1, shingle_words):
        ngrams = np.where(
            words_left > step, chain_hash(ngrams, np.roll(word_hashes, -step)), ngrams
        )
    is_shingle = (
        words_left >= np.diff(words.offsets).clip(max=shingle_words)[text_indices]
    )
    shingles = ngrams[is_shingle]
    offsets = lengths_to_offsets(sums(is_shingle, words.offsets))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(text_indices[is_shingle], shingles)
    return shingles[is_first_occurrence], lengths_to_offsets(
        sums(is_first_occurrence, offsets)
    )


class JaccardThreshold:
    """The minimum Jaccard similarity for a match, stored as an integer ratio to avoid rounding."""

    def __init__(self, share: float):
        if not 0 < share <= 1:
            raise ValueError("The threshold must lie in (0, 1]")
        self._part, self._whole = (
            Fraction(share).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(
        self, overlaps: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether a set of ``size`` elements meets the threshold with each other set."""
        return self._whole * overlaps >= self._part * (size + other_sizes - overlaps)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum overlap for a match, which is also the minimum match size."""
        return -(-sizes * self._part // self._whole)

    def reach(self, sizes: np.ndarray, max_overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given each set's size and maximum overlap."""
        return max_overlaps * (self._whole + self._part) // self._part - sizes
