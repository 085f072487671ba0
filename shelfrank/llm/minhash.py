"""b-bit MinHash (Li and König, 2010): compact signatures, LSH bands and Jaccard estimation.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity. A *band* hashes several such minima, so similar sets share a band and others rarely do.
A *signature* stores only the lowest bits of each minimum. These can also match by chance, which the
estimator corrects for.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from shelfrank.llm.texts import chain_hash

_WORD_BITS = 64


@dataclass(frozen=True)
class MinHasher:
    """MinHash with ``n_hashes`` permutations and ``bits`` bits per minimum, tuned for ``threshold``.

    The band size and the estimate cutoff are each maximized subject to a false negative rate of at
    most ``miss_rate`` for pairs exactly at the threshold. The rate is lower for more similar pairs.
    """

    threshold: float = 0.8
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-8
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.n_hashes % _WORD_BITS
            or not 0 < self.n_hashes <= 1024
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "n_hashes must be a multiple of 64 up to 1024, and bits lie in 1 to 8"
            )
        if not 0 < self.threshold <= 1 or self._band_miss_rate(1) > self.miss_rate:
            raise ValueError(
                "The threshold is out of range, or too low for so few hashes"
            )

    @cached_property
    def band_rows(self) -> int:
        """Number of MinHash values per LSH band."""
        band_sizes = range(1, self.n_hashes + 1)
        return max(
            n_rows
            for n_rows in band_sizes
            if self._band_miss_rate(n_rows) <= self.miss_rate
        )

    @cached_property
    def least_estimate(self) -> float:
        """Minimum estimate for a candidate pair, from the binomial distribution of hash matches."""
        n = self.n_hashes
        p_match = self._chance + (1 - self._chance) * self.threshold
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def minima(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row per non-empty set of 64-bit hashes, with its minimum for each permutation."""
        permutation_seeds = chain_hash(
            np.arange(self.n_hashes, dtype=np.uint64), np.uint64(self.seed)
        )
        elements = (elements >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(elements)
        minima = np.empty((self.n_hashes, len(offsets) - 1), np.uint32)
        for multiplier, minima_row in zip(
            permutation_seeds.astype(np.uint32) | 1, minima
        ):
            np.multiply(elements, multiplier, out=permuted)
            np.minimum.reduceat(permuted, offsets[:-1], out=minima_row)
        # Rehash to mix the bits, since a product's low bits depend only on its factors' low bits.
        return chain_hash(minima.T.astype(np.uint64, order="C"), permutation_seeds)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """Return each set's LSH band keys, seeded with the band index."""
        n_bands = self.n_hashes // self.band_rows
        keys = np.arange(n_bands, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = chain_hash(keys, minima[:, row * n_bands : (row + 1) * n_bands])
        return keys

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's minima into bytes by bit plane, least significant first."""
        planes = (
            minima.astype(np.uint8)[:, None]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
        )
        return np.packbits(
            planes.reshape(len(minima), self.bits * self.n_hashes) & 1, axis=1
        )

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between one set and each candidate from their signatures."""
        xor_words = (candidates ^ signature).view(np.uint64)
        planes = xor_words.reshape(
            len(candidates), self.bits, self.n_hashes // _WORD_BITS
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.n_hashes - n_mismatches)

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        return (n_matches / self.n_hashes - self._chance) / (1 - self._chance)

    def _band_miss_rate(self, n_rows: int) -> float:
        return (1 - self.threshold**n_rows) ** (self.n_hashes // n_rows)
