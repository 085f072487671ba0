"""Find word pairs at edit distance 1 using variable-length grams (Li, Wang and Yang, 2007, "VGRAM").

A frequent gram would have a long posting list, so the dictionary holds its extensions instead.
Each word is decomposed into the longest dictionary gram at every position, skipping grams contained
in the previous one. A single edit affects a bounded number of these grams, and the bound is known
per word, so a match must appear in the posting lists of all the remaining grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
    sums,
    value_counts,
)
from shelfrank.llm.texts import Texts, chain_hash
from shelfrank.shipping import ship_package

# Sentinel values outside the Unicode code point range.
_START_MARK, _END_MARK = 0x110000, 0x110001
_POSTINGS_PER_BATCH = 1 << 19
# Maximum long posting lists to probe per word. Beyond this, verifying the candidate is cheaper.
_PROBED_LISTS = 3
_LOW_32_BITS_MASK = 0xFFFFFFFF


class Spelled(NamedTuple):
    """Words as a flat array of code points, each wrapped in start and end sentinels."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: ArrowColumn) -> "Spelled":
        """Encode an Arrow column of words. The column must not contain nulls."""
        lengths = np.asarray(pc.utf8_length(words), np.int64)
        offsets = lengths_to_offsets(lengths + 2)
        symbols = np.full(offsets[-1], _END_MARK, np.uint32)
        symbols[offsets[:-1]] = _START_MARK
        utf32_bytes = Texts.of(words).raw.decode().encode("utf-32-le")
        symbols[concat_ranges(offsets[:-1] + 1, lengths)] = np.frombuffer(
            utf32_bytes, "<u4"
        )
        return cls(symbols, offsets)

    def symbols_left(self) -> np.ndarray:
        """Return the number of symbols from each position to the end of its word."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.symbols)
        )

    def gram_hashes(self, longest: int) -> list[np.ndarray]:
        """Hash the gram at every position, for each gram length from 0 to ``longest``."""
        hashes = [np.ones(len(self.symbols), np.uint64)]
        for length in range(longest):
            hashes.append(chain_hash(hashes[-1], np.roll(self.symbols, -length)))
        return hashes

    def common_run(
        self, left: np.ndarray, right: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count consecutive matching symbols from each pair of positions. The words must differ."""
        n_matched, active, width = (
            np.zeros(len(left), np.int64),
            np.arange(len(left)),
            8,
        )
        while len(active):
            steps = direction * (n_matched[active, None] + np.arange(width))
            positions = (start[active, None] + steps for start in (left, right))
            differs = np.not_equal(
                *(self.symbols.take(pos, mode="clip") for pos in positions)
            )
            has_mismatch = differs.any(axis=1)
            n_matched[active] += np.where(has_mismatch, differs.argmax(axis=1), width)
            active = active[~has_mismatch]
            width = min(2 * width, max(8, 8 * _POSTINGS_PER_BATCH // (1 + len(active))))
        return n_matched


class Grams(NamedTuple):
    """Flattened gram ``keys``, and each word's maximum number of grams ``affected`` by one edit."""

    keys: np.ndarray
    offsets: np.ndarray
    affected: np.ndarray


@dataclass(frozen=True)
class GramDictionary:
    """All grams of the ``shortest`` length, plus every one-symbol extension of a ``frequent`` gram.

    ``tails`` are the frequent grams without their first symbol. Both are stored as hashes.
    """

    shortest: int
    longest: int
    frequent: pa.Array
    tails: pa.Array

    @classmethod
    def fit(
        cls,
        words: DataFrame,
        shortest: int = 2,
        longest: int = 4,
        max_frequent: int = 1_000,
    ) -> "GramDictionary":
        """Count the grams in the ``word`` column and prune the extensions of infrequent grams.

        A gram is frequent if it starts at more than ``1 / max_frequent`` of all positions, so fewer
        than ``max_frequent`` grams per length are collected, regardless of vocabulary size.
        """
        if not 1 <= shortest <= longest or max_frequent < 1:
            raise ValueError(
                "Gram lengths must rise from 1 or more, and max_frequent be positive"
            )
        ship_package(words.sparkSession)
        n_positions = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
        count_grams = partial(_count_grams, shortest, longest)
        counts = words.select("word").mapInArrow(
            count_grams, "gram long, tail long, n long"
        )
        totals = counts.groupBy("gram", "tail").agg(F.sum("n").alias("n"))
        frequent = totals.filter(col("n") > n_positions // max_frequent).toArrow()
        hashes = (
            frequent[name].combine_chunks().view(pa.uint64())
            for name in ("gram", "tail")
        )
        return cls(shortest, longest, *hashes)

    def decompose(self, words: Spelled) -> Grams:
        """Split each word into grams, starting with a shared empty gram that no edit affects.

        An edit affects a gram by overlapping it, or by changing the preceding symbol so that the
        gram starting there contains it. The latter requires a frequent gram with a matching tail.
        """
        hashes = words.gram_hashes(self.longest)
        remaining = words.symbols_left()
        prefixes, keys = hashes[self.shortest - 1 : self.shortest + 1]
        ends = np.arange(len(remaining)) + self.shortest
        extend = np.ones(len(remaining), bool)
        for length in range(self.shortest, self.longest):
            extend &= (remaining > length) & _is_in(hashes[length], self.frequent)
            prefixes = np.where(extend, keys, prefixes)
            keys = np.where(extend, hashes[length + 1], keys)
            ends += extend
        starts = np.flatnonzero(
            (remaining >= self.shortest) & (np.diff(ends, prepend=0) > 0)
        )

        edit_spans = (starts - _is_in(prefixes[starts], self.tails)).clip(min=0), ends[
            starts
        ]
        n_starts, n_ends = (
            np.bincount(edges, minlength=len(remaining) + 1) for edges in edit_spans
        )
        affected = np.maximum.reduceat(np.cumsum(n_starts - n_ends), words.offsets[:-1])
        offsets = np.searchsorted(starts, words.offsets)
        keys = np.insert(keys[starts], offsets[:-1], 0)
        return Grams(keys, offsets + np.arange(len(offsets)), affected)


class GramIndex:
    """Inverted gram index over distinct words, partitioned by the blocking keys in ``blocks``."""

    def __init__(self, words: Spelled, blocks: np.ndarray, dictionary: GramDictionary):
        keys, self._offsets, affected = dictionary.decompose(words)
        word_ids = list_parent_indices(self._offsets)
        keys = pa.array(chain_hash(keys, blocks.astype(np.uint64)[word_ids]))
        list_ids = keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        self._postings, posting_indices = np.unique(
            list_ids << 32 | word_ids, return_inverse=True
        )
        starts = run_offsets(self._postings >> 32)[list_ids]

        # Truncate each word's posting lists at its own entry and sort them shortest first.
        order = np.argsort(word_ids << 32 | posting_indices - starts)
        self._lists = list_ids[order]
        self._starts = starts[order]
        self._lengths = posting_indices[order] - self._starts
        self._words, self._n_grams = words, np.diff(self._offsets)
        self._n_short = np.minimum(affected + 1, self._n_grams)
        self._needed = self._n_grams - self._n_short + 1

    def near_pairs(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (query, word at edit distance 1, position of the first mismatch).

        Each query is compared with the earlier words in its block, which must not be longer.
        """
        n_short = self._n_short[queries]
        offsets = self._words.offsets
        n_postings = sums(
            self._lengths[concat_ranges(self._offsets[queries], n_short)],
            lengths_to_offsets(n_short),
        )
        for start, end in pairwise(
            run_offsets(np.cumsum(n_postings) // _POSTINGS_PER_BATCH)
        ):
            left, right = self._candidates(queries[start:end])
            prefix_len = self._words.common_run(offsets[left], offsets[right], 1)
            suffix_len = self._words.common_run(
                offsets[left + 1] - 1, offsets[right + 1] - 1, -1
            )
            left_len, right_len = (
                offsets[ids + 1] - offsets[ids] for ids in (left, right)
            )
            is_match = (prefix_len + suffix_len >= left_len - 1) & (
                right_len >= left_len - 1
            )
            yield left[is_match], right[is_match], prefix_len[is_match] - 1

    def _candidates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find pairs that may share enough grams by merging short lists and probing long ones."""
        short_lists = concat_ranges(self._offsets[queries], self._n_short[queries])
        candidate_ids = (
            self._postings[
                concat_ranges(self._starts[short_lists], self._lengths[short_lists])
            ]
            & _LOW_32_BITS_MASK
        )
        query_ids = np.repeat(
            np.repeat(queries, self._n_short[queries]), self._lengths[short_lists]
        )
        pairs, n_shared = value_counts(query_ids << 32 | candidate_ids)
        left = pairs >> 32
        right = pairs & _LOW_32_BITS_MASK
        n_long = self._needed[left] - 1
        slack = n_shared + n_long - np.maximum(self._needed[left], self._needed[right])
        for step in range(_PROBED_LISTS):
            to_probe = np.flatnonzero((slack >= 0) & (slack < n_long - step))
            list_ids = self._lists[
                (self._offsets[:-1] + self._n_short)[left[to_probe]] + step
            ]
            targets = list_ids << 32 | right[to_probe]
            slack[to_probe] -= (
                self._postings[np.searchsorted(self._postings, targets)] != targets
            )
        return left[slack >= 0], right[slack >= 0]


def _is_in(hashes: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(hashes, value_set).to_numpy(zero_copy_only=False)


def _count_grams(
    shortest: int, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hash, tail hash and per-batch count of each extendable gram."""
    for batch in batches:
        words = Spelled.of(batch["word"])
        hashes = words.gram_hashes(longest - 1)
        remaining = words.symbols_left()
        for length in range(shortest, longest):
            positions = np.flatnonzero(remaining > length)
            grams = hashes[length][positions]
            tails = hashes[length - 1][positions + 1]
            occurrences = pa.table(
                {"gram": grams.view(np.int64), "tail": tails.view(np.int64)}
            )
            counts = occurrences.group_by(["gram", "tail"], False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns(["gram", "tail", "n"]).to_batches()
