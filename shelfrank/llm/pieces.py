"""Approximate matching within a task, by splitting items into segments and searching for those.

An item that may differ by ``k`` edits has ``k + 1`` non-overlapping segments. By the pigeonhole
principle, any match contains at least one of them unchanged. Segments are looked up exactly at
every word position of a text. The window around a hit must contain enough of the item's words
before it is verified with bit-parallel edit distance (Myers, 1999).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    list_parent_indices,
    concat_ranges,
    run_offsets,
    sums,
)
from shelfrank.llm.texts import ALPHANUMERIC, Texts, chain_hash

MATCH_FIELDS = ("item_id", "n_edits", "last_word", "is_short")
_MATCH_TYPE = pa.struct(zip(MATCH_FIELDS, [pa.int64()] * 3 + [pa.bool_()]))

# Longer segments would not be any more selective.
_MAX_SEGMENT_WORDS = 8
# Long items are segmented one section at a time to keep the cost linear in their length.
_SEGMENTS_PER_SECTION = 32
_WORDS_PER_BATCH = 1 << 20


class Sieve:
    """A Bloom filter sized for about ``n_keys`` 64-bit hashes, capped at 32 MiB."""

    def __init__(self, n_keys: int):
        self._shift = 64 - min(22, max(10, n_keys.bit_length()))
        self._cells = np.zeros(0, np.uint64)

    @classmethod
    def of(cls, keys: np.ndarray) -> "Sieve":
        """Build a Bloom filter containing ``keys``."""
        bloom_filter = cls(len(keys))
        return bloom_filter.filled(*bloom_filter.marks(keys))

    def marks(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's block index and the mask of its four bits in that block."""
        bits = [1 << (keys >> shift & 63) for shift in range(0, 24, 6)]
        return (keys >> self._shift).view(np.int64), bits[0] | bits[1] | bits[2] | bits[
            3
        ]

    def filled(self, block_indices: np.ndarray, bits: np.ndarray) -> "Sieve":
        """Reset the filter, set ``bits`` in the given blocks and return ``self``."""
        self._cells = np.zeros(1 << 64 - self._shift, np.uint64)
        np.bitwise_or.at(self._cells, block_indices, bits)
        return self

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys found in the filter, including a few false positives."""
        blocks = self._cells[(keys >> self._shift).view(np.int64)]
        indices = np.flatnonzero((blocks >> (keys & 63) & 1).astype(bool))
        _, bits = self.marks(keys[indices])
        return indices[blocks[indices] & bits == bits]

    def runs_in(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the n-grams that pass the filter, sorted by position."""
        hits = [
            (positions := self.passing(ngrams), ngrams[positions])
            for ngrams in _iter_ngram_hashes(words)
        ]
        positions, keys = map(np.concatenate, zip(*hits))
        order = np.argsort(positions, kind="stable")
        return positions[order], keys[order]


def segment_items(items: pa.Table, error_rate: float) -> pa.Table:
    """Select each item's rarest segments and append their ``keys`` and ``starts`` as columns.

    A segment's expected frequency is that of its words co-occurring by chance, plus that of its
    occurrences among the items beyond the second. This keeps segments from falling entirely within
    a prefix that many items share.
    """
    words = Texts.of(items["text"]).words(ALPHANUMERIC)
    hashes = words.hashes()
    sizes = np.diff(words.offsets)
    segment_counts = np.minimum(np.round(error_rate * sizes, 9).astype(int) + 1, sizes)
    ngrams = list(_iter_ngram_hashes(hashes))
    joint_probs = np.ones(len(hashes) + 1)
    unit_freq = 1 / max(1, len(hashes))
    word_freqs = _count_occurrences(hashes) * unit_freq
    expected_freqs = np.full((_MAX_SEGMENT_WORDS, len(hashes) + 1), np.inf)
    for width, keys in enumerate(ngrams, 1):
        joint_probs = joint_probs[: len(keys)] * word_freqs[width - 1 :]
        expected_freqs[width - 1, width:] = (
            joint_probs + (_count_occurrences(keys) - 2).clip(min=0) * unit_freq
        )

    segments = []
    for offset, size, n_segments in zip(
        words.offsets.tolist(), sizes.tolist(), segment_counts.tolist()
    ):
        for lo, hi in pairwise(
            [*range(0, n_segments, _SEGMENTS_PER_SECTION), n_segments]
        ):
            start, end = (offset + size * index // n_segments for index in (lo, hi))
            selected = _select_rarest_segments(
                expected_freqs[:, start : end + 1], hi - lo
            )
            segments += [
                (ngrams[width - 1][start + pos], start + pos - offset)
                for pos, width in selected
            ]
    keys, starts = np.array(segments, np.uint64).reshape(-1, 2).T.astype(np.int64)
    for name, values in ("keys", keys), ("starts", starts):
        items = items.append_column(
            name, pa.ListArray.from_arrays(lengths_to_offsets(segment_counts), values)
        )
    return items


class SegmentIndex:
    """Inverted index from segment key to item, built from the output of ``segment_items``."""

    def __init__(self, items: pa.Table):
        words = Texts.of(items["text"]).words(ALPHANUMERIC)
        self._ids, self._is_short = (
            items[name].to_pylist() for name in ("item_id", "is_short")
        )
        self._words = words.hashes()
        self._offsets = words.offsets
        self._vocabularies = Sieve.of(
            _hash_word_item_pairs(self._words, list_parent_indices(words.offsets))
        )

        keys, starts = (items[name].combine_chunks() for name in ("keys", "starts"))
        self._sizes = np.diff(words.offsets)
        self._budgets = keys.value_lengths().to_numpy() - 1
        keys = keys.flatten().to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._starts = starts.flatten().to_numpy()[order]
        self._item_of = list_parent_indices(lengths_to_offsets(self._budgets + 1))[
            order
        ]
        self._sieve = Sieve.of(keys)
        self._words_before = lengths_to_offsets(self._sizes[self._item_of])

    def search(self, texts: Texts) -> pa.Array:
        """Return the list of matching items for each text."""
        words = texts.words(ALPHANUMERIC)
        hashes = words.hashes()
        matches = [[] for _ in range(len(texts))]
        for (text, item), windows in self._suspects(hashes, words.offsets).items():
            pattern = self._words[
                self._offsets[item] : self._offsets[item + 1]
            ].tolist()
            n_edits, last_pos = min(
                min(
                    zip(
                        edit_distances(pattern, hashes[start:end].tolist()),
                        count(start),
                    )
                )
                for start, end in _merge_intervals(windows)
            )
            if n_edits <= self._budgets[item]:
                last_word = last_pos - words.offsets[text]
                matches[text].append(
                    (self._ids[item], n_edits, last_word, self._is_short[item])
                )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _suspects(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list]:
        """Return the candidate windows of ``words`` to verify for each (text, item) pair."""
        positions, keys = self._sieve.runs_in(words)
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        cumulative_words = np.cumsum(
            self._words_before[ends] - self._words_before[starts]
        )
        candidates = defaultdict(list)
        for start, end in pairwise(run_offsets(cumulative_words // _WORDS_PER_BATCH)):
            n_segments = (ends - starts)[start:end]
            hits = concat_ranges(starts[start:end], n_segments), np.repeat(
                positions[start:end], n_segments
            )
            windows = self._stretches(*hits, offsets)
            for text, item, *window in windows[
                self._has_the_words(windows, words)
            ].tolist():
                candidates[text, item].append(window)
        return candidates

    def _stretches(
        self, segments: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return (text, item, start, end) windows that cover the possible match around each hit."""
        texts = np.searchsorted(offsets, positions, "right") - 1
        items = self._item_of[segments]
        origins = positions - self._starts[segments]
        max_edits = self._budgets[items]
        starts = np.maximum(origins - max_edits, offsets[texts])
        ends = np.minimum(origins + self._sizes[items] + max_edits, offsets[texts + 1])
        rows = np.column_stack([texts, items, starts, ends])[
            np.lexsort((origins, items, texts))
        ]
        texts, items, starts, ends = rows.T
        is_new_window = is_run_start(texts, items) | (starts > np.roll(ends, 1))
        return np.column_stack(
            [rows[is_new_window, :3], ends[np.roll(is_new_window, -1)]]
        )

    def _has_the_words(self, windows: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that contain enough of their item's words.

        There are no false negatives, as each allowed edit removes at most one of the item's words.
        """
        _, items, starts, ends = windows.T
        pair_hashes = _hash_word_item_pairs(
            words[concat_ranges(starts, ends - starts)], np.repeat(items, ends - starts)
        )
        in_vocab = np.zeros(len(pair_hashes), bool)
        in_vocab[self._vocabularies.passing(pair_hashes)] = True
        return (
            sums(in_vocab, lengths_to_offsets(ends - starts))
            >= (self._sizes - self._budgets)[items]
        )


def edit_distances(pattern: Sequence[int], text: Iterable[int]) -> Iterator[int]:
    """Yield the minimum edit distance from ``pattern`` to a substring ending at each text position.

    One column of the edit matrix is stored as two bit vectors of positive and negative deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    distance = len(pattern)
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask = 2 * high_bit - 1
    v_neg = 0
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        yield distance


def _iter_ngram_hashes(words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes at every position, one array per possible segment width."""
    ngrams = words
    for width in range(1, _MAX_SEGMENT_WORDS + 1):
        yield (
            ngrams := (
                chain_hash(ngrams[:-1], words[width - 1 :]) if width > 1 else ngrams
            )
        )


def _hash_word_item_pairs(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    return chain_hash(words, items.view(np.uint64))


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def _select_rarest_segments(
    costs: np.ndarray, n_segments: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, width) of the lowest-cost non-overlapping segments, by dynamic programming.

    ``costs`` has one row per segment width and one column per end position.
    """
    starts = np.arange(costs.shape[1]) - np.arange(1, len(costs) + 1)[:, None]
    costs = np.where(starts < 0, np.inf, costs)
    starts = starts.clip(min=0)
    min_costs, totals = np.zeros(costs.shape[1]), []
    for _ in range(n_segments):
        totals.append(min_costs[starts] + costs)
        min_costs = np.minimum.accumulate(totals[-1].min(axis=0))
    n_ends = costs.shape[1]
    for total in reversed(totals):
        row, end = divmod(int(total[:, :n_ends].argmin()), n_ends)
        n_ends = end - row
        yield end - row - 1, row + 1


def _merge_intervals(intervals: Sequence[list[int]]) -> list[list[int]]:
    """Sort the intervals and merge those that overlap."""
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged
