"""T-occurrence search on an inverted index with DivideSkip (Li, Lu and Lu, 2008).

A query returns the sets that contain at least T of its tokens. Its posting lists are split by
length. The short lists are merged with a heap, skipping entries that cannot reach the remaining
count, and the long lists are only probed by binary search for the resulting candidates.

Each posting is a bitmap over a page of 64 sets. For a large group of similar sets, this shortens
the posting lists 64-fold and lets overlaps be counted without iterating over pairs.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from shelfrank.llm.arrays import is_run_start, list_parent_indices

PAGE_SIZE = 64
# Balances probe cost against merge cost when splitting lists; the value comes from the paper.
_MU = 0.0085


class InvertedIndex:
    """Maps each token to a posting list of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        tokens, (pages, bits) = tokens[order], np.divmod(
            list_parent_indices(offsets)[order], PAGE_SIZE
        )
        is_list_start = is_run_start(tokens)
        self._n_pages = len(offsets) // PAGE_SIZE + 1
        entries = np.flatnonzero(is_list_start | is_run_start(pages))
        self._tokens = tokens[is_list_start]
        self._keys = ((np.cumsum(is_list_start) - 1) * self._n_pages + pages)[entries]
        self._masks = np.bitwise_or.reduceat(1 << bits.astype("<u8"), entries)
        self._pages = pages[entries].tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of sets in ``id_range`` with at least ``min_overlap`` query tokens."""
        empty_result = np.zeros(0, np.int64), np.zeros(0, np.int64)
        list_keys = np.searchsorted(self._tokens, query).clip(max=len(self._tokens) - 1)
        list_keys = list_keys[self._tokens[list_keys] == query] * self._n_pages
        starts = np.searchsorted(self._keys, list_keys + id_range.start // PAGE_SIZE)
        ends = np.searchsorted(
            self._keys, list_keys + (id_range.stop - 1) // PAGE_SIZE, "right"
        )
        lengths = ends - starts
        by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths <= 0) :]
        if not id_range or len(by_length) < min_overlap:
            return empty_result

        n_long = min(
            min_overlap - 1, int(min_overlap / (_MU * math.log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(by_length, [len(by_length) - n_long])
        bounds = zip(
            starts[short_lists].tolist(), ends[short_lists].tolist(), strict=True
        )
        pages = np.fromiter(
            merge_skip(self._pages, bounds, min_overlap - n_long), np.int64
        )
        counts = self._probe(list_keys[short_lists], pages)
        is_candidate = counts.max(axis=1) >= min_overlap - n_long
        pages = pages[is_candidate]
        counts = counts[is_candidate] + self._probe(list_keys[long_lists], pages)

        set_ids = pages[:, None] * PAGE_SIZE + np.arange(PAGE_SIZE)
        is_match = (
            (counts >= min_overlap)
            & (set_ids >= id_range.start)
            & (set_ids < id_range.stop)
        )
        return set_ids[is_match], counts[is_match].astype(np.int64)

    def _probe(self, list_keys: np.ndarray, pages: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each set on each page."""
        lookup_keys = list_keys[:, None] + pages
        entries = np.searchsorted(self._keys, lookup_keys).clip(max=len(self._keys) - 1)
        masks = np.where(self._keys[entries] == lookup_keys, self._masks[entries], 0)
        bits = np.unpackbits(masks.ravel().view(np.uint8), bitorder="little")
        return bits.reshape(*lookup_keys.shape, PAGE_SIZE).sum(axis=0, dtype=np.int32)


def merge_skip(
    values: Sequence[int], bounds: Iterable[tuple[int, int]], min_count: int
) -> Iterator[int]:
    """Yield values in at least ``min_count`` of the sorted, non-empty lists ``values[start:end]``."""
    heap = [(values[start], start, end) for start, end in bounds]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield min_value
            skip_to = min_value + 1
        else:
            # No value below the head of the ``min_count``-th list can occur in enough lists.
            popped += [heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))]
            skip_to = heap[0][0]
        for _, start, end in popped:
            if (start := bisect_left(values, skip_to, start, end)) < end:
                heapq.heappush(heap, (values[start], start, end))
