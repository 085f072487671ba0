"""Suffix array construction, longest common prefix (LCP) arrays and merging in NumPy.

Suffixes are compared on their first ``depth`` bytes only, treating the text as zero-padded.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    run_offsets,
    sums,
)
from shelfrank.llm.texts import sliding_uint64

_LANE_BYTES = 128
_COMPARISON_BATCH_SIZE = 1 << 12


def build_suffix_array(raw: bytes, depth: int) -> np.ndarray:
    """Return the positions of ``raw`` sorted by suffix (Larsson and Sadakane, 2007).

    Uses prefix doubling. Suffixes with the same prefix form a group, identified by its first index.
    Each round sorts a group by the group of the suffix one prefix length ahead, which doubles the
    sorted prefix length. Singleton groups are final and are skipped in later rounds.
    """
    keys = sliding_uint64(raw).byteswap()
    order = np.argsort(keys)
    suffixes = order
    indices = np.arange(len(raw))
    is_group_start = is_run_start(keys[order])
    groups = np.concatenate([indices, -1 - np.arange(depth)], dtype=np.int32)
    prefix_length = 8
    while len(indices) and prefix_length < depth:
        group_ids = np.maximum.accumulate(indices * is_group_start)
        groups[suffixes] = group_ids
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        suffixes, indices = suffixes[tied], indices[tied]
        keys = (group_ids[tied] << 32) + groups[suffixes + prefix_length]
        key_order = np.argsort(keys, kind="stable")
        order[indices] = suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        prefix_length *= 2
    return order


def build_lcp_array(
    raw: bytes, order: np.ndarray, ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor (Kasai et al., 2001).

    In text order, the LCP drops by at most one byte per position, so each comparison resumes from
    there. The text is split into lanes that are processed in lockstep.
    ``ranks`` is the inverse permutation of ``order``.
    """
    chunks = sliding_uint64(raw, depth)
    predecessors = order[ranks - 1]
    # Suffixes tied up to the depth can swap order one byte later; the LCP cannot be reused then.
    can_reuse_lcp = np.append(
        False, np.append(ranks, len(raw))[predecessors[:-1] + 1] < ranks[1:]
    )
    lcp = np.zeros(len(raw), np.int64)
    lane_lcp = np.zeros(len(lcp[::_LANE_BYTES]), np.int64)
    for step in range(min(_LANE_BYTES, len(raw))):
        positions = np.arange(step, len(raw), _LANE_BYTES)
        pred_positions = predecessors[positions]
        lanes = np.arange(len(positions))
        lane_lcp = (lane_lcp[: len(positions)] - 1).clip(min=0) * can_reuse_lcp[
            positions
        ]
        while len(lanes):
            matched = lane_lcp[lanes]
            difference = (
                chunks[positions[lanes] + matched]
                ^ chunks[pred_positions[lanes] + matched]
            )
            equal_bytes = np.bitwise_count(difference - 1 & ~difference) >> 3
            lane_lcp[lanes] = matched = (matched + equal_bytes).clip(max=depth)
            lanes = lanes[(equal_bytes == 8) & (matched < depth)]
        lcp[ranks[positions]] = lane_lcp
    lcp[:1] = 0
    return lcp


def find_duplicates_across_runs(
    raw: bytes,
    suffixes: np.ndarray,
    lengths: np.ndarray,
    group_ids: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the suffixes that duplicate an earlier one in another run of the same group.

    ``suffixes`` holds sorted runs of distinct suffixes with the given ``lengths``; the runs of a
    group must be adjacent. Runs are merged pairwise by binary search, across all groups at once,
    until each group has one run. Among equal suffixes, only the smallest position is retained.
    """
    duplicates = [np.zeros(0, np.int64)]
    while True:
        group_sizes = np.diff(run_offsets(group_ids))
        needs_merge = np.repeat(group_sizes > 1, group_sizes)
        if not needs_merge.any():
            return np.concatenate(duplicates)
        is_source_run = (
            concat_ranges(np.zeros_like(group_sizes), group_sizes) % 2 == 1
        )[needs_merge]
        suffixes = suffixes[np.repeat(needs_merge, lengths)]
        lengths = lengths[needs_merge]
        group_ids = group_ids[needs_merge]

        source_mask, source_lengths = (
            np.repeat(is_source_run, lengths),
            lengths[is_source_run],
        )
        source_suffixes = suffixes[source_mask]
        suffixes = suffixes[~source_mask]
        lengths = lengths[~is_source_run]
        group_ids = group_ids[~is_source_run]
        target_runs, offsets = np.cumsum(~is_source_run)[
            is_source_run
        ] - 1, lengths_to_offsets(lengths)
        low, high = (
            np.repeat(offsets[target_runs + side], source_lengths) for side in (0, 1)
        )
        indices, found = _binary_search(
            raw, suffixes, source_suffixes, low, high, depth
        )

        equal_pairs = suffixes[indices[found]], source_suffixes[found]
        duplicates.append(np.maximum(*equal_pairs))
        suffixes[indices[found]] = np.minimum(*equal_pairs)
        suffixes = np.insert(suffixes, indices[~found], source_suffixes[~found])
        lengths[target_runs] += sums(~found, lengths_to_offsets(source_lengths))


def _binary_search(
    raw: bytes,
    suffixes: np.ndarray,
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search ``suffixes[low:high]`` for each query; return insertion points and a found mask."""
    chunks = sliding_uint64(raw)
    unused_bits = 8 * max(0, 8 - depth)
    prefixes, query_prefixes = (
        chunks[pos].byteswap() >> unused_bits for pos in (suffixes, queries)
    )
    indices = low.copy()
    found = np.zeros(len(queries), bool)
    active = np.arange(len(queries))
    while len(active):
        middle = low + high >> 1
        query = query_prefixes[active]
        pivot = prefixes[middle]
        signs = (query > pivot).view(np.int8) - (query < pivot)
        ties = np.flatnonzero(signs == 0)
        signs[ties] = _compare_substrings(
            raw, queries[active[ties]], suffixes[middle[ties]], depth
        )
        low = np.where(signs < 0, low, middle + signs)
        high = np.where(signs > 0, high, middle)
        indices[active], found[active] = low, signs == 0
        unresolved = np.flatnonzero(low < high)
        active = active[unresolved]
        low = low[unresolved]
        high = high[unresolved]
    return indices, found


def _compare_substrings(
    raw: bytes, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Compare the ``depth``-byte substrings at each pair of positions, returning -1, 0 or 1."""
    strings = sliding_window_view(np.frombuffer(raw, np.uint8), depth)
    signs = np.empty(len(left), np.int8)
    for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
        batch = slice(start, start + _COMPARISON_BATCH_SIZE)
        first_mismatch = (strings[left[batch]] != strings[right[batch]]).argmax(axis=1)
        left_byte, right_byte = (
            strings[side[batch], first_mismatch] for side in (left, right)
        )
        signs[batch] = (left_byte > right_byte).view(np.int8) - (left_byte < right_byte)
    return signs
