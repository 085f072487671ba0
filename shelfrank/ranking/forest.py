"""Vectorized inference for hundreds of trees over a batch of rows, 64 rows at a time.

Row sets are represented as bitmasks. One pass over each feature builds the masks for all of its
thresholds. Routing rows through one level of many trees then takes a few bitwise operations, which
is about three times faster than comparing the rows at every node.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from shelfrank.ranking.tree import Tree

# Sized so that the masks for one batch of trees fit in the CPU cache.
_TREES_PER_BATCH = 16

Columns = Mapping[str, np.ndarray]


class Forest:
    """Trees stored as flat arrays for broadcasting to the executors."""

    def __init__(self, trees: Sequence[Tree]):
        splits = sorted(
            {
                split
                for tree in trees
                for split in zip(tree.split_feature, tree.threshold)
            }
        )
        self._features = np.array([feature for feature, _ in splits])
        self._thresholds = np.array([threshold for _, threshold in splits])
        split_ids = {split: split_id for split_id, split in enumerate(splits)}
        self._groves = [
            _TreeBatch(trees[start : start + _TREES_PER_BATCH], split_ids)
            for start in range(0, len(trees), _TREES_PER_BATCH)
        ]

    def leaf_values(self, columns: Columns, num_rows: int) -> Iterator[np.ndarray]:
        """Yield one array per tree, holding the predicted leaf value for each row."""
        split_masks = self._passing(columns, num_rows)
        for tree_batch in self._groves:
            yield from tree_batch.leaf_values(split_masks, num_rows)

    def _passing(self, columns: Columns, num_rows: int) -> np.ndarray:
        """Return a bitmask per split, marking rows whose feature value is at most the threshold."""
        word, bit = np.divmod(np.arange(num_rows, dtype=np.uint64), 64)
        split_masks = np.zeros(
            (len(self._thresholds), math.ceil(num_rows / 64)), np.uint64
        )
        feature_runs = np.unique(self._features, return_index=True, return_counts=True)
        for feature, start, count in zip(*feature_runs):
            # Set each row's bit at the lowest threshold it passes, then propagate to higher ones.
            masks = split_masks[start:][:count]
            thresholds = self._thresholds[start:][:count]
            first_passed = np.searchsorted(thresholds, columns[feature])
            flat_index = np.minimum(first_passed, count - 1) * masks.shape[
                1
            ] + word.view(np.int64)
            np.add.at(masks.ravel(), flat_index, (first_passed < count) << bit)
            np.bitwise_or.accumulate(masks, out=masks)
        return split_masks


class _TreeBatch:
    """A batch of trees sharing one index space: all leaves first, then all internal nodes."""

    def __init__(
        self, trees: Sequence[Tree], split_ids: Mapping[tuple[str, float], int]
    ):
        self._values = [np.array(tree.leaf_value) for tree in trees]
        self._leaf_bits = (max(map(len, self._values)) - 1).bit_length()
        self._leaves = self._places = len(trees) << self._leaf_bits
        self._roots, levels = [], {}
        for tree_index, tree in enumerate(trees):
            nodes = range(self._places, self._places + len(tree.threshold))
            leaves = range(tree_index << self._leaf_bits, self._leaves)[
                : len(tree.leaf_value)
            ]
            # Leaves are reversed so that a negative child index resolves to its leaf.
            slots = [*nodes, *reversed(leaves)]
            for node, depth in tree.top_down():
                split_id = split_ids[tree.split_feature[node], tree.threshold[node]]
                children = slots[tree.left_child[node]], slots[tree.right_child[node]]
                levels.setdefault(depth, []).append((slots[node], split_id, *children))
            self._roots.append(slots[0])
            self._places = nodes.stop
        self._levels = [np.array(level_nodes).T for level_nodes in levels.values()]

    def leaf_values(
        self, split_masks: np.ndarray, num_rows: int
    ) -> Iterator[np.ndarray]:
        node_masks = np.zeros((self._places, split_masks.shape[1]), np.uint64)
        node_masks[self._roots] = ~np.uint64(0)
        for nodes, split_ids, left, right in self._levels:
            parent_masks = node_masks[nodes]
            node_masks[left] = left_masks = parent_masks & split_masks[split_ids]
            node_masks[right] = parent_masks ^ left_masks

        # Decode leaf indices bit by bit: rows in the upper half of the leaves have a leading 1.
        num_trees = len(self._values)
        num_leaves = 1 << self._leaf_bits
        masks = node_masks[: self._leaves].reshape(
            num_trees, num_leaves, split_masks.shape[1]
        )
        leaf_index = np.zeros((num_trees, num_rows), np.min_scalar_type(num_leaves - 1))
        for _ in range(self._leaf_bits):
            lower, upper = np.split(masks, 2, axis=1)
            in_upper = (
                np.bitwise_or.reduce(upper, axis=1)
                .astype("<u8", copy=False)
                .view(np.uint8)
            )
            leaf_index += leaf_index + np.unpackbits(
                in_upper, axis=1, count=num_rows, bitorder="little"
            )
            masks = lower | upper
        return map(np.take, self._values, leaf_index)
