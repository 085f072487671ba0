"""A regression tree in its storage format."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np


def tree_columns_ddl(threshold_type: str = "double") -> str:
    """Return the Spark DDL for the columns that store a tree."""
    return (
        f"split_feature array<string>, threshold array<{threshold_type}>, "
        "left_child array<int>, right_child array<int>, leaf_value array<double>"
    )


class Tree(NamedTuple):
    """An array-encoded tree. The first four fields are indexed by internal node, the last by leaf.

    A row starts at node 0 and goes left if its feature is at most the threshold. A child ``c`` is
    node ``c`` if non-negative, else leaf ``~c``. A tree without internal nodes has a single leaf.
    """

    split_feature: Sequence[str] = ()
    threshold: Sequence[float] = ()
    left_child: Sequence[int] = ()
    right_child: Sequence[int] = ()
    leaf_value: Sequence[float] = (0.0,)

    def top_down(self) -> list[tuple[int, int]]:
        """Return (node, depth) for each internal node in breadth-first order."""
        nodes = [(0, 0)] if self.threshold else []
        for node, depth in nodes:
            children = self.left_child[node], self.right_child[node]
            nodes += [(child, depth + 1) for child in children if child >= 0]
        return nodes

    def leaves_of(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        """Return the leaf index for each row. ``Forest`` is faster for many trees at once.

        Evaluates whole columns bottom-up, selecting between each node's children with bitwise
        operations. In NumPy this is several times faster than traversing top-down for each row.
        """
        index_type = np.min_scalar_type(len(self.leaf_value)).type
        if not self.threshold:
            return np.zeros(n_rows, index_type)
        leaf_ids = {~leaf: index_type(leaf) for leaf in range(len(self.leaf_value))}
        for node, _ in reversed(self.top_down()):
            left = leaf_ids.pop(self.left_child[node])
            right = leaf_ids.pop(self.right_child[node])
            goes_left = columns[self.split_feature[node]] <= self.threshold[node]
            leaf_ids[node] = selected = goes_left.view(np.uint8).astype(
                index_type, copy=False
            )
            left ^= right
            selected *= left
            selected ^= right
        return leaf_ids[0]

    def predict(
        self, columns: Mapping[str, np.ndarray], n_rows: int, dtype: type = np.float64
    ) -> np.ndarray:
        """Return the leaf value for each row."""
        return np.array(self.leaf_value, dtype).take(
            self.leaves_of(columns, n_rows), mode="wrap"
        )

    def with_splits(
        self, splits: Iterable[tuple[int, str, float]], leaf_value: Sequence[float]
    ) -> "Tree":
        """Return a copy with each (leaf, feature, threshold) split applied and new leaf values.

        The left child keeps the original leaf index; the right child takes the next unused one.
        """
        features = list(self.split_feature)
        thresholds = list(self.threshold)
        leaf_to_node, new_left, new_right = {}, [], []
        for leaf, feature, threshold in splits:
            leaf_to_node[~leaf] = len(features)
            features.append(feature)
            thresholds.append(threshold)
            new_left.append(~leaf)
            new_right.append(~len(features))
        left = [leaf_to_node.get(child, child) for child in self.left_child] + new_left
        right = [
            leaf_to_node.get(child, child) for child in self.right_child
        ] + new_right
        return Tree(features, thresholds, left, right, leaf_value)
