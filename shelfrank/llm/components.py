"""Task-local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shelfrank.sources.scratch import materialize


class UnionFind:
    """Task-local disjoint-set structure over the nodes ``0`` to ``size - 1``."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's root, the smallest node in its component."""
        while not np.array_equal(parents := self._parents[nodes], nodes):
            self._parents[nodes] = self._parents[parents]
            nodes = parents
        return nodes

    def unite(self, nodes: np.ndarray) -> None:
        """Merge the components of the given nodes."""
        roots = self.roots(nodes)
        self._parents[roots] = self._parents[nodes] = roots.min()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Each edge must point from ``node`` to a smaller ``neighbour``. In each iteration, a node's parent
    is its smallest neighbour. The edge to the parent is redirected to the grandparent, and every
    other edge to the parents of its endpoints, until all components are stars. Path lengths halve
    per iteration. Each uses one aggregation and two joins, so no component is ever collected into
    a single task.
    """
    edges_df = edges_df.select("node", "neighbour")
    parent = col("root")
    neighbour_parent = coalesce("onward", "neighbour")
    larger_endpoint = when(col("neighbour") == parent, col("node")).otherwise(
        greatest(parent, neighbour_parent)
    )
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("neighbour").alias("root"))
        parents_df = materialize(parents_df, "parents")
        next_edges_df = materialize(
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("neighbour", "onward"), "neighbour", "left")
            .select(
                larger_endpoint.alias("node"),
                least(parent, neighbour_parent).alias("neighbour"),
                (parent != neighbour_parent).alias("unsettled"),
            )
            .filter("node != neighbour"),
            "edges",
        )
        if next_edges_df.filter("unsettled").isEmpty():
            return parents_df
        edges_df = next_edges_df.drop("unsettled")
