"""Exact Shapley values for tree ensembles (Lundberg et al., 2020), vectorized over row batches.

When a feature is unknown, a tree averages both children weighted by their *covers*: the number of
training rows that reach them. If each feature is known with probability ``t``, a leaf's weight is a
product with one linear factor per feature on its path. A feature's Shapley value is the integral
over ``t`` of that product's derivative (Owen, 1972), a polynomial that Gauss-Legendre quadrature
integrates exactly with a few points. One traversal thus explains many rows and all features.

The contribution of a few adjacent leaves depends only on the dozen splits above them. Each tree is
therefore partitioned into subtrees, and each subtree evaluates one row per decision pattern.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from shelfrank.functions.numeric import to_double_array, from_double_arrays
from shelfrank.ranking.blocks import Batches
from shelfrank.ranking.forest import Columns, Forest
from shelfrank.ranking.kinds import Kinds
from shelfrank.ranking.model import Ranker, check_model_size
from shelfrank.ranking.scoring import required_features
from shelfrank.ranking.tree import Tree
from shelfrank.shipping import ship_package

BASE_SCORE = "base_score"

# Batches should be large relative to the number of decision patterns in a subtree.
_BATCH_ROWS = 60_000
_SPLITS_PER_SUBTREE = 12
# A subtree may always contain this many more splits than its longest path.
_EXTRA_SPLITS = 3

# Row states at a branch: left the path at an earlier split on the feature, leaves it here, stays.
_WAS_ON_PATH = np.array([[0], [1], [1]])
_IS_ON_PATH = np.array([[0], [0], [1]])


def contribution_column(feature: str) -> str:
    """Return the name of the column that holds a feature's Shapley value."""
    return f"shap_{feature}"


def with_contributions(
    df: DataFrame,
    background_df: DataFrame,
    rankers: Sequence[Ranker],
    weights: Sequence[float],
    features: Sequence[str],
) -> DataFrame:
    """Decompose the weighted sum of ranker scores into ``base_score`` and feature contributions.

    Covers are computed from ``background_df`` in one pass that shuffles only per-leaf counts;
    sibling branches that no background row reaches are weighted equally. ``df`` is explained
    without a shuffle. A feature that no tree splits on contributes 0.
    """
    spark = df.sparkSession
    used_features = required_features(df, rankers)
    check_model_size(sum(ranker.leaves for ranker in rankers))
    ship_package(spark)
    trees = [
        tree._replace(leaf_value=weight * np.array(tree.leaf_value))
        for ranker, weight in zip(rankers, weights, strict=True)
        for tree in ranker.trees.values()
    ]
    explainers = list(
        map(
            TreeExplainer,
            trees,
            compute_leaf_covers(background_df, trees, used_features),
        )
    )
    broadcast = spark.sparkContext.broadcast(explainers)
    names = list(map(contribution_column, features))

    @arrow_udf(", ".join(f"`{name}` double" for name in names))
    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _coalesce_batches(batches):
            columns = from_double_arrays(batch, used_features)
            totals = defaultdict(partial(np.zeros, len(batch)))
            for explainer in broadcast.value:
                explainer.add_contributions(columns, totals)
            yield pa.StructArray.from_arrays([totals[name] for name in features], names)

    base_score = lit(float(sum(explainer.base for explainer in explainers))).alias(
        BASE_SCORE
    )
    explained_df = df.withColumn("_parts", explain(to_double_array(used_features)))
    return explained_df.select(*df.columns, base_score, "_parts.*")


def compute_leaf_covers(
    df: DataFrame, trees: Sequence[Tree], features: Sequence[str]
) -> list[np.ndarray]:
    """Count the rows that reach each leaf, returning one array per tree."""
    sizes = [len(tree.leaf_value) for tree in trees]
    indexed = [
        tree._replace(leaf_value=range(size)) for tree, size in zip(trees, sizes)
    ]
    forest = df.sparkSession.sparkContext.broadcast(Forest(indexed))
    offsets = np.cumsum(sizes)

    def count_rows(batches: Batches) -> Batches:
        totals = np.zeros(sum(sizes), np.int64)
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in features
            }
            leaf_ids_by_tree = forest.value.leaf_values(columns, len(batch))
            for tree_counts, leaf_ids in zip(
                np.split(totals, offsets), leaf_ids_by_tree
            ):
                tree_counts += np.bincount(leaf_ids, minlength=len(tree_counts))
        yield pa.record_batch(
            {"leaf": np.flatnonzero(totals), "rows": totals[totals > 0]}
        )

    partial_df = df.select(*features or [lit(0)]).mapInArrow(
        count_rows, "leaf long, rows long"
    )
    leaf_ids, counts = partial_df.groupBy("leaf").sum("rows").toArrow().columns
    covers = np.zeros(sum(sizes), np.int64)
    covers[leaf_ids.to_numpy()] = counts.to_numpy()
    return np.split(covers, offsets)[:-1]


class TreeExplainer:
    """Shapley explainer for one tree. Arrays index internal nodes first and leaves from the end."""

    def __init__(self, tree: Tree, leaf_covers: Sequence[int]):
        self._tree = tree
        nodes = [node for node, _ in tree.top_down()]
        covers = [0] * len(tree.threshold) + [
            int(cover) for cover in reversed(leaf_covers)
        ]
        for node in reversed(nodes):
            covers[node] = sum(covers[child] for child in self._children(node))

        # Fraction of rows passing all splits on a branch's feature, before and after the branch.
        self._shares = np.ones((2, len(covers), 1, 1))
        paths: list[dict[str, float]] = [{}] * len(covers)
        for node in nodes:
            feature = tree.split_feature[node]
            parent_fraction = paths[node].get(feature, 1.0)
            for child in self._children(node):
                fraction = parent_fraction * (
                    covers[child] / covers[node] if covers[node] else 0.5
                )
                self._shares[:, child, 0, 0] = parent_fraction, fraction
                paths[child] = paths[node] | {feature: fraction}
        leaves = zip(tree.leaf_value, reversed(paths))
        self.base = sum(value * np.prod(list(path.values())) for value, path in leaves)
        self._n_points = (max(map(len, paths)) + 1) // 2
        self._parts = self._cut_into_parts() if nodes else []

    def add_contributions(
        self, columns: Columns, totals: Mapping[str, np.ndarray]
    ) -> None:
        """Add each row's Shapley values for this tree to the per-feature ``totals``."""
        tree = self._tree
        if not tree.threshold:
            return
        tables = self._branch_tables()
        goes_left = [
            columns[name] <= thr
            for name, thr in zip(tree.split_feature, tree.threshold)
        ]
        for nodes, leaves in self._parts:
            groups = _group_by_decision_pattern([goes_left[node] for node in nodes])
            decisions = {node: goes_left[node][groups.examples] for node in nodes}
            for feature, values in self._walk(decisions, leaves, *tables).items():
                totals[feature] += values.take(groups.of_row, mode="wrap")

    def _walk(
        self,
        goes_left: Mapping[int, np.ndarray],
        leaves: Sequence[int],
        factors: np.ndarray,
        coeffs: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Compute per-feature Shapley values for ``leaves`` from their ancestors' decisions."""
        tree, totals = self._tree, defaultdict(float)

        def visit(
            node: int, weight: np.ndarray, on_path: Mapping[str, np.ndarray]
        ) -> np.ndarray:
            """Return the weighted sum of leaf values under ``node`` by row and quadrature point."""
            if node < 0:
                return weight * tree.leaf_value[~node]
            feature, sums = tree.split_feature[node], []
            was_on_path = on_path.get(feature, np.uint8(1))
            for child, mask in zip(
                self._children(node), (goes_left[node], ~goes_left[node])
            ):
                if child not in goes_left and child not in leaves:
                    continue
                is_on_path = was_on_path & mask.view(np.uint8)
                state = (was_on_path + is_on_path).astype(np.intp)
                child_weight = weight * factors[child].take(state, axis=0)
                sums.append(
                    visit(child, child_weight, {**on_path, feature: is_on_path})
                )
                totals[feature] += np.einsum(
                    "ij,ij->i", sums[-1], coeffs[child].take(state, 0)
                )
            return sum(sums[1:], sums[0])

        visit(0, np.ones(1), {})
        return totals

    def _cut_into_parts(self) -> list[tuple[list[int], list[int]]]:
        """Group adjacent leaves into subtrees, each as (ancestor nodes, leaf child indices)."""
        subtrees, stack = [], [(0, [])]
        while stack:
            node, path = stack.pop()
            if node >= 0:
                stack += [(child, [*path, node]) for child in self._children(node)]
                continue
            nodes = sorted({*subtrees[-1][0], *path}) if subtrees else None
            if nodes and len(nodes) <= max(
                _SPLITS_PER_SUBTREE, len(path) + _EXTRA_SPLITS
            ):
                subtrees[-1] = nodes, [*subtrees[-1][1], node]
            else:
                subtrees.append((path, [node]))
        return subtrees

    def _children(self, node: int) -> tuple[int, int]:
        return self._tree.left_child[node], self._tree.right_child[node]

    def _branch_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return weight factors and Shapley coefficients by branch, state and quadrature point."""
        points, weights = _gauss_legendre(self._n_points)
        terms = []
        for fraction, on_path in zip(self._shares, (_WAS_ON_PATH, _IS_ON_PATH)):
            factor = fraction * (1 - points) + on_path * points
            terms.append((factor, _safe_divide(on_path - fraction, factor)))
        (parent_factor, parent_slope), (factor, slope) = terms
        return _safe_divide(factor, parent_factor), weights * (slope - parent_slope)


def _coalesce_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BATCH_ROWS:
            yield pa.concat_arrays(buffer)
            buffer = []
    if buffer:
        yield pa.concat_arrays(buffer)


def _group_by_decision_pattern(decisions: Sequence[np.ndarray]) -> Kinds:
    def pack_bits(masks: Sequence[np.ndarray]) -> tuple[np.ndarray, int]:
        codes = np.zeros(len(masks[0]), np.uint16)
        for mask in masks:
            codes += codes
            codes += mask.view(np.uint8)
        return codes, 2 ** len(masks)

    groups = Kinds.by(*pack_bits(decisions[:_SPLITS_PER_SUBTREE]))
    for start in range(_SPLITS_PER_SUBTREE, len(decisions), _EXTRA_SPLITS):
        groups = groups.split_by(*pack_bits(decisions[start:][:_EXTRA_SPLITS]))
    return groups


@cache
def _gauss_legendre(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points + 1) / 2, weights / 2


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide, returning 0 for a zero factor: all downstream weight is 0, so any quotient works."""
    return numerator / np.where(denominator > 0, denominator, np.inf)
