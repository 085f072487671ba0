"""Tests for Shapley values and Kendall's tau against brute-force references."""

import math
import random
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from shelfrank import presets
from shelfrank.plans import explanation, scoring_sql
from shelfrank.ranking.agreement import scorer_agreement
from shelfrank.ranking.model import Ranker
from shelfrank.ranking.shapley import TreeExplainer, with_contributions
from shelfrank.ranking.tree import Tree
from shelfrank.session import create_local_dataframe
from tests.made_up_shop import write_synthetic_shop
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql

FEATURES = list("abcdef")


def generate_random_tree(rng, n_leaves):
    tree = Tree(leaf_value=[rng.uniform(-1, 1)])
    for size in range(1, n_leaves):
        split = (
            rng.randrange(size // 2, size),
            rng.choice(FEATURES[:-1]),
            rng.randrange(4),
        )
        tree = tree.with_splits([split], [rng.uniform(-1, 1) for _ in range(size + 1)])
    return tree


def compute_coalition_value(tree, row, coalition, background, node=0):
    if node < 0 or not tree.threshold:
        return tree.leaf_value[~node if tree.threshold else 0]
    feature_idx = FEATURES.index(tree.split_feature[node])
    threshold = tree.threshold[node]
    total = 0
    for child, is_left in (tree.left_child[node], True), (
        tree.right_child[node],
        False,
    ):
        child_rows = [
            sample
            for sample in background
            if (sample[feature_idx] <= threshold) == is_left
        ]
        weight = len(child_rows) / len(background) if background else 0.5
        weight = (
            (row[feature_idx] <= threshold) == is_left
            if feature_idx in coalition
            else weight
        )
        total += weight and weight * compute_coalition_value(
            tree, row, coalition, child_rows, child
        )
    return total


def test_contributions_match_brute_force_shapley_values(spark):
    rng = random.Random(0)
    feature_indices = range(len(FEATURES))
    background, rows = ([rng.choices(range(5), k=6) for _ in range(n)] for n in (25, 8))
    trees = [generate_random_tree(rng, n_leaves) for n_leaves in (1, 2, 9, 40)]
    rankers = [Ranker("click", n, {1: tree}) for n, tree in enumerate(trees)]
    weights = [0.5, 2.0, -1.0, 0.25]
    schema = ", ".join(f"{name} double" for name in FEATURES)
    dfs = (create_local_dataframe(spark, data, schema) for data in (rows, background))
    for row in with_contributions(*dfs, rankers, weights, FEATURES).collect():
        coalition_values = {
            frozenset(coalition): np.dot(
                weights,
                [compute_coalition_value(t, row, coalition, background) for t in trees],
            )
            for size in range(len(feature_indices) + 1)
            for coalition in combinations(feature_indices, size)
        }
        marginal_sums = np.zeros(len(feature_indices))
        for order in permutations(feature_indices):
            marginal_sums[list(order)] += np.diff(
                [coalition_values[frozenset(order[:n])] for n in range(7)]
            )
        expected = [
            coalition_values[frozenset()],
            *marginal_sums / math.factorial(len(feature_indices)),
        ]
        assert list(row[6:]) == pytest.approx(expected, abs=1e-12) and row.shap_f == 0


def test_deduplicates_rows_with_same_split_decisions_in_deep_tree(monkeypatch):
    rng, tree = np.random.default_rng(0), Tree()
    for size in range(1, 25):
        tree = tree.with_splits(
            [(size - 1, FEATURES[size % 3], size / 30)], rng.random(size + 1)
        )
    columns = dict(zip(FEATURES, rng.random((6, 20_000))))
    explainer = TreeExplainer(
        tree, np.bincount(tree.leaves_of(columns, 20_000), minlength=25)
    )
    batch_sizes, original_walk = [], explainer._walk
    monkeypatch.setattr(
        explainer,
        "_walk",
        lambda *args: batch_sizes.append(len(args[0][0])) or original_walk(*args),
    )
    contributions = defaultdict(lambda: np.zeros(20_000))
    explainer.add_contributions(columns, contributions)
    assert len(batch_sizes) > 1 and max(batch_sizes) <= 9**3
    reconstructed = explainer.base + sum(contributions.values())
    np.testing.assert_allclose(
        reconstructed, tree.predict(columns, 20_000), rtol=0, atol=1e-12
    )


def test_saved_contributions_sum_to_blended_score(spark, odd_shop, tmp_path):
    explanation.explain_blended_scores(spark, odd_shop, output_dir=tmp_path)
    table = spark.read.parquet(str(tmp_path / explanation.CONTRIBUTIONS)).toArrow()
    ids = table.column_names[:3]
    assert table.column_names[3:] == [
        "base_score",
        *(f"shap_{name}" for name in presets.FEATURES),
    ]
    assert_tables_equal(
        table.select(ids), run_sql(odd_shop, scoring_sql.BLEND_SCORES).select(ids)
    )
    np.testing.assert_allclose(
        np.sum(table.columns[3:], axis=0), table["final_score"], atol=1e-10
    )


def reference_rank_agreement(rows, scorer_a, scorer_b):
    sessions = defaultdict(list)
    taus = []
    n_top_matches = 0
    for session, item, *scores in rows:
        sessions[session].append((item, scores[scorer_a], scores[scorer_b]))
    for session_rows in sessions.values():
        _, *scores = map(np.array, zip(*session_rows))
        a, b = (np.sign(values[:, None] - values) for values in scores)
        if a.any() and b.any():
            taus.append((a * b).sum() / math.sqrt((a * a).sum() * (b * b).sum()))
            top_items = {
                min((-row[score_idx], row[0]) for row in session_rows)[1]
                for score_idx in (1, 2)
            }
            n_top_matches += len(top_items) == 1
    return (
        [(scorer_a, scorer_b, len(taus), pytest.approx(np.mean(taus)), n_top_matches)]
        if taus
        else []
    )


def test_scorer_agreement_matches_brute_force(spark, either_way):
    rng, rows = random.Random(0), []
    for session, size in enumerate([1, 2, 2, 3, 4, 5, 8, 9, 15, 16, 17, 40, 150]):
        for _ in range(size):
            base = rng.gauss(0, 1)
            scores = (
                base,
                round(base + rng.gauss(0, 1)),
                rng.choice([0.0, -0.0, 1]),
                7,
                -base,
            )
            rows += [(str(session), f"item{rng.randrange(6)}", *scores)] * rng.choice(
                [1, 1, 2]
            )
    scorers = FEATURES[:5]
    schema = (
        "session_id string, content_id_hashed string, "
        + " double, ".join([*scorers, ""])[:-2]
    )
    expected = [
        row
        for pair in combinations(range(5), 2)
        for row in reference_rank_agreement(rows, *pair)
    ]
    assert (
        collect_sorted_rows(
            scorer_agreement(create_local_dataframe(spark, rows, schema), scorers)
        )
        == expected
    )


def test_reports_all_ranker_pairs_when_test_sessions_are_empty(spark, tmp_path):
    shop = write_synthetic_shop(tmp_path, empty=["test_sessions"])
    ranker_keys = run_sql(
        shop, "SELECT DISTINCT objective, member_no FROM ranker_trees ORDER BY ALL"
    )
    pairs = combinations(zip(*ranker_keys.to_pydict().values()), 2)
    report = explanation.ranker_agreement_report(spark, shop)
    assert collect_sorted_rows(report) == [
        (*left, *right, 0, 0.0, 0) for left, right in pairs
    ]
