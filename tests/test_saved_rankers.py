"""Tests for saved-ranker job outputs and for feature ablation, which has no SQL reference."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfrank.columns import OBJECTIVE_LABELS
from shelfrank.plans import evaluation
from shelfrank.plans.scoring import load_saved_rankers, score_saved_ranker
from shelfrank.presets import FEATURES
from shelfrank.sources.shop import Shop
from tests import brute_force


def test_ablation_matches_row_by_row_scoring(spark, odd_shop, odd_splits):
    path = f"{odd_shop}/ranker_trees.parquet"
    rankers = load_saved_rankers(Shop(spark, odd_shop), None)
    fit_pdf, validation_pdf = (
        pd.read_parquet(f"{odd_splits}/{split}") for split in ("fit", "validation")
    )

    def compute_mean_ndcg(objective, pdf):
        trees = [
            tree
            for r in rankers
            if r.objective == objective
            for tree in r.trees.values()
        ]
        scores = [
            brute_force.predict_score(trees, row) for row in pdf.to_dict("records")
        ]
        label = OBJECTIVE_LABELS[objective]
        return brute_force.mean_metric(
            brute_force.ndcg, pdf.assign(score=scores), label, "score"
        )

    report = evaluation.feature_ablation_report(spark, odd_splits, path).collect()
    assert len(report) == 2 * len(FEATURES) and any(row.ndcg_loss for row in report)
    for objective, feature, *metrics in report:
        baseline_ndcg, num_sessions = compute_mean_ndcg(objective, validation_pdf)
        ablated_ndcg, _ = compute_mean_ndcg(
            objective, validation_pdf.assign(**{feature: fit_pdf[feature].median()})
        )
        assert metrics == pytest.approx(
            [ablated_ndcg, baseline_ndcg - ablated_ndcg, num_sessions], abs=1e-12
        )


def test_trimming_preserves_trees_up_to_best_round(
    spark, odd_shop, odd_splits, tmp_path
):
    source_path = f"{odd_shop}/ranker_trees.parquet"
    in_place_path = f"{tmp_path}/ranker_trees.parquet"
    spark.read.parquet(source_path).write.parquet(in_place_path)
    report = evaluation.trim_saved_rankers(
        spark, odd_splits, in_place_path, tmp_path, 2
    ).collect()
    assert any(row.stopped_early for row in report)
    best_rounds = {(row.objective, row.member_no): row.best_round for row in report}
    trimmed_trees = pq.read_table(tmp_path / "ranker_trees.parquet").sort_by("tree_id")
    assert trimmed_trees.to_pylist() == [
        tree
        for tree in pq.read_table(source_path).to_pylist()
        if tree["round_no"] <= best_rounds[tree["objective"], tree["member_no"]]
    ]
