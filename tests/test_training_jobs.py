"""Tests for the training jobs. Models are limited to a few small trees to keep the tests fast."""

import os
from collections import Counter
from dataclasses import astuple, replace

import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfrank import presets
from shelfrank.columns import LABELS
from shelfrank.plans import features_sql
from shelfrank.ranking.model import load_rankers
from shelfrank.ranking.scoring import with_objective_scores, with_scores
from tests.support import run_sql

SMALL_MODEL_PARAMS = {"max_rounds": 4, "leaves": 4, "learning_rate": 0.3}
CLICK_RANKER_SPEC = replace(presets.RANKERS["click"], **SMALL_MODEL_PARAMS)
ENSEMBLE_SPECS = [
    replace(spec, **SMALL_MODEL_PARAMS)
    for spec in presets.ENSEMBLE
    if spec.member_no <= 2
]
PARAM_GRID = {
    "leaves": (2, 4),
    "learning_rate": (0.1, 0.3),
    "max_rounds": (2, 3),
    "l2": (1.0,),
}


def load_saved_rankers(spark, model_dir):
    return load_rankers(spark.read.parquet(f"{model_dir}/ranker_trees.parquet"))


def assert_rankings_cover_all_test_rows(rankings, data_dir):
    pair_counts = Counter(
        (session, item) for session, items in rankings for item in items.split(" ")
    )
    test_rows = run_sql(data_dir, features_sql.TEST_ROWS).to_pydict()
    assert pair_counts == Counter(
        zip(test_rows["session_id"], test_rows["content_id_hashed"])
    )
    assert len(rankings) == len(set(test_rows["session_id"]))


def test_presets_have_expected_defaults():
    assert Counter(spec.label for spec in presets.ENSEMBLE) == dict.fromkeys(LABELS, 5)
    assert {spec.seed for spec in presets.ENSEMBLE} == {42, 43, 44, 45, 46}
    assert [len(features) for features in presets.FEATURES_BY_LOG_USE.values()] == [
        26,
        31,
        38,
    ]
    assert {
        astuple(replace(spec, member_no=0, seed=0)) for spec in presets.ENSEMBLE
    } == {
        (
            "click",
            "clicked",
            0,
            None,
            100,
            31,
            0.05,
            0.8,
            0.8,
            5,
            20,
            1e-3,
            0.0,
            0,
            30,
            True,
        ),
        (
            "order",
            "ordered",
            0,
            None,
            150,
            63,
            0.03,
            0.7,
            0.7,
            5,
            20,
            1e-3,
            0.0,
            0,
            30,
            True,
        ),
        (
            "cart",
            "added_to_cart",
            0,
            None,
            125,
            47,
            0.04,
            0.75,
            0.75,
            5,
            20,
            1e-3,
            0,
            0,
            30,
            True,
        ),
        (
            "fav",
            "added_to_fav",
            0,
            None,
            125,
            47,
            0.04,
            0.75,
            0.75,
            5,
            20,
            1e-3,
            0,
            0,
            30,
            True,
        ),
    }
    assert presets.TUNING_GRID == {
        "leaves": (31, 63),
        "learning_rate": (0.01, 0.03),
        "max_rounds": (200, 300),
        "feature_fraction": (0.8, 0.9),
        "row_fraction": (0.7, 0.8),
        "min_leaf_rows": (20, 40),
        "l2": (1.0,),
    }
