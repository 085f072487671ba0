"""Tests comparing executor-side NumPy routines with brute force. No Spark session is required."""

import random
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.ranking import blocks, ndcg, partials
from shelfrank.ranking.forest import Forest
from shelfrank.ranking.ndcg import Quality
from tests import brute_force
from tests.made_up_shop import generate_random_tree

SCORES = st.sampled_from([-3.0, -0.5, 0.0, 0.25, 2.0]) | st.integers(-40, 40).map(
    lambda n: n / 8
)
SESSION = st.lists(st.tuples(st.booleans(), SCORES), min_size=1, max_size=70)
SESSION_WITH_POSITIVE = SESSION.map(lambda rows: [*rows, (True, 0.25)])
CUTOFFS = st.sampled_from([1, 3, 10, 30, 99])

deterministic_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


def sessions_to_arrays(sessions, dtype=np.float64):
    labels, scores = zip(*(row for rows in sessions for row in rows))
    return (
        np.array([len(rows) for rows in sessions]),
        np.array(labels),
        np.array(scores, dtype),
    )


@deterministic_settings
@given(st.lists(SESSION_WITH_POSITIVE, min_size=1, max_size=5), CUTOFFS)
def test_partial_aggregate_gives_mean_session_ndcg(sessions, k):
    sizes, labels, scores = sessions_to_arrays(sessions)
    _, totals = ndcg.NdcgEvaluator(sizes, labels, None, k).partial(0, scores)
    expected = np.mean([brute_force.ndcg(*zip(*rows), k) for rows in sessions])
    assert Quality.of(totals) == (pytest.approx(expected, abs=1e-12), len(sessions))


@deterministic_settings
@given(st.lists(SESSION, min_size=1, max_size=5), CUTOFFS)
def test_merged_top_k_partials_give_large_session_ndcg(chunks, k):
    top_k_partials = []
    for chunk in chunks:
        sizes, labels, scores = sessions_to_arrays([chunk])
        key, top_k = ndcg.NdcgEvaluator(sizes, labels, "long", k).partial(0, scores)
        top_k_partials.append(top_k)
    totals = ndcg.compute_ndcg_totals(
        [(key, reduce(partial(ndcg.merge, key), top_k_partials))]
    )[0]
    expected = brute_force.ndcg(*zip(*(row for chunk in chunks for row in chunk)), k)
    assert Quality.of(totals) == (
        pytest.approx(expected or 0, abs=1e-12),
        expected is not None,
    )


@deterministic_settings
@given(st.lists(st.just(0) | st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_array_encoding_round_trips(numbers):
    assert (
        partials.decode_array(
            partials.encode_array(np.array(numbers)), len(numbers)
        ).tolist()
        == numbers
    )


@pytest.mark.parametrize("rows", [0, 1, 63, 64, 65, 300])
def test_tree_and_forest_predictions_match_brute_force(rows):
    rng = random.Random(rows)
    trees = [
        generate_random_tree(rng, size, "abc")
        for size in [1, 2, 3, 17, 64, 65, 300, *[5] * 20]
    ]
    values = [-1.0, 0.013, 0.5, 0.5000001, 2.0, 50.0, 1e9, np.nan]
    records = [{name: rng.choice(values) for name in "abc"} for _ in range(rows)]
    columns = {name: np.array([row[name] for row in records]) for name in "abc"}
    expected = [
        [brute_force.predict_score([tree], row) for row in records] for tree in trees
    ]
    assert [
        list(tree_scores) for tree_scores in Forest(trees).leaf_values(columns, rows)
    ] == expected
    assert [list(tree.predict(columns, rows)) for tree in trees] == expected


def test_forest_handles_no_trees_and_single_leaf_trees():
    assert list(Forest([]).leaf_values({}, 3)) == []
    single_leaf_tree = generate_random_tree(random.Random(0), 1)
    assert (
        list(next(Forest([single_leaf_tree]).leaf_values({}, 2)))
        == list(single_leaf_tree.leaf_value) * 2
    )


def test_blocks_split_only_large_sessions(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 5)
    sessions = list("XXXXXXXYY" + "aabbbcddddde")
    table = pa.table(
        {"_session": sessions, "_is_long": [name.isupper() for name in sessions]}
    )
    actual = [
        (
            "".join(block.rows["_session"].to_pylist()),
            list(block.sizes),
            block.long_session,
        )
        for block in blocks.iter_blocks(table.to_batches(max_chunksize=4))
    ]
    assert actual == [
        ("XXXXX", [5], "X"),
        ("XX", [2], "X"),
        ("YY", [2], "Y"),
        ("aabbb", [2, 3], None),
        ("c", [1], None),
        ("ddddd", [5], None),
        ("e", [1], None),
    ]
