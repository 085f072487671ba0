"""Tests for metrics, ranks, ranked lists and holdouts, including sessions split across partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, lit

from shelfrank.operators import holdout, metrics, ordering
from shelfrank.plans import sessions
from shelfrank.session import create_local_dataframe
from tests import brute_force
from tests.made_up_shop import write_synthetic_shop
from tests.support import collect_sorted_rows

SCORED_SCHEMA = "session_id string, content_id_hashed string, score double, hit int"
NOON = datetime(2025, 6, 2, 12)


@pytest.fixture(scope="module")
def scored_rows():
    """Generate sessions with many tied scores, including a large one and one dominated by duplicates."""
    rng = random.Random(3)
    rows = [
        (
            f"s{i}",
            f"p{rng.randrange(9)}",
            rng.randrange(-size, size) / 4,
            rng.choice(labels),
        )
        for i, size in enumerate([300, 40, 16, 15, *[1, 2, 5, 12] * 6])
        for labels in [rng.choice([[0, 0, 1, None]] * 4 + [[0], [1]]) if i else [0, 1]]
        for _ in range(size)
    ]
    return [*rows, *[("copies", "p1", 0.5, 0)] * 60, ("copies", "p0", 0.5, 1)]


def test_metrics_match_known_values(spark):
    cases = {
        "ordered": ([1, 0, 1], [0.9, 0.8, 0.7], 0.919721, 0.5),
        "perfect": ([1, 0], [0.9, 0.1], 1.0, 1.0),
        "reversed": ([1, 0], [0.1, 0.9], 0.630930, 0.0),
        "tied": ([1, 0], [0.5, 0.5], 0.815465, 0.5),
        "tied across ten": ([1] + [0] * 11, [0.0] * 12, 0.378630, 0.5),
        "no positive": ([0, 0], [0.2, 0.1], None, None),
        "one row": ([1], [0.3], None, None),
        "all positive": ([1, 1], [0.2, 0.1], 1.0, None),
    }
    rows = [
        (name, "p", score, label)
        for name, case in cases.items()
        for label, score in zip(*case[:2])
    ]
    metrics_df = metrics.compute_session_metrics(
        create_local_dataframe(spark, rows, SCORED_SCHEMA), ["score"], ["hit"]
    )
    actual = {row.session_id: (row.ndcg, row.auc) for row in metrics_df.collect()}
    assert actual == {
        name: pytest.approx(case[2:], abs=1e-6) for name, case in cases.items()
    }


def test_metrics_match_brute_force(spark, scored_rows, either_way):
    metrics_df = metrics.compute_session_metrics(
        create_local_dataframe(spark, scored_rows, SCORED_SCHEMA), ["score"], ["hit"]
    )
    actual = {row.session_id: row[-4:] for row in metrics_df.collect()}
    for session_id in {row[0] for row in scored_rows}:
        labels, scores = zip(
            *[(row[3] or 0, row[2]) for row in scored_rows if row[0] == session_id]
        )
        expected = brute_force.ndcg(labels, scores), brute_force.auc(labels, scores)
        assert actual.pop(session_id) == pytest.approx(
            (len(labels), sum(labels), *expected), abs=1e-12
        )
    assert not actual


def test_mean_metrics_are_zero_for_empty_input(spark):
    means = metrics.compute_mean_metrics(
        create_local_dataframe(spark, [], SCORED_SCHEMA), ["score"], ["hit"]
    )
    assert collect_sorted_rows(means) == [("hit", "score", 0.0, 0, 0.0, 0)]


def test_range_slices_split_large_group_of_duplicates(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates = spark.range(4_000).select(
        lit("hot").alias("key"), lit(1).alias("value")
    )
    with_tiebreaker, sort_keys = ordering.add_tiebreaker(duplicates, [col("value")])
    slice_sizes = (
        ordering.assign_range_slices(with_tiebreaker, ["key"], sort_keys)
        .groupBy(ordering.SLICE)
        .count()
    )
    assert max(size for _, size in slice_sizes.collect()) < 1_000


def test_large_group_detection_falls_back_to_join_above_list_limit(
    spark, configure, monkeypatch
):
    configure(ordering.LARGE_GROUP_CONFIG_KEY, 2)
    monkeypatch.setattr(ordering, "MAX_LISTED_GROUPS", 1)
    df = create_local_dataframe(
        spark, zip([None] * 3 + [*"aaab"], range(7)), "key string, value int"
    )
    numbered = ordering.add_row_numbers(df, ["key"], [desc("value")], "number")
    assert [row_number for _, _, row_number in collect_sorted_rows(numbered)] == [
        3,
        2,
        1,
        3,
        2,
        1,
        1,
    ]


def get_holdout_session_ids(spark, timestamps, holdout_filter=holdout.latest_sessions):
    rows = [(f"s{i:03d}", timestamp) for i, timestamp in enumerate(timestamps)]
    summary = create_local_dataframe(
        spark, rows, "session_id string, last_seen timestamp_ntz"
    )
    return [
        session_id
        for session_id, _ in collect_sorted_rows(summary.where(holdout_filter(summary)))
    ]


def test_time_holdout_is_exact_with_tied_timestamps(spark, either_way):
    later = NOON + timedelta(microseconds=1)
    assert get_holdout_session_ids(spark, [later] + [NOON] * 399) == [
        "s000",
        *(f"s{n}" for n in range(381, 400)),
    ]


def test_time_holdout_counts_null_timestamps_and_sorts_them_last(spark):
    assert get_holdout_session_ids(spark, [NOON] + [None] * 39) == ["s000", "s039"]


def test_small_inputs_hold_out_at_most_one_session(spark):
    assert get_holdout_session_ids(spark, [NOON] * 10) == ["s009"]
    assert get_holdout_session_ids(spark, [NOON] * 9) == []
    assert get_holdout_session_ids(spark, [NOON] * 99, holdout.random_sessions) == []


def test_random_holdout_selects_one_percent_deterministically(spark, tmp_path):
    shop = write_synthetic_shop(tmp_path, sessions=599)

    def get_validation_ids(**options):
        rows = collect_sorted_rows(sessions.random_holdout(spark, shop, **options))
        assert len(rows) == 599
        return [session_id for session_id, _, split in rows if split == "validation"]

    assert len(get_validation_ids()) == 5
    assert (
        get_validation_ids()
        == get_validation_ids(seed=42)
        != get_validation_ids(seed=43)
    )


def test_approximate_holdout_splits_at_single_cutoff(spark, sample_shop, configure):
    configure("spark.sql.session.timeZone", "America/Lima")
    actual = sessions.approx_time_holdout(spark, sample_shop).toArrow().to_pandas()
    (cutoff,), timestamps = actual["cutoff"].unique(), actual["last_seen"].dropna()
    assert (timestamps == cutoff).any()
    assert (timestamps > cutoff).mean() <= 0.055 and (
        timestamps >= cutoff
    ).mean() >= 0.045
    assert (actual["split"] == "validation").equals(actual["last_seen"] >= cutoff)
