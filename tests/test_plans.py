"""Tests for the physical plan properties that determine performance on large tables."""

import re
from itertools import pairwise

import pytest

from shelfrank.functions.ids import pack_ids
from shelfrank.operators.ordering import LARGE_GROUP_CONFIG_KEY
from shelfrank.plans import (
    evaluation,
    feature_set,
    impressions,
    pair_log,
    scoring,
    signals,
)
from shelfrank.plans.feature_set import Lookups, raw_features, build_shop_features
from shelfrank.sources.shop import Shop
from tests.support import assert_tables_equal, executed_plan


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1_000)


def test_signal_prunes_columns_and_aggregates_before_single_shuffle(spark, odd_shop):
    plan = executed_plan(signals.content_sitewide_signals(spark, odd_shop))
    assert (
        "struct<content_id_hashed:string,total_click:bigint,total_order:bigint>" in plan
    )
    assert "partial_sum" in plan and plan.count("Exchange") == 1


def test_pair_log_is_aggregated_before_semi_join_with_session_pairs(spark, odd_shop):
    plan = executed_plan(signals.user_content_search_signals(spark, odd_shop))
    assert plan.count("Exchange") == 2 and plan.index("LeftSemi") < plan.index(
        "partial_sum"
    )


def test_holdout_cutoff_is_pushed_down_to_scan(spark, odd_shop):
    plan = executed_plan(signals.term_content_signals_before_holdout(spark, odd_shop))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(ts_date", plan)


def test_feature_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, odd_shop
):
    plan = executed_plan(build_shop_features(Shop(spark, odd_shop)))
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)
    for unused_column in ["category_name", "discounted_price", "user_term_ctr"]:
        assert unused_column not in plan


def test_feature_plan_scans_tables_once_and_does_not_reshuffle_aggregates(
    spark, odd_shop
):
    plan = executed_plan(build_shop_features(Shop(spark, odd_shop)))
    assert (
        plan.count("content_price_reviews.parquet")
        == plan.count("train_sessions.parquet")
        == 1
    )
    assert plan.count("Exchange") <= 14
    nodes = re.findall(r"Exchange|Join|Scan|\[partial_sum|\[sum", plan)
    assert nodes.count("[sum") == 4 and ("Exchange", "[sum") not in pairwise(nodes)


@pytest.mark.parametrize(("limit", "joins"), [(20, 6), (100_000, 5)])
def test_all_joins_by_product_share_one_shuffle(
    spark, odd_shop, configure, limit, joins
):
    configure(LARGE_GROUP_CONFIG_KEY, limit)
    plan = executed_plan(build_shop_features(Shop(spark, odd_shop)))
    nodes = re.findall("Exchange|Join", plan.partition("train_sessions.parquet")[0])
    assert nodes.count("Exchange") == 3
    assert nodes[: joins + 2] == ["Exchange", *["Join"] * joins, "Exchange"]


def test_id_packing_is_not_reevaluated_in_filters(spark, odd_shop, configure):
    configure(LARGE_GROUP_CONFIG_KEY, 20)
    nodes = executed_plan(build_shop_features(Shop(spark, odd_shop))).splitlines()
    packing_nodes = [node for node in nodes if "unhex" in node]
    assert packing_nodes and all("Generate" in node for node in packing_nodes)


def get_last_shuffle_projection(plan):
    return next(
        node for node in plan.partition("Exchange")[2].splitlines() if "Project" in node
    )


def test_lookup_values_stay_packed_through_session_shuffle(spark, odd_shop):
    projection = get_last_shuffle_projection(
        executed_plan(build_shop_features(Shop(spark, odd_shop)))
    )
    assert len(set(re.findall(r"\b_word_\w+", projection))) == 5
    assert not re.search("_ctr|_cvr|_ratio|user_gender|more fields", projection)


def test_signal_rates_are_computed_after_last_shuffle(spark, odd_shop):
    plan = executed_plan(impressions.impression_signal_features(spark, odd_shop))
    assert not re.search("_ctr|_cvr", plan.partition("Exchange")[2])


@pytest.mark.parametrize("limit", [100, 100_000])
def test_session_window_partition_count_scales_with_row_count(
    spark, odd_shop, configure, monkeypatch, limit
):
    expected = build_shop_features(Shop(spark, odd_shop), ["train"]).toArrow()
    configure(LARGE_GROUP_CONFIG_KEY, limit)
    monkeypatch.setattr(feature_set, "SORTED_ROWS_PER_TASK", 100)
    features = build_shop_features(Shop(spark, odd_shop), ["train"])
    plan_above_scan = executed_plan(features).partition("train_sessions.parquet")[0]
    (num_partitions,) = re.findall(
        r"hashpartitioning\(session_id.*, (\d+)\), REPARTITION_BY_NUM", plan_above_scan
    )
    assert int(num_partitions) > 8 and plan_above_scan.count("Exchange") == 3
    assert_tables_equal(features, expected)


def test_joining_nine_signals_shuffles_impressions_four_times(spark, odd_shop):
    plan = executed_plan(impressions.impression_signal_features(spark, odd_shop))
    assert plan.partition("train_sessions.parquet")[0].count("Exchange") == 4


def test_skew_handling_preserves_features_without_extra_shuffles_or_scans(
    spark, odd_shop, configure
):
    expected = build_shop_features(Shop(spark, odd_shop)).toArrow()
    configure(LARGE_GROUP_CONFIG_KEY, 20)
    features = build_shop_features(Shop(spark, odd_shop))
    plan = executed_plan(features)
    assert plan.count("- Exchange") <= 14 and plan.count("hashpartitioning(_route") >= 3
    assert (
        plan.count("user_sitewide_log.parquet")
        == plan.count("train_sessions.parquet")
        == 1
    )
    assert_tables_equal(features, expected)


def test_only_impressions_with_hot_keys_are_salted(spark, configure):
    configure(LARGE_GROUP_CONFIG_KEY, 100)
    df = spark.range(1_000).selectExpr(
        "id + 1 AS row_id",
        "string(if(id < 300, 0, id)) AS user_id_hashed",
        "string(if(id < 600, 0, id)) AS content_id_hashed",
        "'shoes' AS search_term_normalized",
    )
    salted = Lookups.placed(df).add_by_other_keys(pack_ids(df)).filter("_salt != 0")
    assert sorted(row.row_id for row in salted.collect()) == list(range(1, 301))


def test_feature_plan_profiles_impressions_in_single_pass(spark, odd_shop):
    shop = Shop(spark, odd_shop)
    rows_read = spark.sparkContext.accumulator(0)
    df = shop.impressions()
    instrumented_df = df.mapInArrow(
        lambda batches: (rows_read.add(len(b)) or b for b in batches), df.schema
    )
    raw_features(instrumented_df, Lookups.of(shop, impressions=instrumented_df))
    assert rows_read.value == df.count()


def test_large_session_is_split_across_window_partitions(spark, odd_shop, configure):
    feature_names = ["price_zscore", "rating_zscore"]
    expected = build_shop_features(
        Shop(spark, odd_shop), wanted=feature_names
    ).toArrow()
    configure(LARGE_GROUP_CONFIG_KEY, 100)
    features = build_shop_features(Shop(spark, odd_shop), wanted=feature_names)
    assert re.search(
        r"hashpartitioning\(side#\d+, session_id#\d+, _w", executed_plan(features)
    )
    assert_tables_equal(features, expected)


@pytest.mark.parametrize(
    "job", [pair_log.priority_sampled_totals, pair_log.priority_sample_audit]
)
def test_priority_sample_is_aggregated_before_single_join(spark, odd_shop, job):
    plan = executed_plan(job(spark, odd_shop))
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("LeftOuter") < plan.rindex("partial_sum")


def test_small_test_set_filters_logs_with_semi_join_before_shuffle(
    spark, odd_shop, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    nodes = executed_plan(
        build_shop_features(Shop(spark, odd_shop), ["test"])
    ).splitlines()
    scan_index = next(
        i for i, node in enumerate(nodes) if "user_content_search_log" in node
    )
    assert "LeftSemi" in next(
        node for node in nodes[scan_index::-1] if re.search("Join|Exchange", node)
    )


def test_scoring_uses_single_python_udf_without_shuffle(spark, odd_shop):
    plan = executed_plan(scoring.ensemble_blend_scores(spark, odd_shop))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert len(re.findall(r"\bscore\(", plan)) == 1


def test_session_metrics_shuffle_scored_rows_once(spark, odd_shop):
    plan = executed_plan(evaluation.session_ndcg(spark, odd_shop))
    assert plan.count("Exchange hashpartitioning(session_id") == 1
