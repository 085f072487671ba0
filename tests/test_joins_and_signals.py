"""Tests for lookup joins, log aggregation and priority sampling."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, spark_partition_id

from shelfrank import presets
from shelfrank.operators.hybrid_join import hybrid_left_join
from shelfrank.operators.joins import look_up
from shelfrank.operators.ordering import LARGE_GROUP_CONFIG_KEY
from shelfrank.operators.profiling import Scan, profile_inputs
from shelfrank.operators.salting import find_skewed_keys, salted_left_join
from shelfrank.operators.signals import roll_up_signals
from shelfrank.plans import pair_log, signals
from shelfrank.plans.feature_set import Lookups
from shelfrank.session import create_local_dataframe
from shelfrank.sources import keyed_table, schemas
from shelfrank.sources.schemas import SchemaError
from tests.made_up_shop import write_synthetic_shop, write_rows
from tests.support import executed_plan, collect_sorted_rows

PAIR_SCHEMA = "user_id_hashed string, content_id_hashed string"


def test_lookup_preserves_left_rows_and_never_matches_null_keys(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("b", 2), (None, 3)], "key string, value int"
    )
    lookup_df = create_local_dataframe(
        spark, [("a", 10), ("a", 11), (None, 12)], "key string, value int"
    )
    joined = look_up(df, lookup_df, ["key"])
    assert joined.columns == ["key", "value", "value_right"]
    assert collect_sorted_rows(joined) == [
        (None, 3, None),
        ("a", 1, 10),
        ("a", 1, 11),
        ("b", 2, None),
    ]
    assert look_up(df, None, ["key"]) is df


def test_lookup_does_not_match_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    df = create_local_dataframe(spark, [("a",), ("b",)], "key string")
    lookup_df = create_local_dataframe(
        spark, [("b", 1), ("c", 2)], "key string, value int"
    )
    assert collect_sorted_rows(look_up(df, lookup_df, ["key"])) == [
        ("a", None),
        ("b", 1),
    ]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        look_up(spark.range(1), create_local_dataframe(spark, [(0,)], "id int"), ["id"])


@pytest.mark.parametrize("narrowed", [False, True])
def test_aqe_skew_join_applies_to_aggregated_lookup(spark, configure, narrowed):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 64)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    facts = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "timestamp_seconds(hash(id)) AS ts_hour"
    )
    lookups = Lookups({("key",): facts.groupBy("key").count()}, None)
    lookups = lookups.narrowed_to(facts) if narrowed else lookups
    assert "skew=true" in executed_plan(lookups.add_to(facts, "key"))


def test_hybrid_join_distributes_hot_and_null_keys_evenly(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(LARGE_GROUP_CONFIG_KEY, 2_000)
    facts = spark.range(30_000).selectExpr(
        "id", "array(7, NULL, id)[int(id % 3)] AS key"
    )
    totals = facts.filter("id % 5 > 0").groupBy("key").count()
    profile = profile_inputs(Scan(facts, [("key",)], col("id") == 12_345))
    assert len(profile.hot["key",]) == 2 and profile.has_odd_rows
    joined = hybrid_left_join(facts, [totals], ["key"], profile.hot["key",], col("id"))
    rows = collect_sorted_rows(
        joined.select("id", "key", "count", spark_partition_id())
    )
    assert max(Counter(row[-1] for row in rows).values()) < 1.2 * 30_000 / 8
    expected = facts.join(totals, "key", "left").select("id", "key", "count")
    assert [row[:-1] for row in rows] == collect_sorted_rows(expected)


def test_salted_join_matches_plain_left_join(spark, configure):
    configure(LARGE_GROUP_CONFIG_KEY, 2)
    df = create_local_dataframe(
        spark, zip(["hot", "hot", "mild", "unknown", None]), "key string"
    )
    lookup_rows = [("hot", 1)] * 40 + [
        ("hot", None),
        ("mild", 2),
        ("mild", 3),
        *[(None, 4)] * 9,
    ]
    lookup_df = create_local_dataframe(spark, lookup_rows, "key string, value int")
    skewed_keys = find_skewed_keys(lookup_df, ["key"])
    assert collect_sorted_rows(skewed_keys) == [("hot", 21)]
    salted = salted_left_join(df, lookup_df, ["key"], skewed_keys)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )


def test_salting_handles_many_skewed_keys(spark, configure):
    configure(LARGE_GROUP_CONFIG_KEY, 2)
    lookup_df = spark.range(7_500).selectExpr("id % 1500 AS key", "id")
    df = spark.range(1_600)
    skewed_keys = find_skewed_keys(lookup_df, ["key"])
    assert collect_sorted_rows(skewed_keys) == [(key, 3) for key in range(1_500)]
    salted = salted_left_join(df.toDF("key"), lookup_df, ["key"], skewed_keys)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        df.toDF("key").join(lookup_df, "key", "left")
    )


def test_roll_up_groups_null_keys_and_sums_null_counters_to_zero(spark):
    log = create_local_dataframe(
        spark, [(None, None, None)] * 2, schemas.CONTENT_SEARCH_LOG.ddl
    )
    assert collect_sorted_rows(presets.CONTENT_SEARCH.roll_up(log, count("*"))) == [
        (None, 0, 0, 2, 0.0)
    ]


def test_combined_roll_up_distinguishes_missing_rows_from_zero(spark):
    schema = (
        "content_id_hashed string, total_search_impression int, total_search_click int"
    )
    search_log = create_local_dataframe(spark, [("a", None, None)], schema)
    schema = "content_id_hashed string, total_click double, total_order double"
    sitewide_log = create_local_dataframe(
        spark, [("b", 1.5, 1), ("b", 0.5, None)], schema
    )
    product_signals = [presets.CONTENT_SEARCH, presets.CONTENT_SITEWIDE]
    combined = roll_up_signals(product_signals, [search_log, sitewide_log])
    assert collect_sorted_rows(
        combined.select("content_id_hashed", "content_ctr", "content_cvr")
    ) == [
        ("a", 0.0, None),
        ("b", None, pytest.approx(0.5)),
    ]


def test_export_counter_columns_are_matched_by_first_keyword(spark):
    schema = f"{PAIR_SCHEMA}, ordersAfterCLICK bigint, `n.Fav` bigint, note string"
    export = create_local_dataframe(
        spark, [("u", "p", 4, 1, "x"), ("u", "p", None, 1, "y")], schema
    )
    assert signals.pair_signals_from_export(export).first().asDict() == {
        "user_id_hashed": "u",
        "content_id_hashed": "p",
        "user_content_total_click": 4,
        "user_content_total_fav": 2,
        "user_content_fav_ratio": pytest.approx(0.5),
        "has_user_content_interaction": 1,
    }


@pytest.mark.parametrize("counters", ["clicks int, click_total int", "views int"])
def test_export_with_ambiguous_or_missing_counters_is_rejected(spark, counters):
    with pytest.raises(SchemaError, match="click"):
        signals.pair_signals_from_export(
            create_local_dataframe(spark, [], f"{PAIR_SCHEMA}, {counters}")
        )


def test_signal_rebuild_is_idempotent_and_skips_missing_logs(spark, tmp_path):
    missing_logs = [
        "user_top_terms_log",
        "user_content_search_log",
        "user_content_sitewide_log",
    ]
    shop = write_synthetic_shop(
        tmp_path / "shop", missing=missing_logs, empty=["content_top_terms_log"]
    )
    first_run = collect_sorted_rows(
        signals.build_signal_tables(spark, shop, tmp_path / "out")
    )
    assert (
        collect_sorted_rows(signals.build_signal_tables(spark, shop, tmp_path / "out"))
        == first_run
    )
    written_tables = sorted(path.name for path in (tmp_path / "out").iterdir())
    assert written_tables == ["content_sitewide_signals", "user_sitewide_signals"]


def test_signal_table_is_truncated_when_source_log_is_removed(spark, tmp_path):
    logs = [table.name for table in schemas.FLAT.tables if not table.required]
    output_dir = tmp_path / "out"
    other_logs = [name for name in logs if name != "user_sitewide_log"]
    signals.build_signal_tables(
        spark, write_synthetic_shop(tmp_path / "then", missing=other_logs), output_dir
    )
    assert len(pq.read_table(output_dir / "user_sitewide_signals")) > 0
    signals.build_signal_tables(
        spark, write_synthetic_shop(tmp_path / "now", missing=logs), output_dir
    )
    assert len(pq.read_table(output_dir / "user_sitewide_signals")) == 0


def test_incremental_merge_writes_only_upserted_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "PARTS_PER_MERGE", 3)
    existing_users = set()
    for batch_id, users in enumerate(["abcde", "af", "bg", "bfh"]):
        rows = [(user, "term", None, 1, 1) for user in users]
        log = create_local_dataframe(spark, rows, schemas.USER_TOP_TERMS_LOG.ddl)
        merged = signals.merge_log_delivery(log, str(batch_id), str(tmp_path))
        actions = {
            user: "updated" if user in existing_users else "inserted" for user in users
        }
        actual = dict(merged["user_id_hashed", "merge_action"].collect())
        assert actual == dict.fromkeys(existing_users, "unchanged") | actions
        existing_users.update(users)
    assert [len(pq.read_table(path)) for path in sorted(tmp_path.iterdir())] == [
        5,
        2,
        7,
        3,
    ]


def test_merge_is_idempotent_and_leaves_table_unchanged_on_failure(spark, tmp_path):
    def merge_batch(batch_id, *rows):
        log_rows = [
            (user, term, None, impressions, 1) for user, term, impressions in rows
        ]
        log = create_local_dataframe(
            spark, log_rows, schemas.USER_TOP_TERMS_LOG.ddl
        ).repartition(1)
        # A negative count fails mid-write; rand() stops Spark from evaluating the check earlier.
        validated_log = log.filter(
            "assert_true(rand() + total_search_impression > 0) IS NULL"
        )
        merged = signals.merge_log_delivery(validated_log, batch_id, str(tmp_path))
        return collect_sorted_rows(merged.drop("user_term_click", "user_term_ctr"))

    initial_rows = merge_batch("history", ("u", "a", 1), (None, None, 2))
    with pytest.raises(Exception, match="is not true"):
        merge_batch("2025/06/19", ("u", "a", -5))
    assert merge_batch("history") == initial_rows

    daily_rows = [(None, None, 3), ("u", "", 4)]
    expected = [
        (None, None, 5, "updated"),
        ("u", "", 4, "inserted"),
        ("u", "a", 1, "unchanged"),
    ]
    assert merge_batch("2025/06/19", *daily_rows) == expected
    assert merge_batch("2025/06/19", *daily_rows) == expected


def test_priority_sample_keeps_all_session_pairs_and_20_percent_of_other_rows(
    spark, sample_shop
):
    log = Counter(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_shop}/user_content_search_log.parquet")
        )
    )
    priority_rows = Counter(
        collect_sorted_rows(pair_log.session_pair_log_rows(spark, sample_shop))
    )
    sample = collect_sorted_rows(pair_log.priority_sample(spark, sample_shop))
    other_rows = log - priority_rows
    sampled_rows = Counter(row[:-1] for row in sample if not row[-1])
    assert Counter(row[:-1] for row in sample if row[-1]) == priority_rows
    assert sampled_rows <= other_rows
    assert abs(sampled_rows.total() - other_rows.total() / 5) <= 3 * math.sqrt(
        other_rows.total()
    )

    audit = pair_log.priority_sample_audit(spark, sample_shop).first()
    percent = pytest.approx(100 * len(sample) / log.total())
    assert audit == (
        log.total(),
        priority_rows.total(),
        sampled_rows.total(),
        len(sample),
        percent,
    )

    totals = {}
    for user, product, _, impressions, clicks, is_pair in sample:
        previous = totals.get((user, product, is_pair), (0, 0, 0))
        totals[user, product, is_pair] = tuple(
            map(sum, zip(previous, (1, impressions or 0, clicks or 0)))
        )
    actual = pair_log.priority_sampled_totals(spark, sample_shop).collect()
    assert {row[:3]: row[3:] for row in actual} == totals


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    shop = write_synthetic_shop(tmp_path)
    log_schema = schemas.USER_CONTENT_SEARCH_LOG
    write_rows(
        tmp_path / f"{log_schema.name}.parquet",
        log_schema,
        [{"user_id_hashed": "crawler"}] * 2_500,
    )
    sample_sizes = [
        pair_log.priority_sample(spark, shop, rate).count() for rate in (0, 0.2, 1)
    ]
    assert sample_sizes == [0, pytest.approx(500, abs=100), 2_500]


def test_sample_audit_returns_zeros_for_missing_log(spark, tmp_path):
    shop = write_synthetic_shop(tmp_path, missing=["user_content_search_log"])
    assert collect_sorted_rows(pair_log.priority_sample_audit(spark, shop)) == [
        (0, 0, 0, 0, 0.0)
    ]
