"""Tests for shuffle counts and skew handling in point-in-time signals."""

from shelfrank.operators.ordering import LARGE_GROUP_CONFIG_KEY
from shelfrank.plans import signals, signals_sql
from shelfrank.sources.shop import Shop
from tests.support import assert_tables_equal, executed_plan, run_sql


def test_point_in_time_signals_use_two_shuffles(spark, odd_shop, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shop = Shop(spark, odd_shop)
    plan = executed_plan(signals.with_point_in_time_signals(shop.impressions(), shop))
    assert plan.count("Exchange") == 2 and "Join" not in plan


def test_skew_handling_preserves_point_in_time_signals(spark, odd_shop, configure):
    configure(LARGE_GROUP_CONFIG_KEY, 10)
    expected = run_sql(odd_shop, signals_sql.POINT_IN_TIME_SIGNALS)
    assert_tables_equal(signals.build_point_in_time_signals(spark, odd_shop), expected)
