"""Tests for co-partitioned joins and running sums on synthetic data with hot and null keys."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfrank.columns import PAIR, PRODUCT, SESSION, TERM, USER
from shelfrank.functions.ids import pack_ids, unpack_ids
from shelfrank.operators.ordering import LARGE_GROUP_CONFIG_KEY
from shelfrank.operators.placement import ROUTE, ROWS_PER_TASK, Placement
from shelfrank.operators.profiling import Profile, Scan, profile_inputs
from shelfrank.session import create_local_dataframe
from tests.support import collect_sorted_rows


def test_id_packing_round_trips_arbitrary_ids(spark):
    hex_id = "6162636465666a6b"
    ids = [
        hex_id,
        hex_id.upper(),
        hex_id[1:],
        "abcdefjk",
        "g" * 16,
        "ğ" * 8,
        "",
        " ",
        None,
    ]
    df = create_local_dataframe(spark, zip(ids), f"{SESSION} string")
    packed = [value for (value,) in pack_ids(df).collect()]
    assert len(packed[0]) == 8 and len(set(packed)) == len(ids)
    assert collect_sorted_rows(unpack_ids(pack_ids(df))) == collect_sorted_rows(df)


@pytest.mark.parametrize("keys", [PAIR, (PRODUCT, TERM)])
def test_placement_distributes_hot_keys_and_preserves_joined_sums(
    spark, configure, keys
):
    configure(LARGE_GROUP_CONFIG_KEY, 1_000)
    df = spark.range(16_000).selectExpr(
        "id",
        f"if(id % 2 = 0, 0, id % 499) AS {PRODUCT}",
        f"array(7, NULL, id % 997)[int(id % 3)] AS {USER}",
        f"id % 5 AS {TERM}",
    )
    log = df.filter("id % 7 > 0").select(*keys, col("id").alias("shown"))
    profile = profile_inputs(Scan(df, [(PRODUCT,), PAIR]))
    placement = Placement.of(spark, profile, PRODUCT, PAIR)
    facts = placement.deal(placement.route_facts(df, col("id")))
    counters = placement.deal(placement.route_counters(log, keys))
    for partitioned_df in (facts, counters):
        assert (
            max(
                Counter(
                    collect_sorted_rows(partitioned_df.select(spark_partition_id()))
                ).values()
            )
            < 3_000
        )
    joined = facts.join(
        counters.groupBy(*keys, ROUTE).sum("shown"), [*keys, ROUTE], "left"
    )
    expected = df.join(log.groupBy(*keys).sum("shown"), [*keys], "left")
    assert collect_sorted_rows(joined.drop(ROUTE)) == collect_sorted_rows(expected)


def test_task_count_scales_with_row_count(spark):
    profile = Profile({(PRODUCT,): {1: 5 * ROWS_PER_TASK}}, False, 800 * ROWS_PER_TASK)
    placement = Placement.of(spark, profile, PRODUCT)
    assert (placement.tasks, placement.parts) == (800, {1: 10})
