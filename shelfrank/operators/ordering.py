"""Running totals and row numbers within groups of any size.

A window function sorts each group in a single task. This is cheapest for small groups but does not
scale to a crawler session or an entire table. Large groups are instead range-partitioned into
slices; the window runs within each slice and is offset by the totals of the preceding slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from shelfrank.functions.hashing import key_hash
from shelfrank.operators.joins import look_up
from shelfrank.sources.scratch import materialize

LARGE_GROUP_CONFIG_KEY = "spark.shelfrank.longGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 100_000
MAX_LISTED_GROUPS = 1_000
MAX_TOP_ROWS = 10_000

SLICE = "_slice"

Transform = Callable[[DataFrame], DataFrame]


def get_large_group_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(LARGE_GROUP_CONFIG_KEY, str(DEFAULT_LARGE_GROUP_ROWS)))


def get_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def transform_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small_fn: Transform,
    large_fn: Transform,
    at_most: float = math.inf,
) -> DataFrame:
    """Apply ``large_fn`` to large groups and ``small_fn`` to the rest.

    A group is large if its row count exceeds ``get_large_group_threshold`` or ``at_most``. Finding
    them takes one scan of the key columns. Up to ``MAX_LISTED_GROUPS`` are selected with an ``isin``
    filter; beyond that, their keys are materialized and joined. ``rows`` should be cheap to rescan.
    """
    threshold = min(get_large_group_threshold(rows.sparkSession), at_most)
    group_hash = key_hash(keys)
    sizes_df = rows.groupBy(group_hash.alias("_group")).count()
    large_keys_df = sizes_df.filter(col("count") > threshold).select("_group")
    large_hashes = [
        value
        for (value,) in large_keys_df.orderBy("_group").take(MAX_LISTED_GROUPS + 1)
    ]
    if not large_hashes:
        return small_fn(rows)
    if len(large_hashes) <= MAX_LISTED_GROUPS:
        large_df = rows.filter(group_hash.isin(large_hashes))
        small_df = rows.filter(~group_hash.isin(large_hashes))
    else:
        hashed_df = rows.withColumn("_group", group_hash)
        lookup_df = materialize(large_keys_df, "long-keys")
        large_df, small_df = (
            look_up(hashed_df, lookup_df, ["_group"], how).drop("_group")
            for how in ("semi", "anti")
        )
    return small_fn(small_df).unionByName(large_fn(large_df))


def assign_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order`` and add the partition ID as ``_slice``.

    Slices are ordered and similar in size, and tied rows share a slice. Range boundaries are
    sampled, so the result is materialized to keep them stable across reads.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn(SLICE, spark_partition_id()), "slices")


def totals_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add running totals of ``amounts``, excluding the current row. Each group sorts in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(amount).over(window) - amount for name, amount in amounts.items()}
    )


def sliced_totals_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute ``totals_before`` using range partitioning to support groups of any size."""
    sliced_df = assign_range_slices(rows, keys, order)
    slice_keys = [*keys, SLICE]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        F.sum(F.sum(amount)).over(preceding_window) for amount in amounts.values()
    ]
    # Only a slice's first group can start in an earlier slice, so this has at most one row per slice.
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(array(*offsets).alias("_carry"))
        .filter(col("_carry")[0].isNotNull())
        .select(struct(*slice_keys).alias("_part"), "_carry")
    )
    partial_df = totals_before(sliced_df, slice_keys, order, amounts).withColumn(
        "_part", struct(*slice_keys)
    )
    totals = {
        name: col(name) + zeroifnull(col("_carry")[i]) for i, name in enumerate(amounts)
    }
    joined_df = partial_df.join(broadcast(offsets_df), "_part", "left")
    return joined_df.withColumns(totals).drop("_part", "_carry", SLICE)


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Add 1-based row numbers per group, sorted by ``order``. Ties get consecutive numbers."""

    def number_small_groups(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(name, row_number.cast("bigint"))

    def number_large_groups(df: DataFrame) -> DataFrame:
        indexed_df, strict_order = add_tiebreaker(df, order)
        numbered_df = sliced_totals_before(
            indexed_df, keys, strict_order, {name: lit(1)}
        )
        return numbered_df.select(*df.columns, (col(name) + 1).alias(name))

    return transform_by_group_size(rows, keys, number_small_groups, number_large_groups)


def add_tiebreaker(
    rows: DataFrame, order: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Add a unique row ID as the final sort key so that duplicates can be split across slices.

    The result is materialized because a retried task could assign different IDs.
    """
    indexed_df = rows.withColumn("_row_id", monotonically_increasing_id())
    return materialize(indexed_df, "long-groups"), [*order, col("_row_id")]


def nth_largest(rows: DataFrame, key: Sequence[Column], n: int) -> tuple:
    """Return the ``n``-th largest value of a composite key (1-based).

    A small ``n`` uses a top-k query. Otherwise, the table is range-partitioned and the slices are
    counted, so only the slice containing the result needs sorting.
    """
    key_cols = [f"_key_{i}" for i in range(len(key))]
    keys_df = rows.select(*key).toDF(*key_cols)
    descending = [desc(name) for name in key_cols]
    if n <= min(MAX_TOP_ROWS, get_large_group_threshold(rows.sparkSession)):
        return tuple(keys_df.orderBy(*descending).offset(n - 1).take(1)[0])
    sliced_df = assign_range_slices(keys_df, [], descending)
    for slice_id, row_count in sorted(sliced_df.groupBy(SLICE).count().collect()):
        if n <= row_count:
            row_number = F.row_number().over(
                Window.partitionBy(SLICE).orderBy(*descending)
            )
            numbered_df = sliced_df.filter(col(SLICE) == slice_id).withColumn(
                "_number", row_number
            )
            return tuple(
                numbered_df.filter(col("_number") == n).select(*key_cols).first()
            )
        n -= row_count
    raise IndexError("The table has too few rows")
