"""Salted left joins for lookup tables with skewed keys.

Adaptive query execution only handles skew on the left side of a left join. Skewed keys on the right
are salted instead: their rows are split into salt buckets, and each matching left row is replicated
to every bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from shelfrank.operators.joins import look_up
from shelfrank.operators.ordering import get_large_group_threshold
from shelfrank.sources.scratch import materialize

SALT_BUCKETS = "_parts"


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return a stored table's keys that are too large for one task, with their ``SALT_BUCKETS``.

    Returns None if there are no such keys or the table has at most one partition.
    """
    if df.rdd.getNumPartitions() <= 1:
        return None
    num_buckets = ceil(count("*") / get_large_group_threshold(df.sparkSession)).alias(
        SALT_BUCKETS
    )
    skewed_keys_df = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(num_buckets)
        .filter(col(SALT_BUCKETS) > 1)
    )
    return (
        None
        if skewed_keys_df.isEmpty()
        else materialize(skewed_keys_df, "crowded-keys")
    )


def salted_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    skewed_keys_df: DataFrame | None,
) -> DataFrame:
    """Left join using ``look_up``, salting the ``right_df`` keys listed in ``skewed_keys_df``."""
    if skewed_keys_df is None:
        return look_up(left_df, right_df, keys)
    num_buckets = coalesce(SALT_BUCKETS, lit(1))

    # Materialize the salted rows because a retried task could assign different salts.
    salt_cols = {
        "_part": pmod(xxhash64(monotonically_increasing_id()), num_buckets),
        "_found": lit(1),
    }
    salted_df = materialize(
        look_up(right_df, skewed_keys_df, keys)
        .withColumns(salt_cols)
        .drop(SALT_BUCKETS),
        "salted",
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    replicated_df = look_up(left_df, skewed_keys_df, keys).withColumn(
        "_part", all_salts
    )
    joined_df = look_up(replicated_df, salted_df, [*keys, "_part"])
    # A skewed key always has matches, so drop the unmatched rows caused by its empty salt buckets.
    return joined_df.filter(isnotnull("_found") | isnull(SALT_BUCKETS)).drop(
        SALT_BUCKETS, *salt_cols
    )
