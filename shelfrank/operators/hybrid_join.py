"""Skew-aware left joins: a co-partitioned join for regular keys, a broadcast join for hot keys.

A freshly aggregated or bucketed table is already partitioned by its join keys and should not be
reshuffled, but that prevents adaptive query execution from splitting a hot key. Instead, the few
lookup rows for hot keys are broadcast, and their many fact rows are shuffled under salted keys that
distribute them evenly and never match. The fact table is scanned once, in a single plan.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, when

from shelfrank.functions.hashing import key_hash
from shelfrank.session import create_local_dataframe


def hybrid_left_join(
    df: DataFrame,
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    hot_hashes: Collection[int],
    salt: Column,
) -> DataFrame:
    """Left-join all ``tables``, each with one row per key, in a single shuffle of ``df``.

    ``hot_hashes`` holds the ``key_hash`` of each hot key and bounds the broadcast size. Hot rows
    are distributed by ``salt``, a long that must be deterministic across task retries. The first
    join key must be string, binary or numeric. Null keys never match, and only the join keys may
    have the same name on both sides.
    """
    keys = list(keys)
    if not hot_hashes:
        return reduce(
            lambda joined, table: joined.join(table, keys, "left"), tables, df
        )

    is_hot = key_hash(keys).isin(*hot_hashes)
    shuffle_keys = ["_route", *keys[1:]]
    salted_key = F.hash(salt).cast("string").cast(df.schema[keys[0]].dataType)
    routing_cols = {
        "_is_hot": is_hot,
        "_route": when(is_hot, salted_key).otherwise(col(keys[0])),
    }
    hot_keys_df = broadcast(
        create_local_dataframe(df.sparkSession, zip(set(hot_hashes)), "_hot_key long")
    )
    key_aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [
        col(left) == col(right)
        for left, right in zip(shuffle_keys, key_aliases.values())
    ]
    is_regular_match = reduce(lambda a, b: a & b, key_conditions, ~col("_is_hot"))

    df = df.withColumns(routing_cols)
    for table in tables:
        hot_aliases = {
            name: f"_hot_{name}" for name in table.columns if name not in keys
        }
        # Unlike a filter, a join is not pushed below the aggregate, so both paths reuse its shuffle.
        hot_rows_df = table.join(hot_keys_df, key_hash(keys) == col("_hot_key")).drop(
            "_hot_key"
        )
        df = (
            df.join(table.withColumnsRenamed(key_aliases), is_regular_match, "left")
            .join(broadcast(hot_rows_df.withColumnsRenamed(hot_aliases)), keys, "left")
            .withColumns(
                {name: coalesce(name, alias) for name, alias in hot_aliases.items()}
            )
            .drop(*key_aliases.values(), *hot_aliases.values())
        )
    return df.drop(*routing_cols)
