"""Co-partitioning that lets joins with a common key column share a single shuffle.

Fact and lookup tables are partitioned by that column alone, and the partition ID becomes an extra
join key so that Spark joins them without reshuffling. Fact rows with a hot key are distributed over
several partitions by a secondary column. Lookup tables with both columns are distributed the same
way; the others replicate their hot-key rows to each of those partitions.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfrank.functions.hashing import key_hash
from shelfrank.functions.literals import collection_literal
from shelfrank.operators.ordering import get_large_group_threshold
from shelfrank.operators.profiling import Keys, Profile

ROUTE = "_route"

# Includes both fact and lookup rows. Larger inputs increase the task count, not the task size.
ROWS_PER_TASK = 600_000

_PARTS = "_route_parts"


@dataclass(frozen=True)
class Placement:
    """A skew-aware plan that assigns rows to ``tasks`` partitions by ``key``.

    ``parts`` maps the ``key_hash`` of each hot key to the number of partitions it spans. ``pair``
    holds the key and the secondary column used to split it. Fact rows are salted instead if they
    belong to one of the ``hot_pairs`` or there is no secondary column.
    """

    key: str
    tasks: int
    parts: Mapping[int, int]
    pair: Keys = ()
    hot_pairs: Collection[int] = ()

    @classmethod
    def of(
        cls, spark: SparkSession, profile: Profile, key: str, pair: Keys = ()
    ) -> "Placement":
        """Build a placement from the ``profile`` of the fact and lookup tables."""
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = num_cores * max(
            1, math.ceil(profile.rows / ROWS_PER_TASK / num_cores)
        )
        rows_per_split = max(
            get_large_group_threshold(spark), profile.rows / num_tasks / 2
        )
        split_counts = {
            hashed_key: min(num_tasks, math.ceil(row_count / rows_per_split))
            for hashed_key, row_count in profile.hot[key,].items()
            if row_count > rows_per_split
        }
        return cls(key, num_tasks, split_counts, pair, list(profile.hot.get(pair, ())))

    def route_facts(self, df: DataFrame, salt: Column) -> DataFrame:
        """Add each row's partition ID as ``ROUTE``. ``salt`` must be stable across task retries."""
        df = self._at_first_task(df)
        if not self.parts:
            return df
        split_hash = xxhash64(salt)
        if self.pair:
            split_hash = when(self._is_hot_pair(), split_hash).otherwise(
                key_hash(self.pair)
            )
        return self._moved_on(df, pmod(split_hash, col(_PARTS)))

    def route_table(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each lookup row to every ``ROUTE`` that may hold facts with the same ``keys``."""
        return self._copied(self._at_first_task(lookup_df), keys)

    def route_counters(self, log_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Route a log like ``route_table`` when only its sums per ``keys`` are needed.

        Rows that would be replicated or cause skew are scanned separately and pre-aggregated.
        """
        df = self._at_first_task(log_df)
        if self.parts and (self.hot_pairs or not self._has_pair(keys)):
            is_hot = self._is_hot_pair() if self._has_pair(keys) else col(_PARTS) > 1
            sums = [
                F.sum(name).alias(name) for name in log_df.columns if name not in keys
            ]
            hot_totals_df = df.filter(is_hot).groupBy(ROUTE, _PARTS, *keys).agg(*sums)
            df = df.filter(~is_hot).unionByName(hot_totals_df)
        return self._copied(df, keys)

    def deal(self, routed_df: DataFrame) -> DataFrame:
        """Repartition by ``ROUTE``. Later joins, aggregations and windows on it need no shuffle."""
        return routed_df.repartitionById(self.tasks, ROUTE)

    def _at_first_task(self, df: DataFrame) -> DataFrame:
        hashed_key = key_hash([self.key])
        df = df.withColumn(ROUTE, self._task(hashed_key))
        if not self.parts:
            return df
        index = array_position(
            collection_literal(list(self.parts), "array<bigint>"), hashed_key
        )
        num_splits = element_at(
            collection_literal(list(self.parts.values()), "array<int>"),
            index.cast("int"),
        )
        return df.withColumn(
            _PARTS, when(hashed_key.isin(*self.parts), num_splits).otherwise(1)
        )

    def _copied(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if not self.parts:
            return df
        offsets = sequence(lit(0), col(_PARTS) - 1)
        if self._has_pair(keys):
            pair_offset = pmod(key_hash(self.pair), col(_PARTS)).cast("int")
            offsets = when(self._is_hot_pair(), offsets).otherwise(array(pair_offset))
        return self._moved_on(df, explode(offsets))

    def _moved_on(self, df: DataFrame, offset: Column) -> DataFrame:
        partition_id = self._task(col(ROUTE) + col("_part"))
        return (
            df.withColumn("_part", offset)
            .withColumn(ROUTE, partition_id)
            .drop("_part", _PARTS)
        )

    def _task(self, value: Column) -> Column:
        # Make the expression non-nullable so that Spark does not re-evaluate it for a join's null filter.
        return coalesce(pmod(value, lit(self.tasks)).cast("int"), lit(0))

    def _has_pair(self, keys: Sequence[str]) -> bool:
        return bool(self.pair) and set(self.pair) <= set(keys)

    def _is_hot_pair(self) -> Column:
        return (
            key_hash(self.pair).isin(*self.hot_pairs) if self.hot_pairs else lit(False)
        )
