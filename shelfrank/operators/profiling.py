"""Lightweight, single-pass input profiling used to choose a job's execution plan.

Every row is scanned once, but only a sample is shuffled. A key too large for one task appears in
the sample a few hundred times. Profiles only affect the execution plan, never the results.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, rand

from shelfrank.functions.hashing import key_hash_sql
from shelfrank.operators.joins import union_by_name
from shelfrank.operators.ordering import (
    Transform,
    get_large_group_threshold,
    get_partition_count,
)

Keys = tuple[str, ...]

# Expected sample size for a key at the threshold. Estimates its row count to within about 10%.
_SAMPLE_SIZE_AT_LIMIT = 200
_MIN_LISTED_KEYS = 100
_IRREGULAR_ROWS = -1
_ALL_ROWS = -2


class Scan(NamedTuple):
    """An input to profile: its ``rows``, shuffle ``keys`` and a predicate for irregular rows.

    ``encode`` converts the keys to their shuffle representation and is only applied to the sample.
    """

    rows: DataFrame
    keys: Sequence[Keys]
    is_odd: Column | None = None
    encode: Transform | None = None


class Profile(NamedTuple):
    """Hot keys, an irregular-row flag and the estimated total row count across all scans.

    ``hot`` maps each profiled set of key columns to the estimated row count per hot ``key_hash``.
    """

    hot: Mapping[Keys, Mapping[int, int]]
    has_odd_rows: bool
    rows: int


def profile_inputs(*scans: Scan) -> Profile:
    """Profile all ``scans`` in one job. The irregular-row check covers all rows, not just the sample.

    A key is hot if its row count exceeds ``get_large_group_threshold`` across the scans that use
    its key columns. Only the most frequent are returned, as many per key set as there are tasks;
    any omitted key has fewer rows than an average task.
    """
    spark = scans[0].rows.sparkSession
    key_sets = list(dict.fromkeys(keys for scan in scans for keys in scan.keys))
    threshold = get_large_group_threshold(spark)
    sample_rate = min(1.0, _SAMPLE_SIZE_AT_LIMIT / threshold)

    def sample_keys(scan: Scan) -> DataFrame:
        entries = [
            ("_is_drawn", key_sets.index(keys), key_hash_sql(keys))
            for keys in scan.keys
        ]
        entries += [("_is_odd", _IRREGULAR_ROWS, "0L"), ("_is_drawn", _ALL_ROWS, "0L")]
        entries_sql = ", ".join(
            f"if({condition}, named_struct('kind', {kind}, 'key', {key}), NULL)"
            for condition, kind, key in entries
        )
        is_irregular = lit(False) if scan.is_odd is None else scan.is_odd
        flagged_df = scan.rows.withColumns(
            {"_is_drawn": rand(0) < sample_rate, "_is_odd": is_irregular}
        )
        sample_df = flagged_df.filter("_is_drawn OR _is_odd")
        sample_df = scan.encode(sample_df) if scan.encode else sample_df
        return sample_df.selectExpr(f"inline(array({entries_sql}))")

    counts_df = union_by_name(map(sample_keys, scans)).groupBy("kind", "key").count()
    stats_df = counts_df.filter(
        f"kind < 0 OR kind >= 0 AND count > {threshold * sample_rate}"
    )
    max_results = 2 + len(key_sets) * max(_MIN_LISTED_KEYS, get_partition_count(spark))
    stats = stats_df.orderBy(col("kind") >= 0, desc("count"), "key").take(max_results)

    def estimate_counts(target_kind: int) -> dict[int, int]:
        return {
            key: round(count / sample_rate)
            for kind, key, count in stats
            if kind == target_kind
        }

    hot_keys = {keys: estimate_counts(i) for i, keys in enumerate(key_sets)}
    return Profile(
        hot_keys,
        bool(estimate_counts(_IRREGULAR_ROWS)),
        sum(estimate_counts(_ALL_ROWS).values()),
    )
