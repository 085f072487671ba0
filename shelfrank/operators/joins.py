"""Skew-tolerant joins between large fact tables and lookup tables."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)


def look_up(
    rows: DataFrame, table: DataFrame | None, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows``, or return ``rows`` unchanged if ``table`` is None.

    Null keys never match. Conflicting columns from ``table`` are renamed to ``<name>_right``.

    Spark chooses a broadcast or shuffle join based on table size. In a shuffle join, adaptive query
    execution (AQE) only splits skewed partitions if both sides come directly from a shuffle, which
    is not true of a table just aggregated by ``keys``. Joining on a hash of the keys forces a
    shuffle on each side and sorts faster than strings. Key equality is then checked with ``<=`` and
    ``>=`` so that Spark does not treat the original columns as additional equi-join keys.
    """
    if table is None:
        return rows
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"The join keys {mismatched_keys} must have the same type on both sides"
        )
    right_df = table.withColumnsRenamed(
        {c: f"{c}_right" for c in right_types if c in left_types}
    )
    right_keys = [f"{key}_right" for key in keys]
    keys_equal_sql = " AND ".join(
        f"`{a}` <= `{b}` AND `{a}` >= `{b}`" for a, b in zip(keys, right_keys)
    )
    join_condition = (xxhash64(*keys) == xxhash64(*right_keys)) & F.expr(keys_equal_sql)
    return rows.join(right_df, join_condition, how).drop(*right_keys)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def join_coverage(
    facts: Mapping[str, DataFrame],
    lookups: Mapping[str, DataFrame],
    keys: Sequence[str],
    preaggregated: Collection[str] = (),
) -> DataFrame:
    """Report match counts and fan-out for each fact-to-lookup join on ``keys``, without joining.

    Returns one row per ``side`` (fact table name) and ``lookup``, with the fact row count
    (``impressions``), the ``matched`` count, and the ``extra_rows`` caused by duplicate matches.
    Lookups in ``preaggregated`` are aggregated before their join, so they count once per key. All
    tables are reduced to row counts per key in a single shuffle.
    """
    tables = {**facts, **lookups}
    key_counts_df = (
        union_by_name(
            df.select(*keys, lit(name).alias("table")) for name, df in tables.items()
        )
        .groupBy(*keys)
        .agg(*[count_if(col("table") == name).alias(name) for name in tables])
    )
    keys_not_null = reduce(lambda a, b: a & b, map(isnotnull, keys))

    def build_report(side: str, lookup: str) -> Column:
        has_match = keys_not_null & (col(lookup) > 0)
        extra_matches = 0 if lookup in preaggregated else col(lookup) - 1
        metrics = {
            "impressions": col(side),
            "matched": when(has_match, col(side)),
            "extra_rows": when(has_match, col(side) * extra_matches),
        }
        return struct(
            lit(side).alias("side"),
            lit(lookup).alias("lookup"),
            *[zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()],
        )

    reports = array(
        *[build_report(side, lookup) for side in facts for lookup in lookups]
    )
    return key_counts_df.agg(reports.alias("reports")).select(inline("reports"))
