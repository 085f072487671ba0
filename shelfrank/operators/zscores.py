"""Z-score standardisation within groups."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit, rint, stddev_samp, when

from shelfrank.functions.numeric import smoothed_ratio
from shelfrank.operators.joins import look_up

# The last digits of a floating-point mean depend on task completion order. Rounding to 12 decimals
# removes that noise, which preserves ties and keeps training inputs reproducible across runs.
_PRECISION = 1e12


def moment_aggregates(columns: Iterable[str]) -> dict[str, Column]:
    """Return the aggregate expressions that ``zscore`` needs for each column, keyed by alias."""
    agg_funcs = {"min": F.min, "max": F.max, "mean": avg, "spread": stddev_samp}
    return {
        f"_{stat}_{name}": func(name)
        for name in columns
        for stat, func in agg_funcs.items()
    }


def zscore(name: str) -> Column:
    """Return a column's z-score. Rows must already have their group's ``moment_aggregates``.

    The result is null for null values and groups with fewer than two values, and 0 when all values
    in the group are equal.
    """
    low, high, mean, stddev = (
        col(f"_{k}_{name}") for k in ("min", "max", "mean", "spread")
    )
    score = smoothed_ratio(col(name) - when(low == high, low).otherwise(mean), stddev)
    return rint(score * _PRECISION) / _PRECISION + 0.0


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    skewed_aggs_df: DataFrame | None,
    salt: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add group-level ``aggregates`` to each row, shuffling ``df`` only once.

    ``skewed_aggs_df`` holds precomputed aggregates for groups too large for one task, so their
    rows can be distributed by ``salt``. If ``num_partitions`` is set, groups are hashed into that
    many partitions by their last key; otherwise Spark chooses the partitioning.
    """

    def repartition(table: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            table.repartition(num_partitions, keys[-1], *extra_keys)
            if num_partitions
            else table
        )

    if skewed_aggs_df is None:
        df = repartition(df)
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    joined_df = look_up(df, skewed_aggs_df.withColumn("_is_long", lit(True)), keys)
    is_skewed = isnotnull("_is_long")
    joined_df = repartition(
        joined_df.withColumn("_window_part", when(is_skewed, salt)), "_window_part"
    )
    salted_window = Window.partitionBy(*keys, "_window_part")
    exprs = {
        n: when(is_skewed, col(n)).otherwise(a.over(salted_window))
        for n, a in aggregates.items()
    }
    return joined_df.withColumns(exprs).drop("_is_long", "_window_part")


def group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, returning one row per group."""
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def with_zscores(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Add z-scores within each ``keys`` group. ``columns`` maps output names to input columns.

    Aggregates are joined back because a window would put a skewed group in a single task.
    """
    stats_df = group_aggregates(df, keys, moment_aggregates(columns.values()))
    return look_up(df, stats_df, keys).select(
        *df.columns, *[zscore(column).alias(name) for name, column in columns.items()]
    )
