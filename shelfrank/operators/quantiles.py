"""Exact medians and equal-frequency bins for many columns, without sorting or shuffling raw rows.

An initial aggregation builds a histogram of each column over narrow value bands. Buckets that are
too coarse are then split by further aggregations; one is usually enough. The bucket count depends
on the value range and requested precision, never on the row count, and the result is independent
of the input partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from shelfrank.functions.literals import collection_literal
from shelfrank.functions.numeric import to_double_array
from shelfrank.session import create_local_dataframe

# Bands on each side of zero. Between 1e-6 and 1e6, a band's relative width is 2% to 3%.
_BANDS = 2048
_MEDIAN_BUCKETS = 4096

# Split buckets much more finely than uniform data would require, so that few need a second split.
_EXTRA_BUCKETS = 32

# Only non-empty sub-buckets are counted, so a bucket with few rows can be split this many ways.
_MAX_BUCKETS = 2**30


class Bucket(NamedTuple):
    """A histogram bucket of ``rows`` values with observed minimum ``low`` and maximum ``high``."""

    low: float
    high: float
    rows: int
    sums: Sequence[int] = ()
    band: int = 0


# Given a column's sorted buckets, maps the index of each bucket to split to its sub-bucket count.
Refinement = Callable[[list[Bucket]], dict[int, int]]


class Median(NamedTuple):
    """A column's non-missing value count and its median, which is None if the count is 0."""

    count: int
    value: float | None


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    refine: Refinement,
    sum_cols: Sequence[str] = (),
) -> dict[str, list[Bucket]]:
    """Return each column's buckets in ascending order, split until ``refine`` requests no more.

    Nulls and NaNs are excluded. A bucket's ``sums`` holds the totals of ``sum_cols`` over its rows.
    """
    buckets = _aggregate_buckets(
        _with_band(_values(df, columns, sum_cols)), columns, [], sum_cols
    )
    while True:
        splits = {name: _plan_bucket_splits(buckets[name], refine) for name in columns}
        pending_cols = [name for name in columns if splits[name]]
        if not pending_cols:
            return {name: buckets[name] for name in columns}
        split_plans = [
            [(buckets[c][i], n) for i, n in splits[c].items()] for c in pending_cols
        ]
        bucketed_df = _assign_sub_buckets(
            _values(df, pending_cols, sum_cols), split_plans
        )
        sub_buckets = _aggregate_buckets(
            bucketed_df, pending_cols, ["start", "part"], sum_cols
        )
        for name in pending_cols:
            unsplit_buckets = [
                bucket
                for i, bucket in enumerate(buckets[name])
                if i not in splits[name]
            ]
            buckets[name] = sorted(unsplit_buckets + sub_buckets[name])


def refine_to_max_fraction(max_fraction: float) -> Refinement:
    """Build a refinement that splits multi-value buckets with over ``max_fraction`` of the rows."""

    def refine(buckets: list[Bucket]) -> dict[int, int]:
        max_rows = max_fraction * sum(bucket.rows for bucket in buckets)
        oversized = (
            (i, bucket.rows / max_rows)
            for i, bucket in enumerate(buckets)
            if bucket.rows > max_rows
        )
        return {
            i: math.ceil(_EXTRA_BUCKETS * size_ratio) for i, size_ratio in oversized
        }

    return refine


def with_row_offsets(buckets: Sequence[Bucket]) -> Iterator[tuple[Bucket, int]]:
    """Yield each bucket with the total row count of the preceding buckets."""
    offset = 0
    for bucket in buckets:
        yield bucket, offset
        offset += bucket.rows


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute each column's exact median, averaging the two middle values for an even count."""

    def refine(buckets: list[Bucket]) -> dict[int, int]:
        return {
            i: _MEDIAN_BUCKETS
            for i, rank in _locate_median_rows(buckets)
            if 0 < rank < buckets[i].rows - 1
        }

    def get_median(buckets: list[Bucket]) -> Median:
        middle_values = [
            buckets[i].high if rank else buckets[i].low
            for i, rank in _locate_median_rows(buckets)
        ]
        return Median(
            sum(bucket.rows for bucket in buckets),
            sum(middle_values) / 2 if buckets else None,
        )

    return {
        name: get_median(buckets)
        for name, buckets in compute_histograms(df, columns, refine).items()
    }


def approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Approximate each column's median in a single pass, within a relative ``rank_error``.

    Returns one row per ``feature`` with its exact ``value_count`` and approximate ``median_value``.
    """
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        struct(
            lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            percentile_approx(col(name).cast("double"), 0.5, accuracy).alias(
                "median_value"
            ),
        )
        for name in columns
    ]
    return df.agg(array(*summaries).alias("medians")).select(inline("medians"))


def quantile_bins(
    df: DataFrame, columns: Sequence[str], max_bins: int
) -> dict[str, list[Bucket]]:
    """Split each column into at most ``max_bins`` bins of similar row count. Ties share a bin."""

    def merge_into_bins(buckets: list[Bucket]) -> list[Bucket]:
        total_rows = sum(bucket.rows for bucket in buckets)
        bin_assignments = [
            ((2 * offset + bucket.rows) * max_bins // (2 * total_rows), bucket)
            for bucket, offset in with_row_offsets(buckets)
        ]
        groups = (
            [bucket for _, bucket in group]
            for _, group in groupby(bin_assignments, lambda x: x[0])
        )
        return [
            Bucket(group[0].low, group[-1].high, sum(bucket.rows for bucket in group))
            for group in groups
        ]

    refine = refine_to_max_fraction(1 / max_bins)
    return {
        name: merge_into_bins(buckets)
        for name, buckets in compute_histograms(df, columns, refine).items()
    }


def _locate_median_rows(buckets: list[Bucket]) -> list[tuple[int, int]]:
    """Return (bucket index, rank within the bucket) for the lower and upper median rows."""
    total_rows = sum(bucket.rows for bucket in buckets)
    return [
        (i, rank - offset)
        for rank in ((total_rows - 1) // 2, total_rows // 2)
        for i, (bucket, offset) in enumerate(with_row_offsets(buckets))
        if offset <= rank < offset + bucket.rows
    ]


def _plan_bucket_splits(buckets: list[Bucket], refine: Refinement) -> dict[int, int]:
    return {
        i: _MAX_BUCKETS if buckets[i].rows <= 4 * num_splits else num_splits
        for i, num_splits in refine(buckets).items()
        if buckets[i].low < buckets[i].high
    }


def _values(
    df: DataFrame, columns: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    values = posexplode(to_double_array(columns)).alias("place", "value")
    return df.select(values, *sum_cols).filter("value IS NOT NULL AND NOT isnan(value)")


def _with_band(values_df: DataFrame) -> DataFrame:
    """Add a ``band`` index that is non-decreasing in ``value``. Roots are cheaper than logarithms."""
    magnitude_sql = "1 - 1 / (1 + sqrt(sqrt(sqrt(abs(value)))))"
    return values_df.selectExpr(
        "*", f"int(signum(value) * ({magnitude_sql}) * {_BANDS}) AS band"
    )


def _assign_sub_buckets(
    values_df: DataFrame, split_plans: list[list[tuple[Bucket, int]]]
) -> DataFrame:
    """Filter to values in the buckets being split and add their sub-bucket index as ``part``."""
    ranges = [
        [min(b.low for b, _ in plan), max(b.high for b, _ in plan)]
        for plan in split_plans
    ]
    value_range = collection_literal(ranges, "array<array<double>>")[col("place")]
    # Safe to broadcast: at most a few hundred buckets per column are split, regardless of row count.
    bounds_df = create_local_dataframe(
        values_df.sparkSession,
        [
            (i, b.band, b.low, b.high, n)
            for i, plan in enumerate(split_plans)
            for b, n in plan
        ],
        "place int, band int, start double, end double, parts int",
    )
    return (
        _with_band(
            values_df.filter(col("value").between(value_range[0], value_range[1]))
        )
        .join(broadcast(bounds_df), ["place", "band"])
        .filter("value BETWEEN start AND end")
        .selectExpr("*", "floor((value - start) / (end - start) * parts) AS part")
    )


def _aggregate_buckets(
    values_df: DataFrame,
    columns: Sequence[str],
    sub_bucket_keys: Sequence[str],
    sum_cols: Sequence[str],
) -> dict[str, list[Bucket]]:
    stats_df = values_df.groupBy("place", "band", *sub_bucket_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
        array(*map(F.sum, sum_cols)).cast("array<bigint>").alias("sums"),
    )
    arrow_table = stats_df.select("place", *Bucket._fields).toArrow().sort_by("low")
    buckets = defaultdict(list)
    for column_index, *fields in zip(*arrow_table.to_pydict().values()):
        buckets[columns[column_index]].append(Bucket(*fields))
    return buckets
