"""Ratios, indicators and weighted sums."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

# Added to the denominator of every ratio.
SMOOTHING = 1e-6


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio smoothed to avoid division by zero. It is not clipped: 1 / 0 returns 1e6."""
    return numerator / (denominator + lit(SMOOTHING))


def to_indicator(condition: Column) -> Column:
    """Cast a condition to 1 or 0, preserving nulls so that imputation can tell them from 0."""
    return condition.cast("tinyint")


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, added in the given order."""
    return reduce(
        operator.add, (col(name) * weight for name, weight in weights.items())
    )


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    casts = ", ".join(f"double(`{name}`)" for name in columns)
    return expr(f"array({casts})" if casts else "cast(array() AS array<double>)")


def from_double_arrays(
    arrays: pa.Array, columns: Sequence[str]
) -> dict[str, np.ndarray]:
    """Split a ``to_double_array`` batch into NumPy columns within a task. Nulls become NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return dict(zip(columns, values.reshape(len(arrays), len(columns)).T.copy()))
