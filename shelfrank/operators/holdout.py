"""Session-level holdout splits for validation."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from shelfrank.columns import FIT, HOUR, LAST_SEEN, SESSION, SPLIT, VALIDATION
from shelfrank.operators import ordering

# Default holdout fractions, and the minimum session count for a time-based split.
TIME_HOLDOUT_FRACTION = 0.05
RANDOM_HOLDOUT_FRACTION = 0.01
MIN_SESSIONS_FOR_TIME_HOLDOUT = 10


def summarize_sessions(impressions: DataFrame) -> DataFrame:
    """Return each session's impression count and latest timestamp, for batch or streaming input."""
    return impressions.groupBy(SESSION).agg(
        count("*").alias("impressions"), F.max(HOUR).alias(LAST_SEEN)
    )


def latest_sessions(
    sessions: DataFrame, share: float = TIME_HOLDOUT_FRACTION
) -> Column:
    """Return a predicate selecting exactly the latest ``share`` of sessions, and at least one.

    ``sessions`` has one row per session and is scanned several times. Null timestamps rank last,
    and ties are broken by descending id. With fewer than ten sessions, none is selected.

    The predicate references only ``last_seen`` and the session id, so it can split any table with
    those two columns without a join.
    """
    total = sessions.count()
    if total < MIN_SESSIONS_FOR_TIME_HOLDOUT:
        return lit(False)
    micros = expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '0001-01-01', {LAST_SEEN})"
    )
    sort_key = [coalesce(micros, lit(-1)), col(SESSION)]
    return _is_in_top_n(sessions, sort_key, max(1, _fraction_to_count(total, share)))


def random_sessions(
    sessions: DataFrame, share: float = RANDOM_HOLDOUT_FRACTION, seed: int = 42
) -> Column:
    """Return a predicate sampling exactly ``share`` of the sessions (rounded down) by id hash."""
    sort_key = [xxhash64(lit(seed), SESSION), col(SESSION)]
    return _is_in_top_n(sessions, sort_key, _fraction_to_count(sessions.count(), share))


def approximate_time_cutoff(
    sessions: DataFrame, share: float = TIME_HOLDOUT_FRACTION
) -> Column:
    """Estimate the inclusive ``last_seen`` cutoff for the latest ``share`` of dated sessions."""
    # Pass as a string: PySpark would interpret a datetime literal in the driver's time zone.
    cutoff = sessions.agg(
        percentile_approx(LAST_SEEN, 1 - share).cast("string")
    ).first()[0]
    return lit(cutoff).cast("timestamp_ntz")


def split_label(is_held_out: Column) -> Column:
    """Build the ``split`` column: 'validation' for held-out rows, otherwise 'fit'."""
    return when(is_held_out, VALIDATION).otherwise(FIT).alias(SPLIT)


def _fraction_to_count(total: int, share: float) -> int:
    return math.floor(total * Fraction(str(share)))


def _is_in_top_n(sessions: DataFrame, sort_key: Sequence[Column], n: int) -> Column:
    if n == 0:
        return lit(False)
    threshold = ordering.nth_largest(sessions, sort_key, n)
    return _to_struct(sort_key) >= _to_struct([lit(value) for value in threshold])


def _to_struct(columns: Sequence[Column]) -> Column:
    return struct(*[column.alias(f"part_{i}") for i, column in enumerate(columns)])
