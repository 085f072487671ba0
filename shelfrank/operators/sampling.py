"""Filtering and downsampling of user-product logs based on the pairs seen in sessions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from shelfrank.columns import PAIR
from shelfrank.functions.hashing import deterministic_uniform
from shelfrank.operators.joins import look_up

IS_SESSION_PAIR = "is_session_pair"
IS_KEPT = "is_kept"


def distinct_pairs(impressions_df: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs in the impressions, excluding null keys."""
    return impressions_df.select(*PAIR).dropna().distinct()


def filter_by_pairs(log_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Filter the log to rows whose user-product pair appears in ``pairs_df``."""
    return look_up(log_df, pairs_df, PAIR, "left_semi").select(*log_df.columns)


def mark_priority_sample(
    log_df: DataFrame, pairs_df: DataFrame, row_id_col: str, rate: float, seed: int
) -> DataFrame:
    """Flag all rows matching ``pairs_df`` as kept, and sample the rest with probability ``rate``.

    Adds ``is_session_pair`` and ``is_kept`` and drops ``row_id_col``. Sampling hashes the row ID,
    so reruns and retried tasks keep the same rows.
    """
    flagged_df = look_up(log_df, pairs_df.withColumn(IS_SESSION_PAIR, lit(True)), PAIR)
    has_priority = col(IS_SESSION_PAIR).isNotNull()
    return flagged_df.select(
        *[name for name in log_df.columns if name != row_id_col],
        has_priority.alias(IS_SESSION_PAIR),
        (has_priority | _is_sampled(row_id_col, rate, seed)).alias(IS_KEPT),
    )


def aggregate_priority_sample(
    log_df: DataFrame,
    pairs_df: DataFrame,
    row_id_col: str,
    rate: float,
    seed: int,
    totals: Mapping[str, str],
) -> DataFrame:
    """Compute ``total_rows`` and the sample's ``kept_rows`` and ``totals`` per user-product pair.

    Sampling needs no join, so both full and sampled sums are computed first, and the join to
    ``pairs_df`` only selects between them. Only aggregates are shuffled, so hot pairs cause no skew.
    """
    amounts = {"kept_rows": lit(1)} | {
        name: zeroifnull(c) for name, c in totals.items()
    }
    is_sampled = _is_sampled(row_id_col, rate, seed).cast("int")
    totals_df = log_df.groupBy(*PAIR).agg(
        *[F.sum(amount).alias(f"all_{name}") for name, amount in amounts.items()],
        *[F.sum(amount * is_sampled).alias(name) for name, amount in amounts.items()],
    )
    has_priority = col(IS_SESSION_PAIR).isNotNull()
    return totals_df.join(
        pairs_df.withColumn(IS_SESSION_PAIR, lit(True)), list(PAIR), "left"
    ).select(
        *PAIR,
        has_priority.alias(IS_SESSION_PAIR),
        col("all_kept_rows").alias("total_rows"),
        *[
            when(has_priority, col(f"all_{n}")).otherwise(col(n)).alias(n)
            for n in amounts
        ],
    )


def audit_sample(totals_df: DataFrame) -> DataFrame:
    """Summarize ``aggregate_priority_sample`` output as one row of retention counts by reason."""
    kept_rows, total_rows = (
        zeroifnull(F.sum(name)) for name in ("kept_rows", "total_rows")
    )
    priority_rows = zeroifnull(F.sum(when(col(IS_SESSION_PAIR), col("kept_rows"))))
    return totals_df.agg(
        total_rows.alias("total_rows"),
        priority_rows.alias("priority_rows"),
        (kept_rows - priority_rows).alias("sampled_rows"),
        kept_rows.alias("kept_rows"),
        zeroifnull(try_divide(100.0 * kept_rows, total_rows)).alias("kept_percent"),
    )


def _is_sampled(row_id_col: str, rate: float, seed: int) -> Column:
    if not 0 <= rate <= 1:
        raise ValueError(f"The sample rate must lie between 0 and 1, not {rate}")
    return deterministic_uniform(col(row_id_col), seed) < rate
