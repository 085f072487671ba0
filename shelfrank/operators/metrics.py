"""Per-session ranking metrics for binary labels: NDCG@k and ROC AUC.

Both metrics are computed from the row and positive counts at each distinct score, plus the
cumulative counts at higher scores. This avoids tie-breaking and pairwise comparisons. Multiple
scorers and labels are evaluated together after a single shuffle of the input.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    posexplode,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfrank.columns import SESSION
from shelfrank.functions.literals import collection_literal
from shelfrank.operators import ordering
from shelfrank.operators.joins import union_by_name
from shelfrank.session import create_local_dataframe

SCORER = "scorer"
LABEL = "label"
NDCG_DEPTH = 10

# Fractions are summed in fixed point so that the result does not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-50


def compute_session_metrics(
    df: DataFrame,
    score_cols: Sequence[str],
    label_cols: Sequence[str],
    keys: Sequence[str] = (SESSION,),
    k: int = NDCG_DEPTH,
) -> DataFrame:
    """Compute ranking metrics for each session (``keys``), ``scorer`` and ``label``.

    Returns ``impressions``, ``positives``, ``ndcg`` (null unless the session has at least two rows
    and a positive) and ``auc`` (null unless it has both classes). Gain is averaged over tied rows,
    and a tied pair counts as 0.5. Null labels are treated as 0.
    """
    group_cols = [*keys, SCORER]
    hit_cols = [f"_hits_{i}" for i in range(len(label_cols))]
    amounts = {f"{name}_before": col(name) for name in ["_rows", *hit_cols]}
    score_desc = [desc("_score")]

    def count_by_score(sessions_df: DataFrame) -> DataFrame:
        scores = posexplode(array(*score_cols)).alias(SCORER, "_score")
        positives = [
            count_if(col(label) > 0).alias(name)
            for name, label in zip(hit_cols, label_cols)
        ]
        return (
            sessions_df.select(*keys, *label_cols, scores)
            .groupBy(*group_cols, "_score")
            .agg(count("*").alias("_rows"), *positives)
        )

    def evaluate(cumulative_df: DataFrame) -> DataFrame:
        metrics = array(
            *[
                _aggregate_label_metrics(label, name, k)
                for label, name in zip(label_cols, hit_cols)
            ]
        )
        scorer = collection_literal(list(score_cols), "array<string>")[
            col(SCORER)
        ].alias(SCORER)
        metrics_df = cumulative_df.groupBy(*group_cols).agg(metrics.alias("_verdicts"))
        return metrics_df.select(*keys, scorer, inline("_verdicts"))

    def evaluate_small_sessions(sessions_df: DataFrame) -> DataFrame:
        # Set the partition count: rows are exploded after the shuffle, so its size understates the work.
        counts_df = count_by_score(
            sessions_df.repartition(
                ordering.get_partition_count(df.sparkSession), *keys
            )
        )
        return evaluate(
            ordering.totals_before(counts_df, group_cols, score_desc, amounts)
        )

    def evaluate_large_sessions(sessions_df: DataFrame) -> DataFrame:
        return evaluate(
            ordering.sliced_totals_before(
                count_by_score(sessions_df), group_cols, score_desc, amounts
            )
        )

    return ordering.transform_by_group_size(
        df, keys, evaluate_small_sessions, evaluate_large_sessions
    )


def mean_over_sessions(metric: Column) -> Column:
    """Build an aggregate for the unweighted mean of non-null session metrics, or 0 if there are none."""
    fixed_point_sum = F.sum(_to_fixed_point(metric).cast("decimal(20, 0)")).cast(
        "double"
    )
    return zeroifnull(try_divide(fixed_point_sum, count(metric)) * _FIXED_POINT_UNIT)


def compute_mean_metrics(
    df: DataFrame, score_cols: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Compute mean NDCG@10, mean AUC and eligible session counts per ``label`` and ``scorer``."""
    combinations = [(label, scorer) for label in label_cols for scorer in score_cols]
    placeholder_df = create_local_dataframe(
        df.sparkSession, combinations, f"{LABEL} string, {SCORER} string"
    )
    return (
        union_by_name(
            [compute_session_metrics(df, score_cols, label_cols), placeholder_df]
        )
        .groupBy(LABEL, SCORER)
        .agg(
            mean_over_sessions(col("ndcg")).alias("mean_ndcg"),
            count("ndcg").alias("ndcg_sessions"),
            mean_over_sessions(col("auc")).alias("mean_auc"),
            count("auc").alias("auc_sessions"),
        )
    )


def cumulative_discounts(k: int) -> list[float]:
    """Return the ideal DCG for each number of positives from 0 to ``k``."""
    return list(
        accumulate((1 / math.log2(position + 2) for position in range(k)), initial=0.0)
    )


def _aggregate_label_metrics(label: str, hit_col: str, k: int) -> Column:
    """Aggregate a session's per-score counts into a struct of totals and metrics for one label."""
    row_count = col("_rows")
    rows_before = col("_rows_before")
    positives = col(hit_col)
    positives_before = col(f"{hit_col}_before")
    discount_sums = collection_literal(cumulative_discounts(k), "array<double>")

    def discount_up_to(position: Column) -> Column:
        return discount_sums[least(position, lit(k)).cast("int")]

    gain = (
        positives
        / row_count
        * (discount_up_to(rows_before + row_count) - discount_up_to(rows_before))
    )
    concordant_pairs = (row_count - positives) * (positives_before + positives / 2)
    total_rows = F.sum(row_count)
    total_positives = F.sum(positives)
    ndcg = try_divide(
        F.sum(_to_fixed_point(gain)), _to_fixed_point(discount_up_to(total_positives))
    )
    total_pairs = total_positives.cast("double") * (total_rows - total_positives)
    return struct(
        lit(label).alias(LABEL),
        total_rows.alias("impressions"),
        total_positives.alias("positives"),
        when((total_rows > 1) & (total_positives > 0), least(ndcg, lit(1.0))).alias(
            "ndcg"
        ),
        try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
    )


def _to_fixed_point(fraction: Column) -> Column:
    return rint(fraction / _FIXED_POINT_UNIT).cast("bigint")
