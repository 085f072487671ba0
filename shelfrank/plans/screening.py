"""Univariate screening jobs that identify predictive, uninformative or leaky features.

For jobs that use the fit split, ``data_dir`` may hold raw tables or saved training splits.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfrank import presets
from shelfrank.columns import LABELS, PRODUCT, SESSION
from shelfrank.operators import correlation, metrics
from shelfrank.operators.joins import look_up
from shelfrank.plans import reports
from shelfrank.plans.feature_set import with_signals
from shelfrank.plans.sessions import get_earliest_end_date, time_holdout
from shelfrank.plans.splits import Splits
from shelfrank.session import run_concurrently
from shelfrank.sources.schemas import TRAIN_SESSIONS
from shelfrank.sources.scratch import materialize
from shelfrank.sources.shop import Shop


def feature_spearman(
    spark: SparkSession, data_dir: str, top: int = reports.TOP_CORRELATIONS
) -> DataFrame:
    """Return the top features by absolute Spearman correlation with clicks and with orders."""
    return reports.top_correlations(
        Splits.open(spark, data_dir, with_products=False), top
    )


def approx_feature_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the absolute Spearman correlation of every feature-label pair to within 0.004."""
    splits = Splits.open(spark, data_dir, with_products=False)
    return correlation.approximate_spearman(splits.fit, splits.features, LABELS)


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean session AUC for clicks and orders, using each feature alone as the score."""
    splits = Splits.open(spark, data_dir, with_products=False)
    return _compute_feature_aucs(splits.fit, splits.features, "mean_auc")


def signal_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage inflates each product rate's session AUC on the holdout.

    Signals aggregate their full log, including the clicks they are meant to predict. The report
    compares the resulting ``whole_log_auc`` with ``earlier_log_auc``, which uses only log dates
    before the holdout and reflects expected production performance. Missing rates default to 0.
    """
    holdout_df = time_holdout(spark, data_dir)
    shop = Shop(spark, data_dir)
    impressions_df = look_up(
        shop.read(TRAIN_SESSIONS), holdout_df, [SESSION], "left_semi"
    )
    signals = [signal for signal in presets.SIGNALS if PRODUCT in signal.keys]
    rate_cols = [name for signal in signals for name in signal.rates]

    def compute_rate_aucs(source: Shop, name: str) -> DataFrame:
        rates_df = with_signals(impressions_df, source, signals).select(
            SESSION, *LABELS, *rate_cols
        )
        return _compute_feature_aucs(
            materialize(rates_df.fillna(0), "rates"), rate_cols, name
        )

    pre_holdout_shop = Shop(
        spark, data_dir, logs_before=get_earliest_end_date(holdout_df)
    )
    tasks = [
        partial(compute_rate_aucs, shop, "whole_log_auc"),
        partial(compute_rate_aucs, pre_holdout_shop, "earlier_log_auc"),
    ]
    full_log_auc_df, pre_holdout_auc_df = run_concurrently(spark, tasks)
    return full_log_auc_df.join(
        pre_holdout_auc_df, ["label", "feature", "session_count"]
    )


def _compute_feature_aucs(
    rows: DataFrame, features: Sequence[str], name: str
) -> DataFrame:
    return metrics.compute_mean_metrics(rows, features, presets.MAIN_LABELS).select(
        metrics.LABEL,
        col(metrics.SCORER).alias("feature"),
        col("mean_auc").alias(name),
        col("auc_sessions").alias("session_count"),
    )


JOBS = (
    feature_spearman,
    approx_feature_spearman,
    single_feature_auc,
    signal_leakage_report,
)
