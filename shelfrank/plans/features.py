"""Jobs that build the model's feature tables and report feature statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shelfrank import presets
from shelfrank.columns import (
    LABELS,
    OBJECTIVE_LABELS,
    PRODUCT,
    SESSION,
    SIDE,
    SIDES,
    SPLIT,
    TRAIN,
)
from shelfrank.functions.literals import collection_literal
from shelfrank.operators import drift, quantiles
from shelfrank.operators.joins import union_by_name
from shelfrank.plans.feature_set import FeatureSet, build_shop_features
from shelfrank.plans.recipe import FILL_VALUES
from shelfrank.plans.splits import Splits, split_features
from shelfrank.ranking.training_set import MAX_BINS
from shelfrank.session import run_concurrently, create_local_dataframe
from shelfrank.sources.shop import Shop
from shelfrank.sources.sinks import JobOutput


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    literal_terms: bool = False,
) -> DataFrame:
    """Write the imputed training and test features, along with their fill values.

    There is one row per impression and same-day price update, and at least one per impression.
    Features from missing or empty logs are omitted. Returns the union of both feature tables with
    a ``side`` column.
    """
    features = FeatureSet(Shop(spark, data_dir), literal_terms=literal_terms)
    output = JobOutput(spark, output_dir)
    columns = [SESSION, PRODUCT, *features.names]
    tables = {
        "train_features": features.train.select(*columns, *LABELS),
        "test_features": features.test.select(*columns),
        FILL_VALUES: features.recipe.table(spark),
    }
    writes = [
        partial(output.write_table, *table, compression="zstd")
        for table in tables.items()
    ]
    written_dfs = run_concurrently(spark, writes)
    return union_by_name(
        df.select(lit(side).alias(SIDE), "*") for side, df in zip(SIDES, written_dfs)
    )


def write_training_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_by: str | None = None,
    literal_terms: bool = False,
    logs_before: str | None = None,
) -> DataFrame:
    """Split the training features by session and write the fit and validation tables.

    Training, tuning and screening jobs can use ``output_dir`` as their ``data_dir`` to skip feature
    computation. ``logs_before`` is a cutoff date that excludes later log rows from the signals.
    Returns each session's split, row count and number of positives per objective.
    """
    shop = Shop(spark, data_dir, logs_before=logs_before, may_lack_times=True)
    features, splits = split_features(shop, [TRAIN], holdout_by, literal_terms)
    output = JobOutput(spark, output_dir)
    output.write_table(FILL_VALUES, features.recipe.table(spark))
    positives = [
        F.sum(label).alias(f"{name}_rows") for name, label in OBJECTIVE_LABELS.items()
    ]
    sessions = splits.write(output).rows.groupBy(SESSION, SPLIT)
    return sessions.agg(count("*").alias("group_size"), *positives)


def train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact training median and non-null count of each median-imputed feature."""
    features = FeatureSet(Shop(spark, data_dir), [TRAIN], presets.MEDIAN_FILLED)
    medians = quantiles.exact_medians(features.raw, features.names)
    rows = [(name, *median) for name, median in medians.items()]
    return create_local_dataframe(
        spark, rows, "feature string, value_count bigint, median_value double"
    )


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``train_medians`` within 0.02% rank error, in one pass without materializing."""
    df = build_shop_features(Shop(spark, data_dir), [TRAIN], presets.MEDIAN_FILLED)
    available_features = [name for name in presets.MEDIAN_FILLED if name in df.columns]
    return quantiles.approximate_medians(df, available_features)


def feature_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of imputed rows and the fill value for each side and feature."""
    features = FeatureSet(Shop(spark, data_dir), with_products=False)
    non_null_counts = [count(name).alias(name) for name in features.names]
    fill_values = collection_literal(
        features.imputer.fill_values, "map<string, double>"
    )
    return (
        union_by_name(
            [features.raw, create_local_dataframe(spark, zip(SIDES), f"{SIDE} string")]
        )
        .groupBy(SIDE)
        .agg(count(SESSION).alias("row_count"), *non_null_counts)
        .unpivot([SIDE, "row_count"], features.names, "feature", "known")
        .withColumn("filled_rows", col("row_count") - col("known"))
        .withColumn("fill_value", fill_values[col("feature")])
        .select(SIDE, "feature", "row_count", "filled_rows", "fill_value")
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and test sessions, before imputation.

    Reports the exact Kolmogorov-Smirnov distance and the number of test values outside the
    training range. Z-scores are rounded to four decimals for the comparison.
    """
    features = FeatureSet(Shop(spark, data_dir), with_products=False)
    df = features.raw.withColumns(
        {name: F.round(name, 4) for name in presets.SESSION_ZSCORES}
    )
    return drift.compare_distributions(df, features.names, col(SIDE) == TRAIN)


def feature_quantile_bins(
    spark: SparkSession, data_dir: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Return the quantile bins that training uses for each feature of the fit split."""
    splits = Splits.open(spark, data_dir)
    rows = [
        (name, bin_no, bucket.low, bucket.high, bucket.rows)
        for name, bins in quantiles.quantile_bins(
            splits.fit, splits.features, max_bins
        ).items()
        for bin_no, bucket in enumerate(bins, 1)
    ]
    schema = "feature string, bin_no int, min_value double, max_value double, row_count bigint"
    return create_local_dataframe(spark, rows, schema)


JOBS = (
    build_feature_tables,
    write_training_splits,
    train_medians,
    approx_train_medians,
    feature_fill_report,
    feature_drift_report,
    feature_quantile_bins,
)
