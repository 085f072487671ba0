"""Measure feature distribution drift between training data and later data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, isnotnull, try_divide, when

from shelfrank.operators import ordering
from shelfrank.session import create_local_dataframe
from shelfrank.sources.scratch import materialize


def compare_distributions(
    df: DataFrame, features: Sequence[str], is_train: Column
) -> DataFrame:
    """Return ``train_values``, ``test_values``, ``ks_distance`` and ``outside_values`` per feature.

    Nulls are ignored, and the last two metrics are null if either split has no values. Values are
    pre-aggregated before the shuffle, and high-cardinality features are ranked in slices.
    """
    train, test = col("train"), col("test")
    counts = materialize(
        df.select(
            is_train.alias("_is_train"),
            *[col(name).cast("double") for name in features]
        )
        .unpivot("_is_train", list(features), "feature", "value")
        .filter(isnotnull("value"))
        .groupBy("feature", "value")
        .agg(
            count_if("_is_train").alias("train"),
            count_if(~col("_is_train")).alias("test"),
        ),
        "value-counts",
    )
    amounts = {"train_below": train, "test_below": test}
    strategies = (
        partial(strategy, keys=["feature"], order=[col("value")], amounts=amounts)
        for strategy in (ordering.totals_before, ordering.sliced_totals_before)
    )
    sizes = {"train_values": F.sum(train), "test_values": F.sum(test)}
    totals = counts.groupBy("feature").agg(
        *[size.alias(name) for name, size in sizes.items()]
    )

    train_cumsum = col("train_below") + train
    test_cumsum = col("test_below") + test
    cdf_diff = try_divide(train_cumsum, "train_values") - try_divide(
        test_cumsum, "test_values"
    )
    is_out_of_range = (train_cumsum == 0) | (col("train_below") == col("train_values"))
    n_out_of_range = when(cdf_diff.isNotNull(), test * is_out_of_range.cast("int"))
    metrics_df = (
        ordering.transform_by_group_size(counts, ["feature"], *strategies)
        .join(broadcast(totals), "feature")
        .groupBy("feature", *sizes)
        .agg(
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
            F.sum(n_out_of_range).alias("outside_values"),
        )
    )
    features_df = create_local_dataframe(
        df.sparkSession, zip(features), "feature string"
    )
    return features_df.join(metrics_df, "feature", "left").fillna(0, list(sizes))
