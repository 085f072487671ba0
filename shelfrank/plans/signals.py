"""Jobs that aggregate behaviour logs into click-through and conversion rates.

Unless stated otherwise, jobs aggregate the full log with no time filter. Null counters are treated
as 0, null keys form their own group, and rates are computed as ``a / (b + 1e-6)`` without clipping.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from shelfrank import presets
from shelfrank.columns import (
    HOUR,
    LABELS,
    OBJECTIVES,
    PRODUCT,
    SESSION,
    SIDE,
    SIDES,
    TERM,
    USER,
)
from shelfrank.operators.joins import union_by_name
from shelfrank.operators.point_in_time import with_signals_as_of
from shelfrank.operators.sampling import distinct_pairs
from shelfrank.operators.signals import Signal, roll_up_export
from shelfrank.plans.feature_set import available_signals
from shelfrank.plans.sessions import get_earliest_end_date, time_holdout
from shelfrank.session import run_concurrently, create_local_dataframe
from shelfrank.sources import files
from shelfrank.sources.keyed_table import AGE, KeyedTable
from shelfrank.sources.scratch import materialize
from shelfrank.sources.shop import SESSION_TABLES, Shop
from shelfrank.sources.sinks import JobOutput

_STACKED_SCHEMA = (
    f"signal_name string, {USER} string, {PRODUCT} string, {TERM} string, "
    "numerator bigint, denominator bigint, rate double"
)


def content_search_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search impressions, clicks and click-through rate per product."""
    return build_signal_table(Shop(spark, data_dir), presets.CONTENT_SEARCH)


def content_sitewide_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sitewide clicks, orders and conversion rate per product."""
    return build_signal_table(Shop(spark, data_dir), presets.CONTENT_SITEWIDE)


def term_content_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and click-through rate per product and search term."""
    return build_signal_table(Shop(spark, data_dir), presets.TERM_CONTENT)


def user_sitewide_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sitewide clicks, orders and conversion rate per user."""
    return build_signal_table(Shop(spark, data_dir), presets.USER_SITEWIDE)


def user_search_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search totals, click-through rate and a search history flag per user."""
    return build_signal_table(Shop(spark, data_dir), presets.USER_SEARCH)


def user_term_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and click-through rate per user and search term."""
    return build_signal_table(Shop(spark, data_dir), presets.USER_TERM)


def term_search_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, clicks and click-through rate per search term."""
    return build_signal_table(Shop(spark, data_dir), presets.TERM_SEARCH)


def user_content_search_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search history for the user-product pairs that appear in a session."""
    return build_signal_table(Shop(spark, data_dir), presets.USER_CONTENT_SEARCH)


def user_content_sitewide_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, orders, cart additions, favourites and their ratios per user and product."""
    return build_signal_table(Shop(spark, data_dir), presets.USER_CONTENT_SITEWIDE)


def build_signal_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table for every signal with a non-empty log, overwriting existing output.

    Returns the union of each table's keys, main rate, numerator and denominator. If a skipped
    signal has a table from an earlier run, it is truncated so consumers do not read stale rates.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, output_dir)

    def write_signal(signal: Signal) -> DataFrame:
        rate, (numerator, denominator) = next(iter(signal.rates.items()))
        return output.write_table(signal.name, build_signal_table(shop, signal)).select(
            lit(signal.name).alias("signal_name"),
            *signal.keys,
            col(numerator).alias("numerator"),
            col(denominator).alias("denominator"),
            col(rate).alias("rate"),
        )

    available = available_signals(shop)
    existing_tables = files.list_names(spark, output.folder)
    signals_to_write = [
        signal
        for signal in presets.SIGNALS
        if signal in available or signal.name in existing_tables
    ]
    signal_dfs = run_concurrently(
        spark, [partial(write_signal, signal) for signal in signals_to_write]
    )
    return union_by_name(
        [create_local_dataframe(spark, [], _STACKED_SCHEMA), *signal_dfs]
    )


def term_content_signals_before_holdout(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute product-term rates from logs before ``cutoff_date``, the first holdout session date.

    Unlike the default signals, these exclude the validation period to avoid inflating metrics.
    """
    cutoff = get_earliest_end_date(time_holdout(spark, data_dir))
    signal = presets.TERM_CONTENT
    pre_holdout_df = build_signal_table(
        Shop(spark, data_dir, logs_before=cutoff), signal
    )
    cutoff_date = lit(str(cutoff)).cast("date").alias("cutoff_date")
    return pre_holdout_df.select(*signal.keys, cutoff_date, *signal.value_columns)


def build_point_in_time_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every impression with its point-in-time behaviour features.

    To prevent leakage, only log rows from earlier hours (or earlier days, for daily logs) are used.
    A feature is null if no rows qualify. The training table also includes the labels. Returns the
    union of the training and test tables, with a ``side`` column.
    """
    shop = Shop(spark, data_dir)
    output = JobOutput(spark, output_dir)
    features_df = with_point_in_time_signals(shop.impressions(with_row_id=True), shop)
    columns = [SESSION, USER, PRODUCT, TERM, HOUR, *presets.LOG_FEATURES]
    projected_df = features_df.select(SIDE, *columns, *LABELS)
    materialized_df = materialize(
        projected_df, "point-in-time", [SIDE], compression="zstd"
    )

    def write_side(side: str) -> DataFrame:
        labels = [name for name in LABELS if name in SESSION_TABLES[side].columns]
        side_df = materialized_df.filter(col(SIDE) == side).select(*columns, *labels)
        return output.write_table(f"{side}_signals", side_df).select(
            lit(side).alias(SIDE), *columns
        )

    return union_by_name(
        run_concurrently(spark, [partial(write_side, side) for side in SIDES])
    )


def with_point_in_time_signals(impressions: DataFrame, shop: Shop) -> DataFrame:
    """Add the model's behaviour features, using only log rows that precede each impression."""
    required_cols = set(presets.LOG_FEATURES)
    signals = [
        signal
        for signal in presets.SIGNALS
        if not required_cols.isdisjoint(signal.value_columns)
    ]
    shop.open(signal.log for signal in signals)
    return with_signals_as_of(impressions, signals, [shop.read(s.log) for s in signals])


def build_signal_table(shop: Shop, signal: Signal) -> DataFrame:
    """Aggregate a signal's source log into its signal table."""
    signal_df = signal.roll_up(shop.read(signal.log))
    if not signal.session_pairs_only:
        return signal_df
    # Both sides have one row per pair and are co-partitioned, so this join adds no shuffle.
    return signal_df.join(
        distinct_pairs(shop.impressions()), list(signal.keys), "left_semi"
    )


def pair_signals_from_export(export: DataFrame) -> DataFrame:
    """Compute user-product signals from an export with non-standard or missing counter columns.

    Each counter is identified by the first of 'click', 'order', 'cart' and 'fav' found in its name.
    Two matches for the same keyword raise an error. Ratios with a missing counter are omitted.
    """
    return roll_up_export(export, presets.USER_CONTENT_SITEWIDE, OBJECTIVES)


def merge_log_delivery(
    delivery: DataFrame, name: str, table_dir: str, signal: Signal = presets.USER_TERM
) -> DataFrame:
    """Upsert a log batch into the signal table in ``table_dir`` without re-aggregating history.

    Only keys in the batch are written. The merge is idempotent per batch ``name``, and an
    interrupted merge leaves the existing table intact. Returns the merged table, where
    ``merge_action`` records the effect of the latest merge on each key: 'inserted', 'updated' or
    'unchanged'.
    """
    # The latest part may span several batches, in which case its stored actions distinguish them.
    is_latest = col(AGE) == 0
    stored_action = col("merge_action")
    in_latest_batch = bool_or(is_latest & (stored_action != "unchanged"))
    is_existing_key = bool_or(~is_latest | (stored_action != "inserted"))
    action = when(~is_existing_key, "inserted").when(in_latest_batch, "updated")

    def merge_parts(parts_df: DataFrame) -> DataFrame:
        merged_df = signal.merge(
            parts_df, action.otherwise("unchanged").alias("merge_action")
        )
        return merged_df.select(*signal.keys, *signal.value_columns, "merge_action")

    totals_df = signal.roll_up(delivery).withColumn("merge_action", lit("inserted"))
    table = KeyedTable(delivery.sparkSession, table_dir, totals_df.schema, merge_parts)
    table.upsert(totals_df, name)
    return table.read()


JOBS = (
    content_search_signals,
    content_sitewide_signals,
    term_content_signals,
    user_sitewide_signals,
    user_search_signals,
    user_term_signals,
    term_search_signals,
    user_content_search_signals,
    user_content_sitewide_signals,
    build_signal_tables,
    term_content_signals_before_holdout,
    build_point_in_time_signals,
    pair_signals_from_export,
    merge_log_delivery,
)
