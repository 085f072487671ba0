"""Streaming aggregations over logs and sessions.

Per-product and per-session totals are kept in Spark's state store, and only updated rows are
written. User-product pairs have far higher cardinality, so their totals are kept only in the output
table and each micro-batch is merged into it.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank import presets
from shelfrank.columns import LAST_SEEN, PAIR, SESSION
from shelfrank.operators.holdout import summarize_sessions
from shelfrank.operators.sampling import distinct_pairs
from shelfrank.operators.signals import Signal
from shelfrank.session import create_local_dataframe
from shelfrank.sources.keyed_table import KeyedTable, keep_latest
from shelfrank.sources.schemas import TEST_SESSIONS, TRAIN_SESSIONS
from shelfrank.sources.shop import Shop
from shelfrank.streaming.arrivals import (
    FILES_PER_BATCH,
    read_file_stream,
    run,
    upsert_batches,
)
from shelfrank.streaming.static_tables import StaticTables


def stream_content_search_signals(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each product's search totals and click-through rate."""
    signal = presets.CONTENT_SEARCH
    log_df = read_file_stream(spark, arrivals_dir, signal.log, files_per_batch)
    table = open_signal_table(spark, output_dir, signal)
    run(upsert_batches(signal.roll_up(log_df), table), output_dir, every)
    return table.read()


def stream_session_summary(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain each training session's row count and latest timestamp for the next holdout split."""
    impressions = read_file_stream(spark, arrivals_dir, TRAIN_SESSIONS, files_per_batch)
    table = open_sessions_table(spark, output_dir)
    run(upsert_batches(summarize_sessions(impressions), table), output_dir, every)
    return table.read()


def stream_pair_sitewide_upsert(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming user-product activity: insert new pairs and increment existing totals."""
    signal = presets.USER_CONTENT_SITEWIDE
    log_df = read_file_stream(spark, arrivals_dir, signal.log, files_per_batch)
    table = open_signal_table(spark, output_dir, signal)
    run(upsert_batches(log_df, table, signal.roll_up), output_dir, every)
    return table.read()


def stream_session_pair_signals(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update search totals for only the user-product pairs in the shop's sessions.

    Each micro-batch is aggregated before the join, reducing hot keys from crawlers to one row each.
    The pairs are stored sorted by user and rebuilt only if the sessions have changed since the last
    run. Each micro-batch reads only the files that can contain its keys.
    """
    signal = presets.USER_CONTENT_SEARCH
    shop = Shop(spark, data_dir)
    version = shop.version_of([TRAIN_SESSIONS, TEST_SESSIONS])
    pairs = {PAIR: distinct_pairs(shop.impressions())}
    static_tables = StaticTables(spark, output_dir, version, lambda: pairs)
    log_df = read_file_stream(spark, arrivals_dir, signal.log, files_per_batch)
    table = open_signal_table(spark, output_dir, signal)

    def compute_updates(batch_df: DataFrame) -> DataFrame:
        # Unlike a semi join, an inner join lets Spark broadcast the batch when it is small.
        return signal.roll_up(batch_df).join(
            static_tables.parts_for(batch_df)[PAIR], list(PAIR)
        )

    run(upsert_batches(log_df, table, compute_updates), output_dir, every)
    return table.read()


def open_signal_table(
    spark: SparkSession, output_dir: str, signal: Signal
) -> KeyedTable:
    """Open the table for ``signal`` in ``output_dir``. Safe to read while the job runs."""
    schema = signal.roll_up(create_local_dataframe(spark, [], signal.log.ddl)).schema
    merge = signal.merge if signal.keys == PAIR else keep_latest(signal.keys)
    return KeyedTable(spark, f"{output_dir}/{signal.name}", schema, merge)


def open_sessions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the session summary table in ``output_dir``. Safe to read while the job runs."""
    schema = f"{SESSION} string, impressions bigint, {LAST_SEEN} timestamp_ntz"
    return KeyedTable(
        spark, f"{output_dir}/session_summary", schema, keep_latest([SESSION])
    )


JOBS = (
    stream_content_search_signals,
    stream_session_summary,
    stream_pair_sitewide_upsert,
    stream_session_pair_signals,
)
