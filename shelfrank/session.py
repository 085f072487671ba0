"""Spark session setup and utilities."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when all lookup partitions fit, to avoid sorting the impressions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Running totals never expire, so their state must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The feature plan alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Python workers retain freed memory for the next block to avoid repeated page faults.
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(2**28),
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(2**25),
}

# In local mode tables are small, so per-task overhead dominates.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix"),
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    The library also works in any other session. ``master`` defaults to the launcher's setting.
    """
    defaults = RECOMMENDED_SETTINGS | ({"spark.master": master} if master else {})
    if master and is_local(master):
        defaults |= LOCAL_SETTINGS
    builder = SparkSession.builder.appName("shelfrank")
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in the driver."""
    return master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], Any]],
    max_workers: int | None = None,
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        inherit_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_session(task)) for task in tasks
        ]
        return [future.result() for future in futures]


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about ``size`` bytes.

    Applies only to this thread's jobs. A size configured on the session takes precedence.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = sc.getLocalProperty(conf_key)
    sc.setLocalProperty(conf_key, str(size))
    try:
        yield
    finally:
        sc.setLocalProperty(conf_key, previous_value)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance a scan with too few file splits, which could otherwise limit join parallelism.

    Partitioning by ``keys`` avoids the sort that round-robin partitioning adds to the scan tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.hint("rebalance", *keys) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation for a report or model, which Spark reads without Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
