"""Co-locate each session's rows in blocks that a task can process with NumPy.

Regular sessions are hash-partitioned by session ID, and a block holds many complete sessions. A
long session, such as a crawler's, is split across tasks instead, and a block holds one chunk of it.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from shelfrank.operators import ordering

BLOCK_ROWS = 32_768

# Shards should be large enough to amortize task overhead and small enough to fit in memory.
MIN_SHARD_ROWS = 24_000
MAX_SHARD_ROWS = 1_000_000

Batches = Iterator[pa.RecordBatch]


class Block(NamedTuple):
    """Contiguous sessions of the given ``sizes``, or one chunk of the named ``long_session``."""

    rows: pa.Table
    sizes: np.ndarray
    long_session: str | None


def shard_count(spark: SparkSession, rows: int, min_rows: int = MIN_SHARD_ROWS) -> int:
    """Return the shard count for ``rows`` rows. Above the core count, use a multiple of it."""
    cores = spark.sparkContext.defaultParallelism
    min_shards = math.ceil(rows / MAX_SHARD_ROWS)
    if min_shards > cores:
        return cores * math.ceil(min_shards / cores)
    return max(1, min_shards, min(cores, math.ceil(rows / min_rows)))


def repartition_and_sort(
    rows: DataFrame, session_col: str, num_shards: int
) -> DataFrame:
    """Repartition and sort ``rows`` so ``iter_blocks`` can split each partition into blocks."""

    def partition_regular(sessions: DataFrame) -> DataFrame:
        return sessions.repartition(num_shards, "_session").withColumn(
            "_is_long", lit(False)
        )

    def partition_long(sessions: DataFrame) -> DataFrame:
        with_tiebreaker, sort_keys = ordering.add_tiebreaker(
            sessions, [col("_session")]
        )
        partitioned = with_tiebreaker.repartitionByRange(max(2, num_shards), *sort_keys)
        return partitioned.select(*sessions.columns, lit(True).alias("_is_long"))

    keyed = rows.withColumn("_session", col(session_col).cast("string")).drop(
        session_col
    )
    shuffled = ordering.transform_by_group_size(
        keyed, ["_session"], partition_regular, partition_long, at_most=BLOCK_ROWS
    )
    return shuffled.sortWithinPartitions(desc("_is_long"), "_session")


def iter_blocks(batches: Batches) -> Iterator[Block]:
    """Yield the blocks of one partition, which must be sorted as in ``repartition_and_sort``."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = pa.concat_tables([buffer, batch_table]) if buffer else batch_table
        while len(buffer) > BLOCK_ROWS:
            block, buffer = _split_next_block(buffer)
            yield block
    while buffer:
        block, buffer = _split_next_block(buffer)
        yield block


def _split_next_block(rows: pa.Table) -> tuple[Block, pa.Table]:
    session_ids = rows["_session"][: BLOCK_ROWS + 1].combine_chunks()
    ends = pc.run_end_encode(session_ids).run_ends.to_numpy()
    if rows["_is_long"][0].as_py():
        ends = ends[:1].clip(max=BLOCK_ROWS)
        long_session = session_ids[0].as_py()
    else:
        ends = ends[ends <= BLOCK_ROWS]
        long_session = None
    return (
        Block(rows[: ends[-1]], np.diff(ends, prepend=0), long_session),
        rows[ends[-1] :],
    )


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous runs with the given sizes."""
    return np.cumsum(sizes) - sizes


def count_per_session(sizes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Count the rows in each session where ``mask`` is true."""
    return np.add.reduceat(mask, start_offsets(sizes), dtype=np.int64)
