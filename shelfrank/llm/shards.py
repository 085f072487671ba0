"""Corpus processing in shards of bounded size, with counts aggregated across all shards.

Joining every n-gram of every document to its corpus count would shuffle several rows per word, and
send all rows of a hot n-gram to one task. Instead, each shard pre-aggregates its counts and sends
each distinct key once, packed with adjacent keys, to the bucket that owns the key. The bucket
returns the totals in the same order, so the keys need not be shuffled back. With very many shards,
tree aggregation ensures that no task receives data from more than a fixed number of senders.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from shelfrank.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack
from shelfrank.operators.ordering import get_partition_count
from shelfrank.shipping import ship_package

# Used to estimate word counts; tasks still fit in memory if words are several times shorter.
BYTES_PER_WORD = 6
KEYS_PER_BUCKET = 1 << 20
TEAM_SIZE = 4_096
# Buckets are hash-partitioned, so several per task are needed to avoid idle tasks.
_BUCKETS_PER_TASK = 4
_BYTES_PER_ROW = 64


class DocumentShards:
    """Documents hash-partitioned by id into shards of about ``shard_bytes`` of text.

    Hashing spreads duplicates and documents from the same source evenly. All passes over the shards
    within one query reuse the same shuffle and see rows in the same order: by id, nulls last.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int):
        ship_package(docs.sparkSession)
        n_rows, text_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
        self.text_bytes = text_bytes or 0
        self.count = 1 + (self.text_bytes + n_rows * _BYTES_PER_ROW) // shard_bytes
        doc_id = col("doc_id").cast("long")
        shard = self.holding(coalesce(doc_id, xxhash64("text")))
        self._rows = docs.select(shard, doc_id, col("text").cast("string")).repartition(
            "shard"
        )

    def holding(self, doc_id: Column) -> Column:
        """Return the shard that ``doc_id`` is assigned to."""
        return pmod(xxhash64(doc_id), lit(self.count)).alias("shard")

    def pool(self, n_keys: int, spare_bits: int | None) -> "CountPool":
        """Create a ``CountPool`` for these shards, with enough buckets to keep all tasks busy."""
        min_buckets = _BUCKETS_PER_TASK * get_partition_count(self._rows.sparkSession)
        return CountPool(n_keys, spare_bits, self.count, min_buckets)

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func(shard, docs)`` to each shard and return the combined rows."""
        by_shard = self._rows.groupBy("shard")
        return by_shard.applyInArrow(
            lambda key, docs: func(key[0].as_py(), _sort_documents(docs)), schema
        )

    def apply_with(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``side_input`` and apply ``func(shard, docs, side_rows)`` to each shard."""
        cogrouped = self._rows.groupBy("shard").cogroup(side_input.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda key, docs, side_rows: func(
                key[0].as_py(), _sort_documents(docs), side_rows
            ),
            schema,
        )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


class CountPool:
    """Sums counts of about ``n_keys`` hashed keys across shards and returns the totals to each.

    Hashes are truncated to ``spare_bits`` more bits than are needed to index the keys. At any
    corpus size, about one key in ``2 ** spare_bits`` therefore collides with another, and totals
    are never underestimated. With ``spare_bits=None``, hashes keep 63 bits.

    More than ``TEAM_SIZE`` shards use tree aggregation: each group of shards (a ``team``) sums its
    counts in a few wide buckets, queries the next level's narrower buckets as if it were a single
    shard, and distributes the totals back to its members.
    """

    REQUESTS = "shard long, bucket long, gaps binary, counts binary"
    _ANSWERS = "shard long, bucket long, totals binary"

    def __init__(
        self,
        n_keys: int,
        spare_bits: int | None,
        n_shards: int = 1,
        min_buckets: int = 1,
    ):
        self._bits = (
            63 if spare_bits is None else min(63, n_keys.bit_length() + spare_bits)
        )
        n_groups = [-(-n_shards // TEAM_SIZE)]
        while n_groups[0] > 1:
            n_groups.insert(0, -(-n_groups[0] // TEAM_SIZE))
        n_buckets = max(min_buckets, 1 + n_keys // KEYS_PER_BUCKET)
        self._widths = [((1 << self._bits) - 1) // n_buckets + 1]
        for n_parents, n_children in pairwise(n_groups):
            self._widths.insert(0, self._widths[0] * (n_children // n_parents))

    def request(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build a shard's ``REQUESTS`` rows. ``counts`` has shape (n_hashes, n_counters)."""
        order = np.argsort(hashes, kind="stable")
        return self._requests(0, shard, hashes[order] >> 64 - self._bits, counts[order])

    def answer(self, requests: DataFrame, level: int = 0) -> DataFrame:
        """Aggregate the counts and return one row of totals per request row."""
        if level == len(self._widths) - 1:
            return requests.groupBy("bucket").applyInArrow(
                _answer_bucket, self._ANSWERS
            )

        def build_parent_requests(
            key: tuple[pa.Scalar, ...], rows: pa.Table
        ) -> pa.Table:
            (group_id, bucket_id), bucket = (
                part.as_py() for part in key
            ), _CountBucket(rows)
            order = np.argsort(bucket.keys)
            keys = bucket.keys[order] + bucket_id * self._widths[level]
            return self._requests(level + 1, group_id, keys, bucket.sums[order])

        with_group = requests.withColumn("team", expr(f"shard div {TEAM_SIZE}"))
        grouped_requests = with_group.repartition("team", "bucket").groupBy(
            "team", "bucket"
        )
        replies = self.answer(
            grouped_requests.applyInArrow(build_parent_requests, self.REQUESTS),
            level + 1,
        )
        source_bucket = expr(
            f"bucket div {self._widths[level] // self._widths[level + 1]}"
        )
        grouped_replies = replies.withColumn("wider", source_bucket).groupBy(
            "shard", "wider"
        )
        return grouped_requests.cogroup(grouped_replies).applyInArrow(
            _distribute_totals, self._ANSWERS
        )

    @staticmethod
    def totals(
        hashes: np.ndarray, replies: pa.Table, n_counters: int = 1
    ) -> np.ndarray:
        """Decode the corpus totals for a shard's requested hashes, in the shape of its counts."""
        values, _ = unpack(replies.sort_by("bucket")["totals"])
        totals = np.empty((len(hashes), n_counters), np.int64)
        totals[np.argsort(hashes, kind="stable")] = values.reshape(-1, n_counters)
        return totals

    def _requests(
        self, level: int, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        keys = keys.astype(np.uint64, copy=False)
        buckets, relative_keys = np.divmod(
            keys, np.uint64(min(self._widths[level], 1 << 63))
        )
        offsets = run_offsets(buckets)
        starts = offsets[:-1]
        deltas = np.diff(keys, prepend=keys[:1])
        deltas[starts] = relative_keys[starts]
        return pa.table(
            {
                "shard": np.full(len(starts), sender),
                "bucket": buckets[starts].astype(np.int64),
                "gaps": pack(deltas, offsets),
                "counts": pack(counts.ravel(), offsets * counts.shape[1]),
            }
        )


class _CountBucket:
    """A bucket's distinct requested ``keys``, relative to its lower bound, and their ``sums``."""

    def __init__(self, requests: pa.Table):
        self._senders = requests.select(["shard", "bucket"])
        deltas, self._offsets = unpack(requests["gaps"])
        counts = unpack(requests["counts"])[0].reshape(len(deltas), -1)
        prefix_sums = lengths_to_offsets(deltas)
        relative_keys = prefix_sums[1:] - np.repeat(
            prefix_sums[self._offsets[:-1]], np.diff(self._offsets)
        )
        encoded = pa.array(relative_keys).dictionary_encode()
        self.keys = encoded.dictionary.to_numpy()
        self._slots = encoded.indices.to_numpy()
        self.sums = np.column_stack(
            [np.bincount(self._slots, counter) for counter in counts.T]
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one reply per request, containing the rows of ``totals`` for its keys."""
        packed = pack(totals[self._slots].ravel(), self._offsets * totals.shape[1])
        return self._senders.append_column("totals", packed)


def _answer_bucket(requests: pa.Table) -> pa.Table:
    bucket = _CountBucket(requests)
    return bucket.answers(bucket.sums)


def _distribute_totals(requests: pa.Table, replies: pa.Table) -> pa.Table:
    bucket = _CountBucket(requests)
    return bucket.answers(CountPool.totals(bucket.keys, replies, bucket.sums.shape[1]))
