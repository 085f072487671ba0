"""Tree aggregation of the partial arrays that tasks compute from their partitions.

Each task combines its arrays map-side and emits one row per key. No downstream task receives a key
from more than ``FAN_IN`` senders; intermediate shuffle stages are added as needed. The task that
holds a key's total also finalizes it, so totals never pass through the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.ranking.blocks import Batches

FAN_IN = 64

_MESSAGE_SCHEMA = pa.schema(
    {
        "scorer": pa.int32(),
        "round_no": pa.int32(),
        "long_session": pa.string(),
        "k": pa.int32(),
        "sender": pa.int32(),
        "length": pa.int64(),
        "numbers": pa.binary(),
    }
)


class PartialKey(NamedTuple):
    """Aggregation key for a scorer's tree or NDCG@k, optionally scoped to one long session."""

    scorer: int
    round_no: int | None = None
    long_session: str | None = None
    k: int | None = None


Partials = Iterable[tuple[PartialKey, np.ndarray]]
Produce = Callable[[Batches], Partials]
Merge = Callable[[PartialKey, np.ndarray, np.ndarray], np.ndarray]
Finish = Callable[[Partials], Iterable[dict]]


class Aggregation(NamedTuple):
    """Callbacks to ``produce`` flat int64 arrays, ``merge`` two, and ``finish`` totals as rows."""

    produce: Produce
    merge: Merge
    finish: Finish
    schema: pa.Schema


def aggregate(
    df: DataFrame, how: Aggregation, num_senders: int, keys: int
) -> DataFrame:
    """Run a tree aggregation over about ``keys`` keys, each from about ``num_senders`` partitions.

    The shuffle is skipped when ``num_senders`` is 1, so in that case the count must be exact.
    """
    produce = how.produce
    cores = df.sparkSession.sparkContext.defaultParallelism
    while num_senders > 1:
        num_senders = math.ceil(num_senders / FAN_IN)
        num_partitions = max(
            1, min(cores, keys * num_senders), keys * num_senders // FAN_IN
        )
        messages = df.mapInArrow(
            partial(_emit_partials, produce, how.merge),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        df = messages.repartition(
            num_partitions, *PartialKey._fields, col("sender") % num_senders
        )
        produce = _read_partials
    finalize = partial(_finalize_aggregation, how._replace(produce=produce))
    return df.mapInArrow(finalize, from_arrow_schema(how.schema))


def records(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each can be megabytes in size."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _merge_by_key(partials: Partials, merge: Merge) -> Partials:
    totals = {}
    for key, values in partials:
        totals[key] = merge(key, totals[key], values) if key in totals else values
    return totals.items()


def _emit_partials(produce: Produce, merge: Merge, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for key, values in _merge_by_key(produce(batches), merge):
        fields = *key, partition_id, len(values), encode_array(values)
        yield pa.record_batch([[field] for field in fields], _MESSAGE_SCHEMA)


def _read_partials(batches: Batches) -> Partials:
    for message in records(batches):
        key = PartialKey(*(message[name] for name in PartialKey._fields))
        yield key, decode_array(message["numbers"], message["length"])


def encode_array(values: np.ndarray) -> bytes:
    """Serialize an array as a nonzero bitmap plus zigzag-encoded, byte-shuffled nonzero values.

    Many histogram bins are empty and the high bytes of the rest are 0, so this layout compresses
    well. High byte planes that are 0 for every value are omitted.
    """
    is_nonzero = values != 0
    nonzero_values = values.compress(is_nonzero)
    zigzag = (nonzero_values << 1 ^ nonzero_values >> 63).astype("<u8")
    byte_width = math.ceil(int(zigzag.max(initial=0)).bit_length() / 8)
    byte_planes = np.ascontiguousarray(
        zigzag.view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    compressed = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    return bytes([byte_width]) + np.packbits(is_nonzero).tobytes() + compressed


def decode_array(payload: bytes, length: int) -> np.ndarray:
    """Deserialize ``length`` values from a payload produced by ``encode_array``."""
    bitmap, compressed = np.split(
        np.frombuffer(payload, np.uint8, offset=1), [math.ceil(length / 8)]
    )
    byte_width = payload[0]
    nonzero_indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
    byte_planes = np.frombuffer(
        pa.decompress(compressed, byte_width * len(nonzero_indices), "zstd"), np.uint8
    )
    zigzag = np.zeros(len(nonzero_indices), "<u8")
    values = np.zeros(length, np.uint64)
    # Copying one byte plane at a time is several times faster than transposing them all at once.
    for byte_index, plane in enumerate(
        byte_planes.reshape(byte_width, len(nonzero_indices))
    ):
        zigzag.view(np.uint8)[byte_index::8] = plane
    values[nonzero_indices] = zigzag >> 1 ^ -(zigzag & 1)
    return values.view(np.int64)


def _finalize_aggregation(how: Aggregation, batches: Batches) -> Batches:
    output_rows = how.finish(_merge_by_key(how.produce(batches), how.merge))
    yield pa.RecordBatch.from_pylist(list(output_rows), how.schema)
