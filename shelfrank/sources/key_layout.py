"""Parquet tables clustered by key, so that small lookups can skip most files.

Rows are sorted by a *key hash* whose upper bits come from the first key. Each file covers a range
of hashes, recorded in a small min/max index. Rows that share the first key are therefore
co-located, while a hot key can still span as many files as it needs.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftleft, shiftright, xxhash64

from shelfrank.sources.scratch import materialize, short_lived
from shelfrank.sources.sinks import JobOutput

ROWS_PER_FILE = 50_000
# Beyond this file count, write larger files instead to bound the index size.
MAX_FILES = 200_000
# Skip file pruning for batches with more keys than this, as they need most files anyway.
MAX_SOUGHT_KEYS = 500_000


class KeySortedTable:
    """A table stored in ``place`` by ``write``, sorted by the hash of ``keys``."""

    def __init__(self, place: JobOutput, keys: Sequence[str]):
        self.keys, self._folder = keys, place.path("rows")
        self.whole = place.spark.read.parquet(self._folder)
        self._index = place.spark.read.parquet(place.path("index")).toArrow()

    @classmethod
    def write(
        cls, place: JobOutput, rows: DataFrame, keys: Sequence[str]
    ) -> "KeySortedTable":
        """Write ``rows`` and their index, dropping rows with a null join key, which never match."""
        key_hash = _key_hash(keys)
        with short_lived():
            rows = materialize(rows.dropna(subset=list(keys)), "unsorted")
            rows_per_file = max(ROWS_PER_FILE, math.ceil(rows.count() / MAX_FILES))
            partitioned_df = rows.repartitionByRange(key_hash, xxhash64(*rows.columns))
            sorted_df = partitioned_df.sortWithinPartitions(key_hash)
            stored_df = place.write_table(
                "rows", sorted_df, maxRecordsPerFile=rows_per_file
            )
        by_file = stored_df.select("_metadata.file_name", key_hash.alias("at")).groupBy(
            "file_name"
        )
        place.write_table(
            "index", by_file.agg(F.min("at").alias("low"), F.max("at").alias("high"))
        )
        return cls(place, keys)

    def around(self, key_hashes: np.ndarray) -> DataFrame:
        """Read only the files whose hash range contains one of ``key_hashes``."""
        sorted_hashes = np.sort(key_hashes)
        starts = np.searchsorted(sorted_hashes, self._index["low"].to_numpy())
        ends = np.searchsorted(sorted_hashes, self._index["high"].to_numpy(), "right")
        file_names = self._index["file_name"].filter(starts < ends).to_pylist()
        reader = self.whole.sparkSession.read.schema(self.whole.schema)
        return reader.parquet(*[f"{self._folder}/{name}" for name in file_names])


def parts_for(batch_df: DataFrame, tables: Sequence[KeySortedTable]) -> list[DataFrame]:
    """Prune each table to the files that can match ``batch_df``, scanning the batch only once."""
    hash_columns = [
        _key_hash(table.keys).alias(f"at_{n}") for n, table in enumerate(tables)
    ]
    key_hashes = (
        batch_df.select(*hash_columns).distinct().limit(MAX_SOUGHT_KEYS + 1).toArrow()
    )
    if len(key_hashes) > MAX_SOUGHT_KEYS:
        return [table.whole for table in tables]
    return [
        table.around(hashes.to_numpy())
        for table, hashes in zip(tables, key_hashes.columns)
    ]


def _key_hash(keys: Sequence[str]) -> Column:
    upper_bits = shiftleft(shiftright(xxhash64(keys[0]), 32), 32)
    return upper_bits.bitwiseOR(xxhash64(*keys).bitwiseAND(0xFFFFFFFF))
