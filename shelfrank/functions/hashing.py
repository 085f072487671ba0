"""Hash-based surrogate keys and pseudo-random numbers that are stable across task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of a composite key, treating null as a distinct value."""
    return expr(key_hash_sql(keys))


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return the Spark SQL expression for ``key_hash``."""
    parts = [f"`{key}`" for key in keys] + [f"isnull(`{key}`)" for key in keys]
    return f"xxhash64({', '.join(parts)})"


def deterministic_uniform(key: Column, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on ``key`` and ``seed``."""
    bits = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _DOUBLE_BITS)
    return bits / lit(float(2**_DOUBLE_BITS))


def parquet_row_id(scan_df: DataFrame) -> Column:
    """Derive a row id from the Parquet file and row index, so duplicate rows get distinct ids."""
    if not scan_df.inputFiles():
        return lit(0)
    return xxhash64("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
