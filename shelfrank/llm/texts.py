"""Batches of texts stored in a single byte buffer for vectorized word processing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfrank.llm.arrays import ArrowColumn, get_bytes_and_offsets, run_offsets
from shelfrank.shipping import ship_package

# Lookup tables for two word definitions: whether each byte value is part of a word.
NOT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Bytes of text a UDF processes at a time. Only a single longer text exceeds this.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_STRING_BYTES = 32


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts and their byte offsets."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn) -> "Texts":
        """Build from an Arrow column, treating nulls as empty strings."""
        data, offsets = get_bytes_and_offsets(column)
        return cls(data.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.raw[start:end] for start, end in pairwise(self.offsets.tolist()))

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.offsets)

    def classes(self, table: bytes) -> np.ndarray:
        """Map every byte through the lookup ``table``."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def words(self, alphabet: bytes = NOT_WHITESPACE) -> "Words":
        """Tokenize each text into maximal runs of bytes in ``alphabet``."""
        in_word = self.classes(alphabet).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        return Words(
            self.raw,
            starts,
            inclusive_ends + 1 - starts,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class Words:
    """Word spans in ``raw``; ``offsets`` delimits the words of each text."""

    raw: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.raw, self.starts, self.lengths)


def sliding_uint64(raw: bytes, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each offset of ``raw`` extended by ``padding`` zeros."""
    return np.ndarray(len(raw) + padding, "<u8", raw + bytes(padding + 8), strides=1)


def chain_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each running hash with the next value in its sequence."""
    mixed = hashes * GOLDEN_RATIO_64 + values
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ mixed >> 31


def hash_strings(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return 64-bit hashes of the given non-empty substrings, deterministic across processes."""
    chunks = sliding_uint64(raw)
    hashes = chain_hash(
        lengths.astype(np.uint64), chunks[starts] & LOW_BYTE_MASKS[lengths.clip(max=8)]
    )
    for offset in range(8, _SHORT_STRING_BYTES, 8):
        rows = np.flatnonzero(lengths > offset)
        chunk = (
            chunks[starts[rows] + offset]
            & LOW_BYTE_MASKS[(lengths[rows] - offset).clip(max=8)]
        )
        hashes[rows] = chain_hash(hashes[rows], chunk)
    for row in np.flatnonzero(lengths > _SHORT_STRING_BYTES):
        hashes[row] = xxhash.xxh3_64_intdigest(
            raw[starts[row] : starts[row] + lengths[row]]
        )
    return hashes


def make_text_udf(
    spark: SparkSession, compute: Callable[[Texts], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``compute`` on whole texts, about ``SLICE_BYTES`` per call."""
    ship_package(spark)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_ids = get_bytes_and_offsets(batch)[1][:-1] // SLICE_BYTES
            for start, end in pairwise(run_offsets(slice_ids).tolist()):
                yield compute(Texts.of(batch[start:end]))

    return process_batches


class WordCache(dict):
    """Per-word cache of ``compute`` results, limited to ``MAX_BYTES`` of memory.

    When the cache is full the newer half is evicted, since frequent words tend to be seen first.
    """

    MAX_BYTES = 96 << 20
    _BYTES_PER_ENTRY = 130

    def __init__(self, compute: Callable[..., bytes]):
        self._compute, self._spent = compute, 0

    def __missing__(self, word: str | bytes) -> bytes:
        if self._spent > self.MAX_BYTES:
            while self._spent > self.MAX_BYTES // 2:
                evicted_word, evicted_result = self.popitem()
                self._spent -= (
                    self._BYTES_PER_ENTRY + len(evicted_word) + len(evicted_result)
                )
        self[word] = result = self._compute(word)
        self._spent += self._BYTES_PER_ENTRY + len(word) + len(result)
        return result
