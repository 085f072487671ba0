"""Encode and decode text with a byte-level BPE vocabulary (Sennrich et al., 2016)."""

import heapq
import json
import re
import sys
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfrank.llm.arrays import lengths_to_offsets, run_offsets
from shelfrank.llm.texts import SLICE_BYTES, WordCache, Texts, make_text_udf
from shelfrank.shipping import ship_package

# Byte-level pre-tokenization pattern. Merges never cross the boundaries between its pieces.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters, then numbers, added after Unicode 16. The tokenizers library classifies them as neither.
_RECENT_UNICODE_RANGES = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"
)
_BASIC_PLANE_END = 0x10000
_BEYOND_BASIC_PLANE = re.compile(f"[{chr(_BASIC_PLANE_END)}-{chr(sys.maxunicode)}]")

_REMOVED = -1


class BytePairCodec:
    """Column functions for a tokenizer loaded from a Hugging Face ``tokenizers`` JSON file.

    Output matches that library with no added special tokens, truncation or padding. Rows are
    processed independently, so there is no shuffle and duplicate rows give identical results. Long
    texts are encoded in full. Only the given column is read, so other column names cannot conflict.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        ship_package(spark)
        self._spark = spark
        config = json.loads(Path(tokenizer_path).read_bytes())
        self._shared = spark.sparkContext.broadcast(BytePairVocabulary(config))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, recognizing special tokens. Null yields an empty array."""
        broadcast_vocab = self._shared
        encode_udf = make_text_udf(
            self._spark, lambda texts: broadcast_vocab.value.encode(texts), "array<int>"
        )
        return encode_udf(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array yields an empty string.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_vocab = self._shared

        @arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                slice_ids = batch.offsets.to_numpy()[:-1] // SLICE_BYTES
                for start, end in pairwise(run_offsets(slice_ids).tolist()):
                    yield broadcast_vocab.value.decode(batch[start:end])

        return decoded(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        broadcast_vocab = self._shared

        def encode_and_decode(texts: Texts) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        return make_text_udf(
            self._spark, encode_and_decode, "ids array<int>, decoded string"
        )(text)


class BytePairVocabulary:
    """The tokens and ranked merges of a byte-level BPE tokenizer."""

    def __init__(self, config: Mapping):
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._byte_ids = [vocab[char] for char in byte_chars]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {id_: token.encode() for token, id_ in self._special.items()}
        for token, id_ in vocab.items():
            if id_ not in id_to_bytes:
                id_to_bytes[id_] = bytes(map(char_to_byte.get, token))
        # The trailing empty string is the placeholder for out-of-vocabulary ids.
        self._strings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: Texts) -> pa.Array:
        """Encode each text as a list of token ids."""
        encoded = [
            b"".join(self._encode_text(text.decode(errors="replace"))) for text in texts
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(e) // ids.itemsize for e in encoded]), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        tokens = Texts.of(
            self._strings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = Texts(tokens.raw, tokens.offsets[lengths_to_offsets(lengths)])
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_text(self, text: str) -> Iterator[bytes]:
        for index, part in enumerate(self._around_special.split(text)):
            if index % 2:
                yield array("i", [self._special[part]]).tobytes()
            else:
                yield b"".join(
                    map(self._ids_of_piece.__getitem__, split_into_pieces(part))
                )

    @cached_property
    def _around_special(self) -> re.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _ids_of_piece(self) -> WordCache:
        byte_ids, merges = self._byte_ids, self._merges
        return WordCache(
            lambda piece: array(
                "i", merge_symbols([byte_ids[byte] for byte in piece.encode()], merges)
            ).tobytes()
        )


def merge_symbols(
    symbols: Sequence[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply ``merges`` (pair to rank and merged id) in rank order, breaking ties leftmost first.

    Symbols are stored in a doubly linked list and candidate merges in a heap. Stale entries, whose
    pair changed after being pushed, are skipped, so a piece of n symbols takes O(n log n) time.
    """
    symbols = [_REMOVED, *symbols, _REMOVED]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    heap = [
        (merge, pos)
        for pos, merge in enumerate(map(merges.get, pairwise(symbols)))
        if merge
    ]
    heapq.heapify(heap)
    while heap:
        merge, left = heapq.heappop(heap)
        right = next_pos[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        symbols[left], symbols[right] = merge[1], _REMOVED
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[right]] = left
        for pos in (prev_pos[left], left):
            if candidate := merges.get((symbols[pos], symbols[next_pos[pos]])):
                heapq.heappush(heap, (candidate, pos))
    return [symbol for symbol in symbols if symbol != _REMOVED]


def split_into_pieces(text: str) -> list[str]:
    """Pre-tokenize text with ``SPLIT_PATTERN``, without recursion regardless of match length."""
    end = sys.maxunicode + 1 if _BEYOND_BASIC_PLANE.search(text) else _BASIC_PLANE_END
    return _compile_split_pattern(end).findall(text)


@cache
def _compile_split_pattern(end: int) -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with its Unicode classes expanded for code points below ``end``.

    This lets the standard ``re`` engine run it, over twice as fast if ``end`` limits it to the
    Basic Multilingual Plane.
    """
    all_chars = re.sub(
        f"[{_RECENT_UNICODE_RANGES}]", "?", "".join(map(chr, range(end)))
    )
    letter, number, space = (
        "".join(
            f"{run[0]}-{run[-1]}" for run in regex.findall(f"{char_class}+", all_chars)
        )
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 unchanged, the rest from U+0100 up."""
    extra_code_points = iter(range(256, 512))
    return [
        chr(b if chr(b).isprintable() and b != 32 else next(extra_code_points))
        for b in range(256)
    ]


def _validate_byte_level_bpe(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    affixes = ("continuing_subword_prefix", "end_of_word_suffix")
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in ("dropout", "ignore_merges", *affixes)),
        *(
            t[o]
            for t in config["added_tokens"]
            for o in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only byte-level BPE without normalizer, affixes or dropout is supported"
        )
