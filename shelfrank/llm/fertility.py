"""Quality filters based on tokenizer fertility: how efficiently public vocabularies encode a text.

Vocabularies are trained on ordinary prose. Markup, all-caps text and mojibake split into tokens of
one character or less, while boilerplate and spam use very few distinct tokens. Menus and keyword
lists have many distinct tokens but are dominated by a single separator.
"""

import base64
from array import array
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, lower, struct, when

from shelfrank.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    value_counts,
)
from shelfrank.llm.bpe import split_into_pieces
from shelfrank.llm.text_statistics import (
    main_script,
    dictionary_encode_words,
    compute_text_counts,
)
from shelfrank.llm.texts import WordCache, Texts, make_text_udf


@dataclass(frozen=True)
class FertilityThresholds:
    """Accepted ranges for a text's fertility metrics. Entropy is in bits per token."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float = 4.0
    max_entropy: float = 13.0
    min_collision_entropy: float = 0.0


# Thresholds keyed by (script, language), with ``None`` as a wildcard. They suit general-purpose
# vocabularies of 30,000 to 50,000 tokens, which cover few words outside the Latin script. In
# scripts that fall back to character or byte tokens, a few tokens dominate even in prose, so those
# scripts have no minimum collision entropy.
DEFAULT_THRESHOLDS: Mapping[tuple[str | None, str | None], FertilityThresholds] = {
    ("latin", "en"): FertilityThresholds(1.9, 6.0, 0.02, min_collision_entropy=5.0),
    ("latin", "de"): FertilityThresholds(1.9, 5.5, 0.03, min_collision_entropy=5.0),
    ("latin", "es"): FertilityThresholds(1.8, 5.0, 0.03, min_collision_entropy=5.0),
    ("latin", "fr"): FertilityThresholds(1.8, 5.0, 0.03, min_collision_entropy=5.0),
    ("latin", None): FertilityThresholds(1.3, 6.0, 0.15, min_collision_entropy=4.5),
    ("cyrillic", None): FertilityThresholds(1.3, 4.5, 0.15, min_collision_entropy=4.5),
    ("cjk", None): FertilityThresholds(0.5, 2.5, 0.65),
    ("hangul", None): FertilityThresholds(0.5, 2.5, 0.65),
    ("none", None): FertilityThresholds(1.9, 6.0, 0.02),
    (None, None): FertilityThresholds(0.3, 6.0, 1.0, min_entropy=3.0),
}

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " chars_per_token double, fallback_share double, token_entropy double,"
    " collision_entropy double, script string"
)


def apply_fertility_rules(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    thresholds: Mapping[
        tuple[str | None, str | None], FertilityThresholds
    ] = DEFAULT_THRESHOLDS,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``base_failed``, ``rejected_by`` and ``kept``.

    Words are split on whitespace. The basic counts are ``n_words``, ``word_chars``, ``n_symbols``
    (any of ``#*$%&|<>``), ``n_dup_lines`` and ``n_repeat_words`` (words in repeated trigrams).
    ``base_failed`` flags texts with too few words or too many repeated words.

    Each word is tokenized as if preceded by a space, using each vocabulary (SentencePiece
    ``.model`` files and ``.tiktoken`` rank files). ``chars_per_token``, ``fallback_share`` (the
    fraction of byte-fallback tokens), ``token_entropy`` and ``collision_entropy`` are averaged over
    the vocabularies. Collision entropy is log2(all token pairs / equal token pairs), with both
    counts clipped to at least 1; unlike Shannon entropy, it does not grow with text length.
    ``rejected_by`` names the first of these four metrics outside the thresholds for the text's main
    ``script`` and its ``lang``. A text is ``kept`` if it passes both checks.

    Null texts and texts without words have zero counts and null token metrics, and fail the base
    check. If ``lang`` is null, unknown or missing, thresholds are chosen by script alone. Rows are
    evaluated independently regardless of id, and long texts are not truncated. Other columns are
    ignored regardless of name, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    calculator = spark.sparkContext.broadcast(FertilityCalculator(vocabulary_paths))
    metrics_udf = make_text_udf(
        spark, lambda texts: calculator.value.measure(texts), _METRICS_SCHEMA
    )
    lang = lower("lang") if "lang" in docs.columns else lit(None)
    metrics = docs.select(
        "doc_id", lang.alias("lang"), metrics_udf("text").alias("measures")
    )

    def flag_out_of_range(
        metric: str, min_field: str | None, max_field: str | None
    ) -> Column:
        limits = (
            col(f"band.{field}" if field else metric)
            for field in (min_field, max_field)
        )
        return when(~col(metric).between(*limits), metric)

    rejected_by = coalesce(
        flag_out_of_range(
            "chars_per_token", "min_chars_per_token", "max_chars_per_token"
        ),
        flag_out_of_range("fallback_share", None, "max_fallback_share"),
        flag_out_of_range("token_entropy", "min_entropy", "max_entropy"),
        flag_out_of_range("collision_entropy", "min_collision_entropy", None),
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        metrics.select("doc_id", "lang", "measures.*")
        .withColumn("band", _resolve_thresholds(thresholds))
        .withColumn("base_failed", (col("n_words") < max(1, min_words)) | is_repetitive)
        .withColumn("rejected_by", rejected_by)
        .withColumn("kept", ~col("base_failed") & isnull("rejected_by"))
        .drop("lang", "band")
    )


def _resolve_thresholds(
    thresholds: Mapping[tuple[str | None, str | None], FertilityThresholds],
) -> Column:
    """Return the most specific thresholds matching a row, or null (no limits) if none match."""
    cases = []
    for script, lang in sorted(
        thresholds, key=lambda key: [part is None for part in key]
    ):
        matches_script = col("script") == script if script else lit(True)
        matches_lang = col("lang") == lang if lang else lit(True)
        limits = asdict(thresholds[script, lang])
        limits_struct = struct(
            *(lit(float(limit)).alias(name) for name, limit in limits.items())
        )
        cases.append(when(matches_script & matches_lang, limits_struct))
    return coalesce(*cases)


class FertilityCalculator:
    """Computes text metrics with several vocabularies, mapped to consecutive token id ranges."""

    def __init__(self, vocabulary_paths: Sequence[str]):
        paths = [Path(path) for path in vocabulary_paths]
        if not paths or any(path.suffix not in _LOADERS for path in paths):
            raise ValueError(
                f"Give vocabulary files that end in {' or '.join(_LOADERS)}"
            )
        self._files = [(path.suffix, path.read_bytes()) for path in paths]

    def measure(self, texts: Texts) -> pa.Array:
        """Return a struct of all metrics for each text."""
        unique_words, word_ids, offsets = dictionary_encode_words(texts)
        columns = compute_text_counts(texts, word_ids, offsets)
        vocab_offsets, is_fallback, token_cache = self._vocabularies

        encoded = list(
            map(token_cache.__getitem__, unique_words.to_numpy(zero_copy_only=False))
        )
        tokens = np.frombuffer(b"".join(encoded), np.int32)
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // tokens.itemsize
        )
        token_stream = tokens[
            concat_ranges(lengths_to_offsets(lengths)[word_ids], lengths[word_ids])
        ]
        pairs, counts = value_counts(
            np.repeat(list_parent_indices(offsets) << 32, lengths[word_ids])
            | token_stream
        )
        text_indices = pairs >> 32
        tokens = pairs & 0xFFFFFFFF
        group_ids = (
            text_indices * len(self._files)
            + np.searchsorted(vocab_offsets, tokens, "right")
            - 1
        )

        def sum_by_group(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                group_ids, values, len(texts) * len(self._files)
            ).reshape(len(texts), -1)

        n_tokens = sum_by_group(counts).clip(min=1)
        all_pairs = n_tokens * (n_tokens - 1) / 2
        equal_pairs = sum_by_group(counts * (counts - 1) / 2)
        metrics_by_vocab = {
            "chars_per_token": columns["word_chars"][:, None] / n_tokens,
            "fallback_share": sum_by_group(counts * is_fallback[tokens]) / n_tokens,
            "token_entropy": np.log2(n_tokens)
            - sum_by_group(counts * np.log2(counts)) / n_tokens,
            "collision_entropy": np.log2(
                all_pairs.clip(min=1) / equal_pairs.clip(min=1)
            ),
        }
        for name, values in metrics_by_vocab.items():
            columns[name] = pa.array(values.mean(axis=1), mask=columns["n_words"] == 0)
        columns["script"] = pa.array(map(main_script, texts), pa.string())
        return pa.record_batch(columns).to_struct_array()

    @cached_property
    def _vocabularies(self) -> tuple[np.ndarray, np.ndarray, WordCache]:
        """Token id offsets, byte-fallback flags and a word-to-tokens cache for all vocabularies."""
        loaded = [_LOADERS[suffix](content) for suffix, content in self._files]
        encoders, fallback_flags = zip(*loaded, strict=True)
        vocab_offsets = lengths_to_offsets([len(flags) for flags in fallback_flags])
        encoders_with_offsets = list(
            zip(encoders, vocab_offsets[:-1].tolist(), strict=True)
        )

        def encode(word: bytes) -> bytes:
            text = word.decode(errors="replace")
            tokens = [
                offset + token
                for encoder, offset in encoders_with_offsets
                for token in encoder(text)
            ]
            return array("i", tokens).tobytes()

        return vocab_offsets, np.concatenate(fallback_flags), WordCache(encode)


def _load_sentencepiece(
    content: bytes,
) -> tuple[Callable[[str], list[int]], list[bool]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    fallback_flags = [
        model.is_byte(token) or model.is_unknown(token)
        for token in range(model.vocab_size())
    ]
    return model.encode, fallback_flags


def _load_tiktoken(content: bytes) -> tuple[Callable[[str], list[int]], list[bool]]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    # Use tiktoken for BPE merges only: its pre-tokenizer overflows the stack on long runs of wide spaces.
    model = tiktoken.Encoding(
        "ranks", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    invalid_utf8_ranks = {
        ranks[token]
        for token in ranks
        if token.decode(errors="ignore").encode() != token
    }
    fallback_flags = [rank in invalid_utf8_ranks for rank in range(model.n_vocab)]

    def encode(word: str) -> list[int]:
        pieces = split_into_pieces(f" {word}")
        return [token for piece in pieces for token in model.encode_ordinary(piece)]

    return encode, fallback_flags


_LOADERS = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}
