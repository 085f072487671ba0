"""Document quality scoring with an ordinal regression model trained on a rated sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from shelfrank.llm.arrays import is_run_start, list_parent_indices, value_counts
from shelfrank.llm.ordinal import SparseRows, fit_cumulative_link, tail_probabilities
from shelfrank.llm.texts import (
    ALPHANUMERIC,
    Texts,
    chain_hash,
    hash_strings,
    make_text_udf,
)

HASH_BITS = 20
_FEATURE_LIST_TYPE = "array<struct<slot:int,value:float>>"

# For word shapes, letters and digits map to their character class; punctuation is unchanged.
_WORD_SHAPE_TABLE = bytes.maketrans(
    b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_PREFIX_BYTES = (4, 6, 8)
# Counts are normalized per this many words so that long and short texts are comparable.
_RATE_WORDS = 300


@dataclass(frozen=True)
class QualityModel:
    """Weights for hashed text features, and the thresholds between the ascending ``grades``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def verdict(
        self,
        spark: SparkSession,
        text: Column | str,
        min_grade: float,
        min_probability: float = 0.5,
    ) -> Column:
        """Score each text as a struct of ``expected_grade``, ``tail_probability`` and ``kept``.

        The tail probability is ``P(grade >= min_grade)``, and a text is kept if that is at least
        ``min_probability``. Null texts and texts without words get null scores and are not kept.
        A model trained on no ratings also returns null scores, and keeps every text with words.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        schema = "expected_grade double, tail_probability double, kept boolean"
        return make_text_udf(
            spark,
            lambda texts: broadcast_model.value._judge(
                texts, min_grade, min_probability
            ),
            schema,
        )(text)

    def _judge(
        self, texts: Texts, min_grade: float, min_probability: float
    ) -> pa.Array:
        features = hashed_features(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        tails = tail_probabilities(features.times(self.weights), self.thresholds)
        expected_grade = tails[:, : len(self.grades)] @ np.diff(self.grades, prepend=0)
        tail_probability = tails[:, np.searchsorted(self.grades, min_grade)]
        null_mask = ~has_words | (len(self.grades) == 0)
        scores = [
            pa.array(score, mask=null_mask)
            for score in (expected_grade, tail_probability)
        ]
        is_kept = pa.array(has_words & (tail_probability >= min_probability))
        return pa.StructArray.from_arrays(
            [*scores, is_kept], ["expected_grade", "tail_probability", "kept"]
        )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, max_rated: int = 5_000, l1: float = 1.0
) -> QualityModel:
    """Fit a model to ``ratings`` (``doc_id`` and a numeric ``grade``) for a subset of ``docs``.

    At most ``max_rated`` rated documents are sampled by a hash of their id, and only their hashed
    features are collected to the driver. The ``l1`` penalty drives most weights to zero, so long
    texts do not accumulate noise and a few informative words can still determine the score.

    Ratings with a null id, a null grade or no matching document are ignored. A document with
    multiple ratings gets its lowest grade, and one with multiple rows is counted once.
    """
    sample = (
        ratings.filter(col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rated)
    )
    features_udf = make_text_udf(
        docs.sparkSession, _build_feature_lists, _FEATURE_LIST_TYPE
    )
    training_data = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .filter(col("text").rlike(r"\S"))
        .select("doc_id", "grade", features_udf("text").alias("entries"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_lists = training_data["entries"].combine_chunks()
    slots, values = (column.to_numpy() for column in feature_lists.flatten().flatten())
    features = SparseRows(
        len(training_data),
        feature_lists.value_parent_indices().to_numpy(),
        slots,
        values,
    )
    grades, levels = np.unique(training_data["grade"].to_numpy(), return_inverse=True)
    weights, thresholds = fit_cumulative_link(features, levels, 1 << HASH_BITS, l1)
    return QualityModel(grades, thresholds, weights.astype(np.float32))


def classify_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the prediction for every row, including duplicate and null ids.

    Very long texts are scored without truncation. Other columns are ignored regardless of their
    names, and empty input returns no rows.
    """
    prediction = model.verdict(docs.sparkSession, "text", min_grade, min_probability)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def hashed_features(texts: Texts) -> SparseRows:
    """Compute log-scaled frequencies of hashed words, prefixes and word shapes for each text.

    Prefixes let the inflections of a word share a weight. A shape encodes the character classes of
    a word's first and last characters, and whether it repeats the previous word.
    """
    words = texts.lower().words(ALPHANUMERIC)
    rows = [list_parent_indices(words.offsets)]
    hashes = [words.hashes()]
    for size in _PREFIX_BYTES:
        longer = np.flatnonzero(words.lengths > size)
        rows.append(rows[0][longer])
        hashes.append(
            hash_strings(words.raw, words.starts[longer], np.full(len(longer), size))
        )

    tokens = texts.words()
    char_classes = texts.classes(_WORD_SHAPE_TABLE)
    rows.append(list_parent_indices(tokens.offsets))
    shapes = is_run_start(rows[-1], tokens.hashes()).astype(np.uint64)
    for positions in (tokens.starts, tokens.starts + tokens.lengths - 1):
        shapes = chain_hash(shapes, char_classes[positions])

    slots = (np.concatenate([*hashes, shapes]) >> 64 - HASH_BITS).view(np.int64)
    packed_indices, counts = value_counts(np.concatenate(rows) << HASH_BITS | slots)
    rows = packed_indices >> HASH_BITS
    slots = packed_indices & (1 << HASH_BITS) - 1
    rates = _RATE_WORDS * counts / np.diff(tokens.offsets)[rows]
    return SparseRows(len(texts), rows, slots, np.log1p(rates))


def _build_feature_lists(texts: Texts) -> pa.Array:
    features = hashed_features(texts)
    columns = [features.slots.astype(np.int32), features.values.astype(np.float32)]
    offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, ["slot", "value"])
    )
