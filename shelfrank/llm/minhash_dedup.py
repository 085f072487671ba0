"""Near-duplicate removal with b-bit MinHash and locality-sensitive hashing (LSH).

1. A single scan computes band keys and a 64-byte signature for every text. Documents with identical
   shingle sets are deduplicated to one representative.
2. Most sets share no LSH bucket and need no further work. Only the texts of the remaining
   candidates are read again.
3. Boilerplate can put many dissimilar documents into one bucket. Shingles are counted across these
   hot buckets, and those unique to a set give an exact similarity bound that is used to prune it.
4. ``linking`` partitions the sets by band. Within a task, sets that share a band are candidate
   pairs; the signatures filter out most of them, and the rest are verified on the full sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfrank.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from shelfrank.llm.expressions import text_hash
from shelfrank.llm.linking import cluster_sets, get_blocking_keys, assign_components
from shelfrank.llm.minhash import MinHasher
from shelfrank.llm.shingles import JaccardThreshold, shingle_sets
from shelfrank.llm.texts import Texts, make_text_udf
from shelfrank.operators.joins import look_up
from shelfrank.sources.scratch import materialize

_SKETCH_SCHEMA = "n_shingles long, set_key binary, signature binary, bands array<long>"


def minhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    hasher: MinHasher = MinHasher(),
    crowd_sets: int = 20,
    index_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on whitespace, with ASCII letters lowercased. A document's shingle set is its
    distinct n-grams of ``shingle_words`` words, compared by 64-bit hash; a shorter text is one
    shingle. Two documents match if their Jaccard similarity is at least the hasher's threshold.
    There are no false positives, and the false negative rate is at most twice the hasher's
    ``miss_rate``. ``component_id`` is the smallest id in a row's connected component, and the
    document with that id is kept. ``crowd_sets`` (the size above which a bucket is considered hot)
    and ``index_shingles`` affect only performance.

    Null texts and texts without words match nothing. Neither does a row with a null id, which is
    kept and has a null component. Each row is evaluated on its own text, and duplicate rows get the
    same result. Very long texts are compared in full, in one task. Other columns are ignored
    regardless of their names, and empty input returns no rows.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = materialize(sketch_documents(docs, shingle_words, hasher), "sketches")
    distinct_sets = materialize(_deduplicate_sets(sketches), "distinct-sets")
    candidates = materialize(_find_lsh_candidates(distinct_sets), "candidates")
    candidate_keys = candidates.select("doc_id", "text_hash", "set_key", "signature")
    texts = docs.select("*", text_hash()).join(candidate_keys, ["doc_id", "text_hash"])
    contents = materialize(
        texts.drop("text_hash").dropDuplicates(["set_key"]), "candidate-texts"
    )

    sets = _add_blocking_keys(
        candidates, contents, shingle_words, hasher.threshold, crowd_sets
    )
    clusters = cluster_sets(
        sets, contents, partial(BandSearch, shingle_words, hasher), index_shingles
    )
    component = coalesce("component_id", "doc_id").alias("component_id")
    set_components = distinct_sets.join(clusters, "set_key", "left").select(
        "set_key", component
    )
    is_representative = col("doc_id").eqNullSafe(col("component_id"))
    return assign_components(sketches, set_components).withColumn(
        "kept", is_representative
    )


def sketch_documents(
    docs: DataFrame, shingle_words: int = 5, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Compute a MinHash sketch for each row.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``signature``, ``bands`` and ``set_key``.
    Identical shingle sets have the same key. An empty set has a null key, no bands and an empty
    signature. A row with a null id also has a null key.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    sketch_udf = make_text_udf(
        docs.sparkSession, partial(_sketch_batch, shingle_words, hasher), _SKETCH_SCHEMA
    )
    return (
        docs.select("doc_id", text_hash(), sketch_udf("text").alias("sketch"))
        .select("doc_id", "text_hash", "sketch.*")
        .withColumn("set_key", when(isnotnull("doc_id"), col("set_key")))
    )


class BandSearch:
    """LSH index that finds a set's matches among the first ``n_indexed`` sets of a task."""

    def __init__(
        self, shingle_words: int, hasher: MinHasher, sets: pa.Table, n_indexed: int
    ):
        self._hasher = hasher
        self._threshold = JaccardThreshold(hasher.threshold)
        self._signatures = get_bytes_and_offsets(sets["signature"])[0].reshape(
            len(sets), -1
        )
        self._bands, self._band_offsets = get_blocking_keys(sets)
        order = np.argsort(self._bands[: self._band_offsets[n_indexed]])
        self._buckets = self._bands[order]
        self._holders = np.searchsorted(self._band_offsets, order, "right") - 1

        shingles, self._offsets = shingle_sets(Texts.of(sets["text"]), shingle_words)
        self._tokens = pa.array(shingles).dictionary_encode().indices.to_numpy()
        counts = np.bincount(self._tokens)
        self._sizes = np.diff(self._offsets)
        self._is_asked = np.zeros(len(counts), bool)
        self._shared = sums(counts[self._tokens] > 1, self._offsets)

    def __call__(self, query: int) -> np.ndarray:
        candidates = self._band_mates(query)
        estimates = self._hasher.estimates(
            self._signatures[query], self._signatures[candidates]
        )
        candidates = candidates[estimates >= self._hasher.least_estimate]
        size = self._sizes[query]
        max_overlaps = np.minimum(self._shared[candidates], self._shared[query])
        candidates = candidates[
            self._threshold.is_met(max_overlaps, size, self._sizes[candidates])
        ]
        return candidates[
            self._threshold.is_met(
                self._overlaps(query, candidates), size, self._sizes[candidates]
            )
        ]

    def _band_mates(self, query: int) -> np.ndarray:
        query_bands = self._bands[
            self._band_offsets[query] : self._band_offsets[query + 1]
        ]
        starts, ends = (
            np.searchsorted(self._buckets, query_bands, side)
            for side in ("left", "right")
        )
        return np.unique(self._holders[concat_ranges(starts, ends - starts)])

    def _overlaps(self, query: int, candidates: np.ndarray) -> np.ndarray:
        query_tokens = self._tokens[self._offsets[query] :][: self._sizes[query]]
        sizes = self._sizes[candidates]
        self._is_asked[query_tokens] = True
        hits = self._is_asked[
            self._tokens[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._is_asked[query_tokens] = False
        return sums(hits, lengths_to_offsets(sizes))


def _sketch_batch(shingle_words: int, hasher: MinHasher, texts: Texts) -> pa.Array:
    shingles, offsets = shingle_sets(texts, shingle_words)
    sizes = np.diff(offsets)
    minhashes = hasher.minima(shingles, lengths_to_offsets(sizes[sizes > 0]))
    sketch_offsets = lengths_to_offsets(sizes > 0)
    signatures = hasher.signatures(minhashes)
    bands = hasher.bands(minhashes)
    serialized_sets = Texts(shingles.tobytes(), offsets * shingles.itemsize)
    keys = [xxhash.xxh3_128_digest(data) if data else None for data in serialized_sets]
    columns = {
        "n_shingles": sizes,
        "set_key": pa.array(keys, pa.binary()),
        "signature": to_binary_array(
            signatures.tobytes(), sketch_offsets * signatures.shape[1]
        ),
        "bands": pa.ListArray.from_arrays(
            sketch_offsets * bands.shape[1], bands.ravel().view(np.int64)
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Keep the first row per set key, with a ``copies`` count and a compact id, ``number``.

    The id is cheaper to shuffle than the key.
    """
    first = F.min(struct("doc_id", "text_hash", "n_shingles", "signature", "bands"))
    return (
        sketches.filter(isnotnull("set_key"))
        .groupBy("set_key")
        .agg(first.alias("first"), count("*").alias("copies"))
        .select(
            monotonically_increasing_id().alias("number"),
            "set_key",
            "copies",
            "first.*",
        )
    )


def _find_lsh_candidates(distinct_sets: DataFrame) -> DataFrame:
    """Return the sets that share a band, with each shared bucket's key and size in ``buckets``."""
    bands = distinct_sets.select("number", explode("bands").alias("band"))
    shared_bands = (
        bands.groupBy("band").agg(count("*").alias("holders")).filter("holders > 1")
    )
    return (
        look_up(bands, shared_bands, ["band"], "inner")
        .groupBy("number")
        .agg(collect_list(struct("band", "holders")).alias("buckets"))
        .join(distinct_sets.drop("bands"), "number")
    )


def _add_blocking_keys(
    candidates: DataFrame,
    contents: DataFrame,
    shingle_words: int,
    threshold: float,
    hot_bucket_size: int,
) -> DataFrame:
    """Add bands as blocking keys (``signs``) and the sum of log2 bucket sizes (``typicality``)."""

    def compute_shingles(texts: Texts) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_words)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    shingles_udf = make_text_udf(
        candidates.sparkSession, compute_shingles, "array<long>"
    )
    hot_sets = candidates.filter(array_max("buckets.holders") > hot_bucket_size).select(
        "set_key", "number"
    )
    unshared_counts = (
        contents.join(hot_sets, "set_key")
        .select("number", explode(shingles_udf("text")).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("number").alias("number"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("number")
        .agg(count("*").alias("unshared"))
    )

    def to_blocking_key(bucket: Column) -> Column:
        n_unshared = when(
            bucket["holders"] > hot_bucket_size, zeroifnull("unshared")
        ).otherwise(0)
        max_overlap = col("n_shingles") - n_unshared
        max_match_size = ceil(max_overlap / threshold) - n_unshared
        return struct(bucket["band"].alias("sign"), max_match_size.alias("reach"))

    log_size_sum = aggregate("buckets.holders", lit(0.0), lambda acc, n: acc + log2(n))
    return candidates.join(unshared_counts, "number", "left").select(
        "set_key",
        "doc_id",
        "copies",
        "n_shingles",
        log_size_sum.cast("long").alias("typicality"),
        transform("buckets", to_blocking_key).alias("signs"),
    )
