"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count every shingle across the corpus. Documents with too many unique shingles cannot match any
   other and are pruned, which eliminates most of them.
2. Deduplicate identical shingle sets, keeping one representative document for each.
3. Apply prefix and positional filtering. Two similar sets share one of their rarest few shingles
   (Chaudhuri et al., 2006), and the later its position, the smaller they must be (Xiao et al.,
   2008). ``linking`` partitions the sets by these shingles into inverted indexes of bounded size.
4. Query each index with T-occurrence search, which finds every link that is used.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, isnotnull, lit

from shelfrank.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from shelfrank.llm.divide_skip import InvertedIndex
from shelfrank.llm.linking import cluster_sets, assign_components
from shelfrank.llm.shards import BYTES_PER_WORD, CountPool, DocumentShards
from shelfrank.llm.shingles import JaccardThreshold, shingle_sets
from shelfrank.llm.texts import Texts
from shelfrank.sources.scratch import materialize

_SETS_SCHEMA = (
    "doc_id long, n_shingles long, set_key binary, shingles binary, typicality long,"
    " signs array<struct<sign:long,reach:long>>"
)
# Short keys are safe: an overcount only sends an extra candidate to the search.
_SPARE_BITS = 6


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    shard_bytes: int = 8 << 20,
    index_shingles: int = 500_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and near-duplicate ``component_id``.

    Words are split on whitespace and ASCII-lowercased. Each document becomes a set of shingles of
    ``shingle_words`` words, compared by 64-bit hash; a shorter text is a single shingle. Two
    documents are linked if their Jaccard similarity is at least ``threshold``, and ``component_id``
    is the smallest id in the connected component. ``count_links`` adds ``n_links``, the number of
    other rows linked to each row. Unlike finding components, this takes quadratic time within a
    group of near duplicates.

    Null texts and texts without words have no links. Neither do rows with a null id, which get a
    null component. Each row is compared on its own text, so duplicate rows link like any other
    copies. Long texts are compared in full, in a single task. Other columns are ignored regardless
    of name, and empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    jaccard_threshold = JaccardThreshold(threshold)
    shards = DocumentShards(docs, shard_bytes)
    pool = shards.pool(shards.text_bytes // BYTES_PER_WORD, _SPARE_BITS)
    processor = _ShardProcessor(shingle_words, jaccard_threshold, pool)
    counts = pool.answer(shards.apply(processor.count_shingles, CountPool.REQUESTS))
    doc_sets = materialize(
        shards.apply_with(counts, processor.describe_sets, _SETS_SCHEMA), "shingle-sets"
    )

    representatives = doc_sets.filter(isnotnull("typicality"))
    unique_sets = (
        doc_sets.filter(isnotnull("set_key"))
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .join(representatives.drop("shingles"), ["set_key", "doc_id"])
    )
    set_shingles = representatives.select("set_key", "doc_id", "shingles")
    search_factory = partial(OverlapSearch, jaccard_threshold)
    return assign_components(
        doc_sets,
        cluster_sets(
            unique_sets, set_shingles, search_factory, index_shingles, count_links
        ),
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one copy of the document with the smallest id in each ``near_duplicates`` component.

    Text is shuffled for comparison only when its id appears on multiple rows.
    """
    is_duplicate = coalesce(bool_and(col("doc_id") != col("component_id")), lit(False))
    id_stats = components.groupBy("doc_id").agg(
        is_duplicate.alias("is_later"), count("*").alias("n")
    )
    flagged_ids = materialize(
        id_stats.filter("is_later OR n > 1").drop("n"), "later-or-repeated"
    )
    unflagged_docs = docs.join(
        flagged_ids, docs["doc_id"].eqNullSafe(flagged_ids["doc_id"]), "left_anti"
    )
    repeated_ids = flagged_ids.filter("NOT is_later")
    if repeated_ids.isEmpty():
        return unflagged_docs
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"].eqNullSafe(repeated_ids["doc_id"]), "left_semi"
    )
    return unflagged_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


class OverlapSearch:
    """Finds similar sets among the first ``n_indexed`` of a task's sets, sorted by ascending size."""

    def __init__(self, threshold: JaccardThreshold, sets: pa.Table, n_indexed: int):
        data, offsets = get_bytes_and_offsets(sets["shingles"])
        self._threshold = threshold
        self._shingles = data.view("u8")
        self._offsets = offsets // 8
        self._sizes = sizes = np.diff(self._offsets)
        indexed_offsets = self._offsets[: n_indexed + 1]
        self._index = InvertedIndex(
            self._shingles[: indexed_offsets[-1]], indexed_offsets
        )
        self._needed = threshold.least_overlap(sizes)
        self._firsts = np.searchsorted(sizes[:n_indexed], self._needed)
        self._ends = np.searchsorted(
            sizes[:n_indexed], threshold.reach(sizes, sizes), "right"
        )

    def __call__(self, query: int) -> np.ndarray:
        tokens = self._shingles[self._offsets[query] : self._offsets[query + 1]]
        id_range = range(self._firsts[query], self._ends[query])
        candidates, overlaps = self._index.search(tokens, self._needed[query], id_range)
        return candidates[
            self._threshold.is_met(
                overlaps, self._sizes[query], self._sizes[candidates]
            )
        ]


@dataclass(frozen=True)
class _ShardProcessor:
    """Runs the two passes over each shard: counting shingles, then building set metadata."""

    shingle_words: int
    threshold: JaccardThreshold
    pool: CountPool

    def count_shingles(self, shard: int, docs: pa.Table) -> pa.Table:
        shingles, _ = shingle_sets(Texts.of(docs["text"]), self.shingle_words)
        hashes, counts = np.unique(shingles, return_counts=True)
        return self.pool.request(shard, hashes, counts[:, None])

    def describe_sets(
        self, _shard: int, docs: pa.Table, global_counts: pa.Table
    ) -> pa.Table:
        """Return each set's size, plus a key if the set is a candidate for matching.

        The remaining columns are populated only for the first row with each key in the shard.
        """
        shingles, offsets = shingle_sets(Texts.of(docs["text"]), self.shingle_words)
        hashes, hash_indices = np.unique(shingles, return_inverse=True)
        frequencies = CountPool.totals(hashes, global_counts)[hash_indices, 0]
        sizes = np.diff(offsets)
        n_shared = sums(frequencies > 1, offsets)
        min_overlap = self.threshold.least_overlap(sizes)
        is_candidate = (
            (sizes > 0)
            & (n_shared >= min_overlap)
            & docs["doc_id"].is_valid().to_numpy()
        )

        keys, serialized_sets, typicality = ([None] * len(docs) for _ in range(3))
        seen = set()
        prefixes = [shingles[:0]]
        prefix_lengths = np.zeros_like(sizes)
        for doc in np.flatnonzero(is_candidate):
            span = slice(offsets[doc], offsets[doc + 1])
            doc_shingles = shingles[span]
            counts = frequencies[span]
            keys[doc] = xxhash.xxh3_128_digest(doc_shingles)
            if keys[doc] not in seen:
                seen.add(keys[doc])
                by_frequency = np.argsort(counts, kind="stable")
                n_common = np.count_nonzero(
                    2 * counts > counts[by_frequency[len(doc_shingles) // 2]]
                )
                serialized_sets[doc], typicality[doc] = (
                    doc_shingles.tobytes(),
                    2 * n_common - len(doc_shingles),
                )
                prefix_lengths[doc] = n_shared[doc] - min_overlap[doc] + 1
                prefixes.append(
                    doc_shingles[
                        by_frequency[sizes[doc] - n_shared[doc] :][
                            : prefix_lengths[doc]
                        ]
                    ]
                )

        max_match_sizes = self.threshold.reach(
            np.repeat(sizes, prefix_lengths), -concat_ranges(-n_shared, prefix_lengths)
        )
        prefix_entries = pa.record_batch(
            {"sign": np.concatenate(prefixes).view(np.int64), "reach": max_match_sizes}
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "set_key": pa.array(keys, pa.binary()),
                "shingles": pa.array(serialized_sets, pa.binary()),
                "typicality": pa.array(typicality, pa.int64()),
                "signs": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths), prefix_entries.to_struct_array()
                ),
            }
        )
