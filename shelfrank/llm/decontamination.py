"""Benchmark decontamination: find benchmark items in documents, tolerating a few word edits.

Candidates come from exact matches on item segments and are verified by edit distance (see
``pieces``). The documents are scanned once. A small benchmark is broadcast. For a large one, only a
key filter is broadcast; documents with an n-gram that passes the filter are materialized and joined
to the items on the n-gram hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bit_or,
    ceil,
    col,
    explode,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from shelfrank.llm.expressions import document_join_condition, text_hash
from shelfrank.llm.pieces import MATCH_FIELDS, SegmentIndex, Sieve, segment_items
from shelfrank.llm.texts import ALPHANUMERIC, Texts, make_text_udf
from shelfrank.shipping import ship_package
from shelfrank.sources.scratch import materialize

_MATCH_SCHEMA = "item_id long, n_edits long, last_word long, is_short boolean"
_SEGMENTED_ITEMS_SCHEMA = (
    "item_id long, text string, is_short boolean, keys array<long>, starts array<long>"
)
# Items are segmented in batches of about this size, enough to detect phrases that recur among them.
_SEGMENTATION_BATCH_BYTES = 1 << 20

# A letter of a script written without spaces. The range skips the script lookup for other letters.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{InKatakana}"
    r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]]"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per document and matching ``benchmark`` item (``item_id``, ``text``).

    Texts are compared as word sequences, ignoring case, whitespace and punctuation. In scripts
    without spaces, such as Chinese, Japanese and Thai, every letter is a word. An item matches if
    its word-level edit distance is at most ``error_rate`` times its word count, rounded down. The
    output has ``doc_id``, ``text_hash`` and ``item_id``, plus ``n_edits`` and the 0-based
    ``last_word`` of the earliest match with the fewest edits.

    Every item with at least one word is searched for. Items shorter than ``min_words`` (counting
    two unspaced letters as one word) may match by chance, so they are flagged ``is_short`` for the
    caller to handle. A benchmark smaller than ``block_bytes`` is broadcast, which avoids shuffling
    document text.

    Null and empty texts never match, and long texts are not truncated. Null ids are preserved,
    duplicate items count once, and duplicate documents produce duplicate rows. Other columns are
    ignored regardless of name. If either input is empty, the result is empty.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate must lie in [0, 1) and min_words be positive")
    ship_package(docs.sparkSession)
    items = benchmark.select(
        col("item_id").cast("long"), _normalize_text("text").alias("text")
    )
    benchmark_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    items = (
        items.filter(col("text") != "")
        .distinct()
        .withColumn("is_short", _weighted_word_count(col("text")) < min_words)
        .groupBy(
            pmod(
                xxhash64("text"), lit(1 + benchmark_bytes // _SEGMENTATION_BATCH_BYTES)
            )
        )
        .applyInArrow(
            lambda batch: segment_items(batch, error_rate), _SEGMENTED_ITEMS_SCHEMA
        )
    )
    texts = docs.select("doc_id", text_hash(), _normalize_text("text").alias("text"))
    if benchmark_bytes < block_bytes:
        return _search_with_broadcast(texts, items)
    return _search_with_shuffle_join(texts, items, block_bytes)


def expand_items_with_lines(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Return each item plus, under the same id, each of its lines with at least ``min_words``.

    Searching for these also detects partial items in documents that have had lines removed.
    """
    lines = split("text", "\n")
    long_lines = F.filter(
        lines, lambda line: _weighted_word_count(_normalize_text(line)) >= min_words
    )
    passages = array_union(array("text"), long_lines)
    return benchmark.select("item_id", explode(passages).alias("text"))


def drop_contaminated_documents(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents that appear in ``matches``, preserving all columns."""
    contaminated_keys = materialize(
        matches.select("doc_id", "text_hash").distinct(), "leaking-documents"
    )
    return docs.join(
        contaminated_keys, document_join_condition(contaminated_keys, docs), "left_anti"
    )


def _normalize_text(text: Column | str) -> Column:
    """Lowercase, replace non-ASCII symbols with spaces, and pad letters of unspaced scripts."""
    cleaned = regexp_replace(lower(text), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    return regexp_replace(cleaned, _UNSPACED_SCRIPT_PATTERN + r"\p{M}*", " $0 ")


def _weighted_word_count(normalized_text: Column) -> Column:
    n_words = regexp_count(normalized_text, lit(r"[\p{L}\p{M}\p{N}]+"))
    return (
        n_words - regexp_count(normalized_text, lit(f" {_UNSPACED_SCRIPT_PATTERN}")) / 2
    )


def _search_with_broadcast(texts: DataFrame, items: DataFrame) -> DataFrame:
    spark = texts.sparkSession
    index = spark.sparkContext.broadcast(SegmentIndex(items.toArrow()))
    search_udf = make_text_udf(
        spark,
        lambda batch: index.value.search(batch),
        f"array<struct<{_MATCH_SCHEMA}>>",
    )
    return texts.select("doc_id", "text_hash", inline(search_udf("text")))


def _search_with_shuffle_join(
    texts: DataFrame, items: DataFrame, block_bytes: int
) -> DataFrame:
    """Shard the candidate documents and cogroup each shard with blocks of items sharing its keys.

    Join keys are deduplicated per shard, so a phrase found in most documents does not cause skew.
    """
    items = materialize(
        items.withColumn("item_no", monotonically_increasing_id()), "items"
    )
    text_bytes = octet_length("text").alias("size")
    segments = items.select("item_no", text_bytes, explode("keys").alias("key"))
    candidate_docs = materialize(
        _passing(texts, _build_key_filter(segments)), "suspects"
    )
    n_shards = (
        1 + (candidate_docs.agg(F.sum(text_bytes)).first()[0] or 0) // block_bytes
    )
    candidate_docs = candidate_docs.withColumn(
        "shard", pmod(xxhash64("doc_id", "text_hash"), n_shards)
    )

    shard_keys = candidate_docs.select("shard", explode("keys").alias("key")).distinct()
    shard_items = materialize(
        shard_keys.join(segments, "key").drop("key").distinct(), "wanted-items"
    )
    block_counts = shard_items.groupBy("shard").agg(
        ceil(F.sum("size") / block_bytes).alias("blocks")
    )
    item_block = pmod(xxhash64("item_no"), "blocks")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    block_items = (
        shard_items.join(block_counts, "shard")
        .join(items, "item_no")
        .withColumn("block", item_block)
    )
    block_texts = (
        candidate_docs.drop("keys")
        .join(block_counts, "shard")
        .withColumn("block", all_blocks)
    )

    task_key = struct("shard", "block").cast("string").alias("task")
    left = block_texts.select(task_key, *texts.columns).groupBy("task")
    right = block_items.select(task_key, *items.columns).groupBy("task")
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, text_hash long, {_MATCH_SCHEMA}"
    return left.cogroup(right).applyInArrow(_search_shard, schema)


def _build_key_filter(segments: DataFrame) -> Sieve:
    """Build a membership filter over all keys, collecting only its bounded number of cells."""
    key_filter = Sieve(segments.count())

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, bits = key_filter.marks(batch["key"].to_numpy().view(np.uint64))
            yield pa.record_batch({"cell": cells, "bits": bits.view(np.int64)})

    bitmasks = segments.select("key").mapInArrow(
        compute_bitmasks, "cell long, bits long"
    )
    cells, bits = bitmasks.groupBy("cell").agg(bit_or("bits")).toArrow().columns
    return key_filter.filled(cells.to_numpy(), bits.to_numpy().view(np.uint64))


def _passing(texts: DataFrame, key_filter: Sieve) -> DataFrame:
    """Return the texts with word n-grams that pass the filter, adding those n-grams' ``keys``."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(key_filter)

    def find_candidate_keys(batch: Texts) -> pa.Array:
        words = batch.words(ALPHANUMERIC)
        positions, keys = broadcast_filter.value.runs_in(words.hashes())
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, words.offsets), keys.view(np.int64)
        )

    keys = array_distinct(
        make_text_udf(texts.sparkSession, find_candidate_keys, "array<long>")("text")
    )
    # Use explode rather than a row filter, which would evaluate the UDF twice.
    return texts.withColumn(
        "keys", explode(F.filter(array(keys), lambda k: size(k) > 0))
    )


def _search_shard(texts: pa.Table, items: pa.Table) -> pa.Table:
    matches = SegmentIndex(items).search(Texts.of(texts["text"]))
    ids = texts.select(["doc_id", "text_hash"]).take(matches.value_parent_indices())
    columns = [*ids.columns, *matches.flatten().flatten()]
    return pa.table(columns, [*ids.column_names, *MATCH_FIELDS])
