"""Removing lines that many documents share, such as footers, with built-in functions only.

Only hashes of lines are sorted. What comes back for a document is a compressed bitmap of the lines
it keeps, which can be stored and applied to the text later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    asc_nulls_last,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    dense_rank,
    desc_nulls_last,
    first,
    flatten,
    get,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from shelfrank.llm.expressions import (
    ascii_lower,
    document_join_condition,
    text_hash,
    text_or_empty,
)
from shelfrank.sources.scratch import materialize

_WHITESPACE = " \t\n\v\f\r"
# Use two independent 64-bit hashes, since a single one would collide at a few billion lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    largest_id_keeps: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and keep bitmap ``flips`` for documents with lines to drop.

    Text is split on line feeds. The deduplication key is the line with surrounding whitespace
    trimmed and A-Z lowercased. A key of at least ``min_chars`` characters that occurs in at least
    ``min_docs`` documents is retained only in the document with the largest (or smallest) id,
    including any repeats within that document.

    The bitmap is run-length encoded: it starts as "keep" and toggles at each line number in
    ``flips``, so ``[2, 5]`` drops lines 2, 3 and 4.

    Null or empty text is treated as one empty line. Rows with the same id count as one document, as
    do all rows with a null id, which have the lowest retention priority. Long texts and lines are
    not truncated. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    numbered_lines = posexplode(_split_lines()).alias("line_no", "line")
    trimmed_line = btrim("line", lit(_WHITESPACE))
    hashes = xxhash64("key").alias(_HASH_COLUMNS[0]), xxhash64(lit(1), "key").alias(
        _HASH_COLUMNS[1]
    )
    lines = materialize(
        docs.select("doc_id", text_hash(), "text")
        .select("doc_id", "text_hash", numbered_lines)
        .filter(length(trimmed_line) >= min_chars)
        .withColumn("key", ascii_lower(trimmed_line))
        .select(*hashes, "doc_id", "text_hash", "line_no"),
        "line-hashes",
    )

    doc_order = (desc_nulls_last if largest_id_keeps else asc_nulls_last)("doc_id")
    hash_window = Window.partitionBy(*_HASH_COLUMNS, "slice").orderBy(
        doc_order, "line_no"
    )
    unbounded_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    skewed_hashes = _find_skewed_hashes(
        lines, (F.max if largest_id_keeps else F.min)("doc_id")
    )
    dropped_lines = (
        lines.join(broadcast(skewed_hashes), _HASH_COLUMNS, "left")
        .withColumn("slice", pmod(xxhash64("doc_id", "line_no"), "slices"))
        .repartitionByRange(*_HASH_COLUMNS, "slice")
        .withColumn("keeper", coalesce("keeper", first("doc_id").over(hash_window)))
        .withColumn("doc_no", dense_rank().over(hash_window.orderBy(doc_order)))
        .withColumn(
            "n_docs", coalesce("n_docs", F.max("doc_no").over(unbounded_window))
        )
        .filter((col("n_docs") >= min_docs) & ~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line_no").alias("line_nos"))
    )
    next_line_nos = transform("line_nos", lambda line_no: line_no + 1)
    flips = concat(
        array_except("line_nos", next_line_nos), array_except(next_line_nos, "line_nos")
    )
    return materialize(
        dropped_lines.select("doc_id", "text_hash", sort_array(flips).alias("flips")),
        "keep-bitmaps",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``n_lines``, ``n_dropped`` and ``kept_text``.

    The bitmaps are applied with a shuffle hash join to avoid sorting the document text.
    """
    run_boundaries = concat(
        array(lit(0)), coalesce("flips", array()), array(size("lines"))
    )

    def get_run_lines(run_index: Column) -> Column:
        start = get("edges", run_index)
        end = get("edges", run_index + 1)
        return F.slice("lines", start + 1, end - start)

    kept_lines = flatten(
        transform(sequence(lit(0), size("edges") - 1, lit(2)), get_run_lines)
    )
    return (
        docs.join(
            bitmaps.hint("shuffle_hash"), document_join_condition(bitmaps, docs), "left"
        )
        .select(
            struct(docs["*"]).alias("doc"),
            bitmaps["flips"],
            _split_lines().alias("lines"),
        )
        .withColumn("edges", run_boundaries)
        .withColumn("kept", kept_lines)
        .select(
            "doc",
            size("lines").cast("long").alias("n_lines"),
            (size("lines") - size("kept")).cast("long").alias("n_dropped"),
            array_join("kept", "\n").alias("kept_text"),
        )
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _find_skewed_hashes(lines: DataFrame, retained_doc_agg: Column) -> DataFrame:
    """Find hashes with more rows than an average partition; there are fewer of these than partitions.

    Their rows are salted across ``slices`` ranges. No single range then sees all rows for a hash, so
    the id of the document that retains the line and the document count are aggregated here.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = 1 + lines.count() // n_partitions
    slice_counts = lines.groupBy(*_HASH_COLUMNS).agg(
        ceil(count("*") / rows_per_partition).alias("slices")
    )
    return materialize(
        lines.join(broadcast(slice_counts.filter("slices > 1")), _HASH_COLUMNS)
        .groupBy(*_HASH_COLUMNS, "slices")
        .agg(
            retained_doc_agg.alias("keeper"),
            count_distinct(struct("doc_id")).alias("n_docs"),
        ),
        "crowded-lines",
    )
