"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<table>.parquet``. When an operator's output is as large as the corpus, its job reports counts
and digests instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfrank.llm import line_dedup, spelling, warc, whitening
from shelfrank.llm.bpe import BytePairCodec
from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.fertility import apply_fertility_rules
from shelfrank.llm.jaccard_join import near_duplicates
from shelfrank.llm.license_templates import FAMILY_PHRASES
from shelfrank.llm.licenses import scan_licenses
from shelfrank.llm.lm_scoring import cross_entropy_difference
from shelfrank.llm.minhash import MinHasher
from shelfrank.llm.minhash_dedup import minhash_duplicates
from shelfrank.llm.quality_classifier import fit_quality_model, classify_documents
from shelfrank.llm.suffix_dedup import remove_duplicate_substrings
from shelfrank.sources.scratch import ScratchFolder

JUNK, TOXIC, CLEAN = 0, 1, 2

TOKENIZER_FILE = "byte_bpe_50k.json"
FERTILITY_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")


def read_quality_labels(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels as grades: junk, well written but toxic, clean, or null if undetermined."""
    quality, toxic = col("quality"), col("toxic")
    toxicity_grade = when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    grade = when(quality == 0, JUNK).when(quality == 1, toxicity_grade)
    return read_quality_labels(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path under ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the clean subset and the full corpus."""
    clean_ratings = read_ratings(spark, data_dir).filter(col("grade") == CLEAN)
    return cross_entropy_difference(
        read_quality_labels(spark, data_dir, "documents"), clean_ratings
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, and keep those that are likely clean."""
    docs = read_quality_labels(spark, data_dir, "documents")
    return classify_documents(
        docs, fit_quality_model(docs, read_ratings(spark, data_dir)), CLEAN
    )


def fertility_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Evaluate each document on basic counts and tokenizer fertility with two public vocabularies."""
    paths = [
        resolve_vocabulary_path(filename, tokenizer_dir) for filename in FERTILITY_FILES
    ]
    return apply_fertility_rules(
        read_quality_labels(spark, data_dir, "documents"), paths
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_quality_labels(spark, data_dir, "documents")
    return near_duplicates(docs, shingle_words=4, threshold=0.85)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes, with the highest match score.

    The base columns give counts and positions for license family phrases only.
    """
    families = [template.label for template in FAMILY_PHRASES]

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    return (
        scan_licenses(read_quality_labels(spark, data_dir, "documents"))
        .withColumn(
            "base", F.filter("spans", lambda span: span["label"].isin(families))
        )
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.first_word").alias("first_word"),
            array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("spans").alias("labels"),
            coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
        )
    )


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing duplicate substrings of at least 100 bytes."""
    return remove_duplicate_substrings(
        read_quality_labels(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of deduplicating long lines found in three or more documents."""
    docs = read_quality_labels(spark, data_dir, "documents")
    return line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the closest match.

    ``n_short_items`` counts the items that are short enough to have matched by chance.
    """
    docs = read_quality_labels(spark, data_dir, "documents")
    matches = find_contamination(
        docs, read_quality_labels(spark, data_dir, "benchmark")
    )
    match_stats = matches.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        count_distinct(when(col("is_short"), struct("item_id"))).alias("n_short_items"),
        F.min(struct("n_edits", "item_id")).alias("closest"),
    )
    doc_ids = docs.select("doc_id")
    match_stats = match_stats.withColumnRenamed("doc_id", "leaking_id")
    return doc_ids.join(
        match_stats, col("doc_id").eqNullSafe(col("leaking_id")), "left"
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        *[zeroifnull(name).alias(name) for name in ("n_items", "n_short_items")],
        "closest.item_id",
        "closest.n_edits",
    )


def tokenization_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; report the token count and digests of both outputs."""
    codec = BytePairCodec(spark, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir))
    docs = read_quality_labels(spark, data_dir, "documents")
    token_ids_csv = array_join(col("coded.ids").cast("array<string>"), ",")
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records.

    Without ``output_dir``, the archives are temporary and last until the application ends.
    """
    archive_dir = output_dir or ScratchFolder(spark, "warc").path
    warc.write_warc(read_quality_labels(spark, data_dir, "pages"), archive_dir)
    return warc.read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents with MinHash at a Jaccard threshold of 0.85 on five-word shingles."""
    docs = read_quality_labels(spark, data_dir, "documents")
    return minhash_duplicates(docs, shingle_words=5, hasher=MinHasher(threshold=0.85))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 32, steps_per_unit: int = 64
) -> DataFrame:
    """Quantize the embeddings (rounding down) and whiten them along the top principal components."""
    vector = whitening.quantize_embedding("embedding", steps_per_unit).alias("vector")
    vectors = read_quality_labels(spark, data_dir, "embeddings").select(
        "vec_id", vector
    )
    return whitening.fit_transform_whitening(vectors, n_components)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group long words under spellings that are one edit away and at least ten times as frequent."""
    occurrences = spelling.word_occurrences(
        read_quality_labels(spark, data_dir, "documents")
    )
    return spelling.group_variants(spelling.count_words(occurrences))


JOBS = (
    cross_entropy_scores,
    quality_grades,
    fertility_verdicts,
    near_duplicate_classes,
    license_report,
    repeated_string_report,
    contamination_report,
    shared_line_report,
    tokenization_report,
    archive_pages,
    minhash_classes,
    whitened_embeddings,
    spelling_variants,
)
