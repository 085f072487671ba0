"""Turn raw documents into training token ids: filter, deduplicate, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also
contains the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, so extra columns pass through regardless of name. Every stage processes long texts without
truncation and accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, length, lit, size, when

from shelfrank.llm import jobs, line_dedup
from shelfrank.llm.bpe import BytePairCodec
from shelfrank.llm.decontamination import (
    find_contamination,
    expand_items_with_lines,
    drop_contaminated_documents,
)
from shelfrank.llm.jaccard_join import near_duplicates, deduplicate_by_component
from shelfrank.llm.quality_classifier import fit_quality_model
from shelfrank.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic, and texts that are null or have no words.

    Each row is scored independently on its full text, so duplicate rows get the same result.
    """
    model = fit_quality_model(docs, jobs.read_ratings(spark, sf_dir))
    return docs.filter(model.verdict(spark, "text", min_grade=jobs.CLEAN)["kept"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping each in only one document.

    A document that loses lines has ``n_chars`` recomputed and is dropped if no words remain. Other
    documents, including those with null text, are unchanged. Duplicate rows count as one document
    and lose the same lines. There is no limit on text or line length.
    """
    doc = col("doc")
    is_changed = col("n_dropped") > 0
    deduped_doc = doc.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        deduped_doc = deduped_doc.withField("n_chars", n_chars)
    has_words = col("kept_text").rlike(r"\S")
    # Use a generator instead of a filter, which would evaluate kept_text twice.
    output_rows = when(~is_changed, array(doc)).when(has_words, array(deduped_doc))
    return line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).select(
        inline(output_rows)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Rows with no words or no id are not clustered and are kept. Duplicate rows are reduced to one.
    Long texts are compared without truncation.
    """
    return deduplicate_by_component(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item, regardless of id. Null texts are kept.

    One long line of an item counts as a match, because line deduplication may have removed the
    others. Items under five words are ignored, since such phrases also occur in clean text. Long
    texts are searched without truncation, and duplicate rows get the same result.
    """
    passages_df = expand_items_with_lines(
        jobs.read_quality_labels(spark, sf_dir, "benchmark")
    )
    return drop_contaminated_documents(
        docs, find_contamination(docs, passages_df).filter("NOT is_short")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and whether they decode back to the original text.

    Null text is treated as empty, long texts are not truncated, and duplicate rows are preserved.
    """
    codec = BytePairCodec(spark, jobs.resolve_vocabulary_path(jobs.TOKENIZER_FILE))
    return docs.select(
        "doc_id", "text", codec.round_trip("text").alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        col("coded.ids").alias("token_ids"),
        (col("coded.decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = jobs.read_quality_labels(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
