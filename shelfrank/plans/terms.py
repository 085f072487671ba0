"""Job that audits search terms against the full product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from shelfrank.columns import PRODUCT, TERM
from shelfrank.functions.text import needs_python, term_match_features
from shelfrank.operators.joins import look_up
from shelfrank.operators.term_counts import count_matching_texts
from shelfrank.session import repartition_small_scan
from shelfrank.sources.schemas import CONTENT_METADATA
from shelfrank.sources.scratch import materialize
from shelfrank.sources.shop import Shop


def audit_terms_against_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that match nothing, miss products, or are invalid or match differently as regexes.

    Returns one row per distinct term, with its ``impressions`` and the number of products whose
    tags it matches as an unanchored regex (``pattern_products``), a space-delimited regex
    (``word_products``) and a literal (``literal_products``). ``unshown_products`` counts unanchored
    matches with no impressions for the term. Regex counts are null for invalid patterns. Null terms
    and tags are ignored.
    """
    shop = Shop(spark, data_dir)
    catalogue = shop.read(CONTENT_METADATA).select(
        PRODUCT, col("cv_tags").alias("text")
    )
    impressions = (
        shop.impressions()
        .select(col(TERM).alias("term"), PRODUCT)
        .dropna(subset="term")
    )
    term_products = materialize(
        impressions.groupBy("term", PRODUCT).count(), "shown-pairs"
    )
    term = col("term")
    with_python = needs_python(term_products, "term")

    _, matches = term_match_features(
        term, col("text"), with_python=with_python
    ).values()
    by_term = (
        look_up(term_products, catalogue, [PRODUCT])
        .withColumn("matches", matches)
        .groupBy("term")
    )
    agg_exprs = F.sum("count").alias("impressions"), zeroifnull(F.sum("matches")).alias(
        "shown"
    )
    terms = materialize(by_term.agg(*agg_exprs), "terms")

    match_counts = count_matching_texts(
        terms, repartition_small_scan(catalogue, PRODUCT)
    )
    # Regardless of the input text, a match flag is null if and only if its pattern is invalid.
    word_match, pattern_match = term_match_features(
        term, lit(""), with_python=with_python
    ).values()
    pattern_count = when(pattern_match.isNotNull(), zeroifnull("as_pattern"))
    return terms.join(match_counts, "term", "left").select(
        term.alias(TERM),
        "impressions",
        pattern_count.alias("pattern_products"),
        when(word_match.isNotNull(), zeroifnull("as_words")).alias("word_products"),
        (pattern_count - col("shown")).alias("unshown_products"),
        zeroifnull("literally").alias("literal_products"),
    )


JOBS = (audit_terms_against_catalogue,)
