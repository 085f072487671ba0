"""License text detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the matching template n-grams. Matches from
the same occurrence share a diagonal: the document position minus the template position. An inserted
or deleted word shifts later matches to an adjacent diagonal, so nearby diagonals are merged into a
span, which is then verified by its edit distance from the template.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    lag,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfrank.llm.expressions import ascii_lower, text_hash, text_or_empty
from shelfrank.llm.license_templates import STANDARD_TEMPLATES, Template
from shelfrank.session import create_local_dataframe

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Per-template and total word limits, since the templates are broadcast.
MAX_TEMPLATE_WORDS = 50_000
MAX_TOTAL_WORDS = 2_000_000

_DOC_COLUMNS = ["doc_id", "text_hash", "n_words"]
# For edit distance, each template word is encoded as one character, starting at this code point.
_FIRST_CODE_POINT = 0x100
_UNKNOWN_WORD_SYMBOL = "?"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 4,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` that match a template for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is case-insensitive.
    A span has zero-based ``first_word`` and ``last_word``, the template's ``label`` and a ``score``
    of at least ``min_score``: one minus the word edit distance divided by the template length. A
    word only matches as part of an n-gram of ``gram_words`` words shared with the template.
    Diagonals up to ``max_drift`` apart are merged. Every occurrence of an exact template is
    reported, including overlapping ones.

    Null or empty text has no words or spans, and long text is not truncated. Null ids are
    preserved, and duplicate rows produce duplicate results. Other columns are ignored regardless
    of name, and empty input returns no rows.
    """
    ngrams, metadata, widths = _build_template_tables(
        docs.sparkSession, templates, gram_words, max_drift
    )
    votes = (
        _find_ngram_matches(docs, ngrams, widths)
        .repartition("doc_id", "text_hash")
        .groupBy(
            *_DOC_COLUMNS,
            "template",
            (col("place") - col("template_place")).alias("diagonal"),
        )
        .agg(
            collect_set(struct("place", "template_place")).alias("votes"),
            count_if("opens_text").alias("n_rows"),
        )
        .join(broadcast(metadata), "template", "left")
    )

    n_rows = F.max("n_rows").alias("n_rows")
    diagonal_window = Window.partitionBy(*_DOC_COLUMNS, "template").orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "drift"
    )
    bands = (
        votes.withColumn("opens_band", is_band_start)
        .withColumn("band", count_if("opens_band").over(diagonal_window))
        .groupBy(*_DOC_COLUMNS, "template", "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"), n_rows)
        .join(broadcast(metadata), "template", "left")
    )

    threshold = when(col("exact"), 1.0).otherwise(min_score)
    has_enough_votes = F.size("votes") * col("width") >= threshold * length("spelling")
    score = 1 - levenshtein(_encode_span(), "spelling") / length("spelling")
    span = struct(
        array_min("votes.place").cast("long").alias("first_word"),
        (array_max("votes.place") + col("width") - 1).cast("long").alias("last_word"),
        "label",
        "score",
    )
    spans = sort_array(collect_list(when(col("score") >= threshold, span)))
    return (
        bands.withColumn("score", when(has_enough_votes, score))
        .groupBy(*_DOC_COLUMNS)
        .agg(spans.alias("spans"), n_rows)
        .withColumn("row_no", explode(sequence(lit(1), "n_rows")))
        .select("doc_id", "n_words", "spans")
    )


def _find_ngram_matches(
    docs: DataFrame, template_ngrams: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the positions of matching n-grams, plus each document's first n-gram, matched or not.

    The first n-gram is flagged ``opens_text``. It appears on its diagonal once per input row, so
    counting it gives the number of duplicate rows.
    """
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)
    offsets = range(max(widths))
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"w{offset}")
        for offset in offsets
    ]
    word_cols = [col(f"run.w{offset}") for offset in offsets]
    hashes = array(*(xxhash64(*word_cols[:width]) for width in widths))
    words_match = F.slice(array(*word_cols), 1, F.size("gram")) == col("gram")
    return (
        docs.select("doc_id", text_hash(), words.alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .select(
            *_DOC_COLUMNS, posexplode_outer(arrays_zip(*shifted)).alias("place", "run")
        )
        .select("*", posexplode(hashes).alias("width_no", "run_hash"))
        .join(
            broadcast(template_ngrams),
            (col("run_hash") == col("gram_hash")) & words_match,
            "left",
        )
        .withColumn("opens_text", (zeroifnull("place") == 0) & (col("width_no") == 0))
        .filter(col("template").isNotNull() | col("opens_text"))
        .select(*_DOC_COLUMNS, "template", "place", "template_place", "opens_text")
    )


def _encode_span() -> Column:
    """Rebuild a span from its sorted votes in the template's one-character-per-word encoding."""
    width = col("width")

    def encode_vote(vote: Column, index: Column) -> Column:
        step = coalesce(vote["place"] - get("votes", index - 1)["place"], width)
        n_new_words = least(step, width)
        symbols = substring(
            "spelling", vote["template_place"] + width - n_new_words + 1, n_new_words
        )
        return concat(repeat(lit(_UNKNOWN_WORD_SYMBOL), step - n_new_words), symbols)

    return array_join(transform("votes", encode_vote), "")


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template], gram_words: int, max_drift: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the template n-gram table, template metadata table and distinct n-gram widths."""
    tokenized = [
        re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    sizes = [len(words) for words in tokenized]
    if not sizes or min(sizes) < 1 or max(sizes) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Give at least one template, each of 1 to {MAX_TEMPLATE_WORDS} words"
        )
    if sum(sizes) > MAX_TOTAL_WORDS:
        raise ValueError(f"Scan for at most {MAX_TOTAL_WORDS} template words at a time")

    ngram_rows, metadata_rows = [], []
    for template_id, (template, words) in enumerate(
        zip(templates, tokenized, strict=True)
    ):
        width = min(gram_words, len(words))
        ngram_rows += [
            (template_id, pos, words[pos : pos + width])
            for pos in range(len(words) - width + 1)
        ]
        word_to_symbol = {
            word: chr(_FIRST_CODE_POINT + pos) for pos, word in enumerate(words)
        }
        # Cap drift well below the template length so consecutive occurrences are not merged.
        drift = 0 if template.exact else min(max_drift, len(words) // 4)
        encoded_text = "".join(map(word_to_symbol.get, words))
        metadata_rows.append(
            (template_id, template.label, template.exact, width, drift, encoded_text)
        )
    ngrams = create_local_dataframe(
        spark, ngram_rows, "template int, template_place int, gram array<string>"
    )
    metadata_schema = "template int, label string, exact boolean, width int, drift int, spelling string"
    return (
        ngrams.withColumn("gram_hash", xxhash64("gram")),
        create_local_dataframe(spark, metadata_rows, metadata_schema),
        sorted({min(gram_words, size) for size in sizes}),
    )
