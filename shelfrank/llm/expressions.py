"""Column expressions shared by the document operators. All of them run in the JVM."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
    xxhash64,
)


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(column_name, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the faster ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def text_hash() -> Column:
    """Hash the text. With ``doc_id``, this identifies a row even if ids are null or duplicated."""
    return xxhash64("text").alias("text_hash")


def document_join_condition(keyed_df: DataFrame, docs: DataFrame) -> Column:
    """Build the condition joining rows keyed by ``doc_id`` and ``text_hash`` to their documents."""
    same_text = keyed_df["text_hash"] == xxhash64(docs["text"])
    return keyed_df["doc_id"].eqNullSafe(docs["doc_id"]) & same_text
