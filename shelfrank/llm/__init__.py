"""Prepare a text corpus for language model training: score, filter, deduplicate, tokenize.

The operators take a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. They read
only the columns they need, so extra columns never cause name collisions. ``jobs`` applies each
operator to the tables in a data directory. Nothing else in the library depends on this subpackage.
"""
