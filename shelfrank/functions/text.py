"""Match search terms against product tags.

Most terms are plain text and use a substring search. A *JVM-safe* pattern, for which Java's
backtracking engine is known to run in linear time with Perl semantics, is matched in the JVM. All
other terms fall back to the automaton in ``patterns``, which also validates them.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    contains,
    lit,
    regexp_like,
    regexp_replace,
    try_reflect,
    when,
)

from shelfrank.functions.numeric import to_indicator
from shelfrank.functions.patterns import PATTERN_SIGNS, compile_pattern
from shelfrank.shipping import ship_package

# UNIX_LINES mode: line feed is the only line terminator.
_JAVA_FLAGS = "(?d)"

# Literals, dots, anchors, plain groups, alternations and unclosed brackets.
_NO_QUANTIFIER_PATTERN = r"[^\\?*+\]{}]*+"
# One optional element, or one repeated character at the start of a word, so a run is scanned once.
_QUANTIFIER = r"(?<=[^(|^$])\?|(?<=[\p{L}\p{N}])(?<![^ ].)\+"
_AT_MOST_TWO_ALTERNATIONS = r"(?!(?:[^|]*+\|){3})"
_JVM_SAFE_PATTERN = rf"(?=.{{0,500}}+\z){_AT_MOST_TWO_ALTERNATIONS}{_NO_QUANTIFIER_PATTERN}(?:{_QUANTIFIER})?{_NO_QUANTIFIER_PATTERN}\z"
_JVM_UNSAFE_PATTERN = rf"(?s)\A(?=.*?{PATTERN_SIGNS})(?!{_JVM_SAFE_PATTERN})"
# A leading repeat does not affect whether a search matches, but rescans a run from every position.
_LEADING_REPEAT = r"\A([\p{L}\p{N}])\+"


def needs_automaton(term: Column) -> Column:
    """Return whether a term is a regex that is not known to be JVM-safe."""
    return term.rlike(_JVM_UNSAFE_PATTERN)


def needs_python(df: DataFrame, term_col: str) -> bool:
    """Return whether any term ``needs_automaton``. If so, ship the package to the executors."""
    if not df.filter(needs_automaton(col(term_col))).count():
        return False
    ship_package(df.sparkSession)
    return True


def term_match_features(
    term: Column, tags: Column, literal: bool = False, with_python: bool = True
) -> dict[str, Column]:
    """Return indicators for a space-delimited match and for any match of the term in the tags.

    The term is a Perl-style regex unless ``literal`` is set; a malformed regex yields null. Matching
    is case-sensitive and does not normalize Unicode. Only values that need the automaton are sent
    to the Python UDF, and ``with_python`` can be disabled if no term needs it.
    """
    is_plain = ~term.rlike(PATTERN_SIGNS)
    is_jvm_unsafe = needs_automaton(term)

    def contains_match(text: Column, pattern: Column) -> Column:
        if literal:
            return contains(text, pattern)
        is_match = when(is_plain, contains(text, pattern))
        if with_python:
            udf_args = when(is_jvm_unsafe, text), when(is_jvm_unsafe, pattern)
            is_match = is_match.when(
                is_jvm_unsafe, arrow_udf(_regex_search_batch, "boolean")(*udf_args)
            )
        return is_match.otherwise(_matches_in_jvm(text, pattern))

    return {
        "term_exact_word_match": to_indicator(
            contains_match(_pad_with_spaces(tags), _pad_with_spaces(term))
        ),
        "term_in_cv_tags": to_indicator(contains_match(tags, term)),
    }


def _matches_in_jvm(text: Column, pattern: Column) -> Column:
    """Validate the regex before matching, since a malformed one in ``regexp_like`` fails the job."""
    java_regex = concat(
        lit(_JAVA_FLAGS), regexp_replace(pattern, _LEADING_REPEAT, "$1")
    )
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), java_regex)
    return regexp_like(text, compiled)


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _regex_search_batch(texts: pa.Array, patterns: pa.Array) -> pa.Array:
    """Group rows by pattern and search each group's texts in a single call."""
    valid_indices = np.flatnonzero(
        np.logical_and(texts.is_valid(), patterns.is_valid())
    )
    indices_by_pattern = defaultdict(list)
    for index, pattern_str in zip(
        valid_indices, patterns.take(valid_indices).to_pylist()
    ):
        indices_by_pattern[pattern_str].append(index)
    is_match = np.zeros(len(texts), bool)
    is_null = np.ones(len(texts), bool)
    for pattern_str, indices in indices_by_pattern.items():
        if pattern := compile_pattern(pattern_str):
            is_match[indices], is_null[indices] = (
                pattern.search(texts.take(indices).to_pylist()),
                False,
            )
    return pa.array(is_match, mask=is_null)
