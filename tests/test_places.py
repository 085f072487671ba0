"""Tests that lookarounds, large repeat counts, atomic groups and possessive quantifiers avoid backtracking."""

import random
import re
import time

import pytest
import regex
from pyspark.sql.functions import col, lit
from shelfrank.functions.text import term_match_features
from shelfrank.shipping import ship_package

ATOMS = ["a", "b", "é", " ", ".", r"\w", r"\s", "[ab]", "[^a]", r"\n"]
ANCHORS = ["^", "$", r"\b", r"\A", "(?m:^)", "(?m:$)"]
QUANTIFIERS = ["", "", "", "*", "+", "?", "*?", "{2}", "{0}", "{1,3}", "{2,}", "{,2}"]
LAZY_QUANTIFIERS = ["+?", "??", "{1,3}?", "{2,}?"]
POSSESSIVE_QUANTIFIERS = ["*+", "++", "?+", "{1,2}+"]


def generate_pattern(rng, lookarounds, depth=2):
    def generate_element():
        kind = rng.random() if depth else 1
        if kind < 0.25:
            return f"(?{rng.choice(lookarounds)}{generate_pattern(rng, lookarounds, depth - 1)})"
        if kind < 0.5:
            return f"(?:{generate_pattern(rng, lookarounds, depth - 1)}){rng.choice(QUANTIFIERS)}"
        if rng.random() < 0.2:
            return rng.choice(ANCHORS)
        return rng.choice(ATOMS) + rng.choice(QUANTIFIERS + POSSESSIVE_QUANTIFIERS)

    lengths = [rng.randint(1, 3) for _ in range(rng.choice([1, 1, 2]))]
    return "|".join(
        "".join(generate_element() for _ in range(length)) for length in lengths
    )


def generate_atomic_group_body(rng, depth=2):
    def generate_element():
        if depth and rng.random() < 0.5:
            body = f"(?{rng.choice(':::>>=!')}{generate_atomic_group_body(rng, depth - 1)})"
        else:
            body = rng.choice(["a", "a", "b", ".", "[ab]", "(?:)", r"(?:\b)"])
        return body + rng.choice(QUANTIFIERS + LAZY_QUANTIFIERS)

    lengths = [rng.randint(1, 2) for _ in range(rng.choice([1, 2]))]
    return "|".join(
        "".join(generate_element() for _ in range(length)) for length in lengths
    )


@pytest.mark.parametrize("term", ["(?=.*.*.*#)red", "(?=(?>.*.*.*#))red"])
def test_term_matching_avoids_catastrophic_backtracking_in_lookahead(spark, term):
    ship_package(spark)
    tags = ["red " * 5_000, "red " * 5_000 + "#", "", None]
    df = spark.createDataFrame(list(enumerate(tags)), "id int, tags string")
    match_columns = term_match_features(lit(term), col("tags"))
    actual = (
        df.withColumns(match_columns).orderBy("id").select(*match_columns).collect()
    )
    assert [tuple(row) for row in actual] == [(0, 0), (1, 1), (0, 0), (None, None)]
