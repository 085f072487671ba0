"""Boundary and edge-case tests for column expressions."""

import re
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from shelfrank.functions import features
from shelfrank.functions.hashing import key_hash
from shelfrank.functions.numeric import smoothed_ratio, weighted_sum
from shelfrank.functions.text import term_match_features
from shelfrank.presets import BLEND_WEIGHTS
from shelfrank.plans.impressions import term_tag_match
from shelfrank.session import create_local_dataframe
from shelfrank.shipping import ship_package
from shelfrank.sources import schemas
from tests.made_up_shop import write_synthetic_shop, write_rows


def evaluate_expressions(spark, schema, rows, expressions):
    return [
        tuple(row)
        for row in create_local_dataframe(spark, rows, schema)
        .select(*expressions)
        .collect()
    ]


def test_smoothed_ratio_is_not_clipped(spark):
    ratio = smoothed_ratio(col("a"), col("b"))
    actual = evaluate_expressions(
        spark, "a bigint, b bigint", [(1, 0), (0, 0), (5, 10), (None, 1)], [ratio]
    )
    assert actual == [(1_000_000,), (0,), (pytest.approx(0.49999995),), (None,)]


def test_weighted_sum_applies_blend_weights(spark):
    schema = "click double, order double, cart double, fav double"
    actual = evaluate_expressions(
        spark, schema, [(1, 2, 3, 4)], [weighted_sum(BLEND_WEIGHTS)]
    )
    assert actual == [(pytest.approx(2.15),)]


def test_time_features_use_iso_weekdays(spark):
    timestamps = [(datetime(2024, 1, 1, 0),), (datetime(2024, 1, 7, 23),), (None,)]
    actual = evaluate_expressions(
        spark, "t timestamp_ntz", timestamps, features.time_features(col("t")).values()
    )
    assert actual == [
        (0, 1, date(2024, 1, 1)),
        (23, 7, date(2024, 1, 7)),
        (None, None, None),
    ]


def test_product_is_new_for_thirty_calendar_days(spark):
    creation_dates = [
        datetime(2024, 2, 2),
        datetime(2024, 1, 2, 0, 1),
        datetime(2024, 1, 1, 23, 59),
        None,
    ]
    expressions = features.product_features(lit(date(2024, 2, 1))).values()
    schema = "merchant_count bigint, content_creation_date timestamp_ntz"
    actual = evaluate_expressions(
        spark, schema, zip([0, 1, 2, None], creation_dates), expressions
    )
    assert actual == [(0, -1, 1), (0, 30, 1), (1, 31, 0), (None, None, None)]


def test_price_features(spark):
    schema = (
        "original_price double, selling_price double, content_rate_avg double, "
        "content_review_count bigint, content_review_wth_media_count bigint"
    )
    rows = [(100, 80, 4.0, 0, 1), (50, 60, 4.01, 4, 1), (None,) * 5]
    assert evaluate_expressions(
        spark, schema, rows, features.price_features().values()
    ) == [
        pytest.approx((20, 0.2, 1e6, 0, 0)),
        pytest.approx((60 / 4.01, -0.2, 0.25, 1, 1)),
        (None,) * 5,
    ]


def test_user_bands_are_contiguous(spark):
    schema = "user_birth_year bigint, user_tenure_in_days bigint, user_gender string"
    rows = [
        (2001, 179, "female"),
        (2000, 180, "male"),
        (1980, 719, "Female"),
        (1979, 720, ""),
    ]
    expressions = features.user_features(["user_tenure_in_days", "user_gender"])
    assert evaluate_expressions(
        spark, schema, [*rows, (None,) * 3], expressions.values()
    ) == [
        (24, 1, 0, 0, 1, 0, 0, 1, 0),
        (25, 0, 1, 0, 0, 1, 0, 0, 1),
        (45, 0, 1, 0, 0, 1, 0, 0, 0),
        (46, 0, 0, 1, 0, 0, 1, 0, 0),
        (None,) * 9,
    ]


def test_omits_user_flags_when_source_columns_are_missing(spark):
    age_features = ["user_age", "user_is_young", "user_is_adult", "user_is_senior"]
    assert list(features.user_features([])) == age_features


@pytest.mark.filterwarnings("ignore:Possible (nested )?set")
@pytest.mark.parametrize("literal", [False, True])
def test_term_matches_agree_with_python(spark, literal):
    # Synthetic terms and tags, many of them deliberately malformed.
    terms = [
        "old",
        "r.d",
        "(",
        "[a",
        "a)",
        "*a",
        "\\",
        "",
        " ",
        "OLD",
        "x|gear",
        "^cold",
        "d.g",
    ]
    terms += [r"\w+ğ", "2+1", "é", "é", "🎒", "needle", None]
    terms += [
        "(.| )+",
        "(h|a|y| )*needle",
        "size {m}",
        "{s}",
        "[[]",
        "[a&&b]",
        "2{2}",
        "(a|b)+(",
    ]
    tags = [
        "cold gear",
        "old gear",
        "red rod",
        "old\ngear",
        "old\rgear",
        "old,gear",
        "",
        "(x)",
    ]
    tags += ["çğ", "221", "café", "a 🎒", "hay " * 5_000 + "needle", None]
    tags += ["size {m} red", "x [ y", "a", "{s}"]

    def reference_match(term, text):
        try:
            return int(term in text if literal else bool(re.search(term, text)))
        except re.error:
            return None

    ship_package(spark)
    cases = list(product(terms, tags))
    flags = term_match_features(col("term"), col("tags"), literal).values()
    assert evaluate_expressions(spark, "term string, tags string", cases, flags) == [
        (
            (None, None)
            if None in case
            else (reference_match(*map(" {} ".format, case)), reference_match(*case))
        )
        for case in cases
    ]


def test_term_tag_match_handles_patterns_unsupported_by_java_regex(spark, tmp_path):
    # Synthetic terms and tags.
    expected = {
        "(.| )+": 1,
        "size {m}": 1,
        "[[]": 1,
        "[[:upper:]]": 0,
        r"\p{Ll}+": 1,
        "(": None,
    }
    shop = write_synthetic_shop(tmp_path, empty=["train_sessions"])
    product = {"content_id_hashed": "p", "cv_tags": "size {m} [ red " * 1_400}
    impressions = [
        {**product, "session_id": "s", "search_term_normalized": term}
        for term in expected
    ]
    write_rows(
        tmp_path / "content_metadata.parquet", schemas.CONTENT_METADATA, [product]
    )
    write_rows(tmp_path / "test_sessions.parquet", schemas.TEST_SESSIONS, impressions)
    actual = {row[3]: row[4:] for row in term_tag_match(spark, shop).collect()}
    assert actual == {term: (flag, flag) for term, flag in expected.items()}


def test_key_hash_distinguishes_null_positions(spark):
    keys = [("x", None), (None, "x"), (None, None), ("", None)]
    assert (
        len(
            set(
                evaluate_expressions(
                    spark, "a string, b string", keys, [key_hash(["a", "b"])]
                )
            )
        )
        == 4
    )
