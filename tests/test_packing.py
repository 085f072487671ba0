"""Tests for lossless bit packing and unpacking of columns."""

from itertools import product

import pytest

from shelfrank.functions.packing import BitField, with_words, unpack_all_columns
from shelfrank.session import create_local_dataframe
from tests.support import collect_sorted_rows

FIELDS = {
    "flag": BitField(2),
    "absent": BitField(26),
    "share": BitField(8),
    "days": BitField(8, lowest=-4),
}
WORD_LAYOUTS = {
    "all": FIELDS | {"clicks": BitField(20)},
    "unused": {"missing": BitField(8)},
}
INPUT_SCHEMA = "flag tinyint, days int, clicks bigint, share double"


def test_in_range_and_overflow_values_round_trip_through_shuffle(spark):
    flags = [None, 0, 1, 2, 3, -1]
    days = [None, -4, 0, 250, 251, -5, 2**31 - 1]
    clicks = [None, 0, 2**20 - 2, 2**20 - 1, -1, 2**63 - 1, -(2**63)]
    df = create_local_dataframe(
        spark, product(flags, days, clicks, [0.5]), INPUT_SCHEMA
    )
    packed = with_words(df.repartition(2), WORD_LAYOUTS)
    assert packed.filter("_spare_all IS NULL").count() == 4 * 4 * 3
    unpacked = unpack_all_columns(
        packed.drop("flag", "days", "clicks").repartition(3), WORD_LAYOUTS
    )
    assert dict(unpacked.dtypes) == dict(df.dtypes)
    assert collect_sorted_rows(unpacked.select(df.columns)) == collect_sorted_rows(df)


def test_layout_exceeding_word_size_is_rejected(spark):
    with pytest.raises(ValueError, match="65 bits"):
        with_words(
            create_local_dataframe(spark, [], INPUT_SCHEMA),
            {"all": FIELDS | {"clicks": BitField(21)}},
        )
