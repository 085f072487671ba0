"""Tests for packing columns into one double array per row for transfer to Python."""

import numpy as np

from shelfrank.functions.numeric import to_double_array, from_double_arrays
from shelfrank.session import create_local_dataframe


def test_columns_round_trip_through_double_array(spark):
    df = create_local_dataframe(
        spark, [(1, 0.5), (None, 2.0), (3, None)], "a int, b double"
    )
    packed, empty = (
        df.select(to_double_array("ab"), to_double_array([])).toArrow().columns
    )
    expected = {"a": np.array([np.nan, 3]), "b": np.array([2, np.nan])}
    np.testing.assert_equal(
        from_double_arrays(packed.combine_chunks()[1:], "ab"), expected
    )
    assert from_double_arrays(empty.combine_chunks(), []) == {}
