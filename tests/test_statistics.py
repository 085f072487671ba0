"""Tests comparing medians, binning, imputation, z-scores and correlations with NumPy and pandas."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfrank.operators import quantiles
from shelfrank.operators.imputation import Imputer
from shelfrank.operators.zscores import with_zscores
from shelfrank.plans import features, features_sql, inputs, screening, screening_sql
from shelfrank.plans.recipe import Recipe
from shelfrank.presets import FEATURES, MEDIAN_FILLED
from shelfrank.session import create_local_dataframe
from tests.support import collect_sorted_rows, run_sql

ROWS = 20_000


@pytest.fixture(scope="module")
def awkward():
    """Generate edge-case columns with clustered, wide-ranging, tied and nearly equal values."""
    rng = np.random.default_rng(7)
    return pd.DataFrame(
        {
            "bell": rng.normal(size=ROWS),
            "wide": rng.choice([-1, 1], ROWS) * 10.0 ** rng.uniform(-12, 12, ROWS),
            "bunched": 1e9 + rng.uniform(size=ROWS) ** 8,
            "adjacent": 1 + rng.integers(0, 900, ROWS) * np.finfo(float).eps,
            "hot": np.where(rng.uniform(size=ROWS) < 0.4, 2.5, rng.uniform(2, 3, ROWS)),
            "rare": (np.arange(ROWS) == 5) * 1.0,
            "zeros": rng.choice([0.0, -0.0], ROWS),
        }
    )


def pandas_to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf))


def assert_equal_frequency_bins(values, bins):
    assert all(lower[1] < upper[0] for lower, upper in pairwise(bins))
    assert min(2, len(np.unique(values))) <= len(bins) <= 255
    assert sum(row_count for _, _, row_count in bins) == len(values)
    for low, high, row_count in bins:
        distinct, counts = np.unique(
            values[(values >= low) & (values <= high)], return_counts=True
        )
        assert (distinct[0], distinct[-1], counts.sum()) == (low, high, row_count)
        assert row_count - counts.max() <= len(values) / 100


@pytest.mark.parametrize("rows", [ROWS, ROWS - 1])
def test_medians_are_exact(spark, awkward, rows):
    actual = quantiles.exact_medians(
        pandas_to_spark(spark, awkward[:rows]), list(awkward)
    )
    assert actual == {
        name: (rows, np.median(values[:rows])) for name, values in awkward.items()
    }


def test_quantile_bins_are_balanced_and_keep_ties_together(spark, awkward):
    bins_by_column = quantiles.quantile_bins(
        pandas_to_spark(spark, awkward), list(awkward), 255
    )
    for name, bins in bins_by_column.items():
        assert_equal_frequency_bins(
            awkward[name].to_numpy(), [bin_stats[:3] for bin_stats in bins]
        )


def test_imputer_fills_nulls_with_training_median_or_zero(spark):
    schema = "age int, blank double, flag tinyint, note string"
    train_df = create_local_dataframe(
        spark, [(age, None, 1, None) for age in (1, 2, 3, 10, None)], schema
    )
    imputer = Imputer.fit(
        train_df, ["age", "blank", "flag"], median_filled=["age", "blank"]
    )
    test_df = create_local_dataframe(
        spark, [(None, None, None, None), (1000, float("nan"), 1, "x")], schema
    )
    assert collect_sorted_rows(imputer.transform(test_df)) == [
        (2.5, 0.0, 0.0, None),
        (1000.0, pytest.approx(float("nan"), nan_ok=True), 1.0, "x"),
    ]


def test_fill_values_round_trip_through_parquet(spark, tmp_path):
    imputer = Imputer({name: i / 3 for i, name in enumerate(FEATURES)})
    recipe = Recipe(imputer, literal_terms=True)
    recipe.table(spark).write.parquet(str(tmp_path / "fill"))
    assert Recipe.load(spark, str(tmp_path / "fill")) == recipe


def test_zscores_are_null_for_single_values_and_zero_for_constant_groups(spark):
    prices = {
        "spread": [10, 20, 30, None],
        "equal": [0.1, 0.1, 0.1],
        "alone": [7, None],
    }
    rows = [
        (group, price)
        for group, group_prices in prices.items()
        for price in group_prices
    ]
    scored = with_zscores(
        create_local_dataframe(spark, rows, "g string, p double"), ["g"], {"z": "p"}
    )
    expected = [None, None, 0, 0, 0, None, pytest.approx(-1), 0, pytest.approx(1)]
    assert [z for _, _, z in collect_sorted_rows(scored)] == expected


def test_quantile_bins_job_covers_every_feature_in_fit_split(spark, odd_splits):
    fit_pdf = pd.read_parquet(f"{odd_splits}/fit")
    actual = collect_sorted_rows(features.feature_quantile_bins(spark, odd_splits))
    for name in FEATURES:
        feature_bins = [row[1:] for row in actual if row[0] == name]
        assert [row[0] for row in feature_bins] == list(range(1, len(feature_bins) + 1))
        assert_equal_frequency_bins(
            fit_pdf[name].to_numpy(), [row[1:] for row in feature_bins]
        )


def test_approximate_medians_are_within_rank_tolerance(spark, sample_shop):
    train_pdf = (
        run_sql(sample_shop, features_sql.RAW_FEATURES)
        .to_pandas()
        .query("side == 'train'")
    )
    actual = features.approx_train_medians(spark, sample_shop).collect()
    assert sorted(row.feature for row in actual) == sorted(MEDIAN_FILLED)
    for name, count, median in actual:
        values = train_pdf[name].dropna()
        assert count == len(values)
        assert (
            max((values < median - 1e-9).mean(), (values > median + 1e-9).mean())
            <= 0.501
        )


def test_approximate_spearman_is_close_to_exact(spark, odd_shop, odd_splits):
    exact = run_sql(odd_shop, screening_sql.ALL_SPEARMAN).to_pylist()
    expected = {(row["label"], row["feature"]): row["abs_spearman"] for row in exact}
    actual = screening.approx_feature_spearman(spark, odd_splits).collect()
    assert {row[:2]: row.abs_spearman for row in actual} == pytest.approx(
        expected, abs=0.004
    )


def test_approximate_distinct_key_counts_are_close_to_exact(spark, odd_shop):
    key_columns = {"user": "user_id_hashed", "product": "content_id_hashed"}
    actual = inputs.approx_signal_key_counts(spark, odd_shop).collect()
    assert len({row[:2] for row in actual}) == 9
    for log_name, key_kind, row_count, approx_key_count in actual:
        log = pd.read_parquet(f"{odd_shop}/{log_name}.parquet")
        keys = [
            key_columns.get(kind, "search_term_normalized")
            for kind in key_kind.split("_")
        ]
        assert row_count == len(log)
        assert approx_key_count == pytest.approx(
            len(log.drop_duplicates(keys)), rel=0.03
        )
