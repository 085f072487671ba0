"""Tests that training rows retain only median imputation inputs when only test rows are scored."""

import pytest

from shelfrank.columns import HOUR, SESSION
from shelfrank.plans import feature_set
from shelfrank.plans.feature_set import FeatureSet, build_shop_features
from shelfrank.sources.shop import Shop
from tests.support import assert_tables_equal


@pytest.fixture
def shuffled(spark, sample_shop, monkeypatch):
    """Capture the training rows just before they are packed for the product and session shuffles."""
    captured_dfs, pack = [], feature_set.with_words
    monkeypatch.setattr(
        feature_set,
        "with_words",
        lambda df, layouts: captured_dfs.append(df) or pack(df, layouts),
    )
    build_shop_features(Shop(spark, sample_shop), for_scoring=True)
    return [df.where("side = 'train'") for df in captured_dfs]


def test_scoring_mode_preserves_fill_values_and_test_rows(spark, odd_shop):
    full, pruned = (
        FeatureSet(Shop(spark, odd_shop), for_scoring=for_scoring)
        for for_scoring in (False, True)
    )
    assert pruned.imputer == full.imputer
    assert_tables_equal(pruned.test, full.test)


def test_product_shuffle_omits_hours_and_user_bands_for_training_rows(shuffled):
    pdf = shuffled[0].toPandas()
    assert set(pdf[HOUR].dropna().dt.hour) == {0}
    assert not pdf[["user_search_impr", "user_is_young", "user_is_male"]].count().any()
    assert pdf[["user_age", "user_total_click"]].count().all()


def test_session_shuffle_omits_timestamps_and_unused_counts_for_training_rows(shuffled):
    pdf = shuffled[1].toPandas()
    unused_columns = [
        HOUR,
        "content_review_wth_media_count",
        "user_content_total_cart",
        "is_new_product",
    ]
    assert not pdf[unused_columns].count().any()
    assert pdf[["content_review_count", "user_content_total_click"]].count().all()


def test_training_rows_are_stored_with_null_session_id(spark, odd_shop):
    stored_pdf = FeatureSet(Shop(spark, odd_shop), for_scoring=True).raw.toPandas()
    assert set(stored_pdf["side"]) == {"train", "test"}
    assert (
        stored_pdf[SESSION].isna().tolist() == (stored_pdf["side"] == "train").tolist()
    )
