"""Tests for compression and column pruning in stored feature tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfrank import presets
from shelfrank.columns import PRODUCT
from shelfrank.plans import evaluation, explanation, features, scoring, screening
from shelfrank.plans.features import build_feature_tables
from shelfrank.sources.scratch import ScratchFolder


def get_compression_codecs(directory):
    footers = [pq.read_metadata(path) for path in Path(directory).glob("*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_feature_tables_use_zstd_compression(spark, odd_shop, tmp_path):
    build_feature_tables(spark, odd_shop, tmp_path)
    assert (
        get_compression_codecs(tmp_path / "train_features")
        == get_compression_codecs(tmp_path / "test_features")
        == {"ZSTD"}
    )


def test_training_splits_use_zstd_compression(odd_splits):
    assert (
        get_compression_codecs(f"{odd_splits}/fit")
        == get_compression_codecs(f"{odd_splits}/validation")
        == {"ZSTD"}
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture the scratch tables written during a test."""
    tables, original_store = [], ScratchFolder.store

    def store_and_capture(*args, **kwargs):
        tables.append(table := original_store(*args, **kwargs))
        return table

    monkeypatch.setattr(ScratchFolder, "store", store_and_capture)
    return tables


@pytest.mark.parametrize(
    "job", [explanation.ranker_agreement_report, scoring.write_ranked_lists]
)
def test_scoring_stores_no_scores_and_only_median_imputed_training_features(
    spark, sample_shop, stored, job
):
    job(spark, sample_shop)
    (stored_df,) = stored
    train = stored_df.filter("side = 'train'").toArrow()
    populated_columns = {
        name
        for name in (PRODUCT, *presets.FEATURES)
        if train[name].null_count < len(train)
    }
    assert populated_columns == set(presets.MEDIAN_FILLED)


@pytest.mark.parametrize(
    "job",
    [
        features.feature_fill_report,
        features.feature_drift_report,
        screening.single_feature_auc,
        screening.feature_spearman,
        evaluation.ranking_report,
        evaluation.ranking_quality_by_term,
        evaluation.ranking_quality_by_user_band,
    ],
)
def test_reports_do_not_store_unused_product_id(spark, sample_shop, stored, job):
    job(spark, sample_shop)
    assert stored and not any(PRODUCT in table.columns for table in stored)
