"""Compare every batch job that has an exact result with its reference SQL query."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.operators.ordering import LARGE_GROUP_CONFIG_KEY
from shelfrank.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    impressions,
    impressions_sql,
    inputs,
    inputs_sql,
    pair_log,
    pair_log_sql,
    scoring,
    scoring_sql,
    screening,
    screening_sql,
    sessions,
    sessions_sql,
    signals,
    signals_sql,
)
from shelfrank.plans.feature_set import Lookups
from shelfrank.sources.shop import Shop
from tests.made_up_shop import write_synthetic_shop
from tests.support import assert_tables_equal, run_sql

SQL_BY_JOB = {
    inputs.validate_input_tables: inputs_sql.NULL_COUNTS,
    inputs.join_coverage_report: inputs_sql.JOIN_COVERAGE,
    signals.content_search_signals: signals_sql.CONTENT_SEARCH_SIGNALS,
    signals.content_sitewide_signals: signals_sql.CONTENT_SITEWIDE_SIGNALS,
    signals.term_content_signals: signals_sql.TERM_CONTENT_SIGNALS,
    signals.user_sitewide_signals: signals_sql.USER_SITEWIDE_SIGNALS,
    signals.user_search_signals: signals_sql.USER_SEARCH_SIGNALS,
    signals.user_term_signals: signals_sql.USER_TERM_SIGNALS,
    signals.term_search_signals: signals_sql.TERM_SEARCH_SIGNALS,
    signals.user_content_search_signals: signals_sql.USER_CONTENT_SEARCH_SIGNALS,
    signals.user_content_sitewide_signals: signals_sql.USER_CONTENT_SITEWIDE_SIGNALS,
    signals.build_signal_tables: signals_sql.STACKED_SIGNALS,
    signals.term_content_signals_before_holdout: signals_sql.TERM_CONTENT_SIGNALS_BEFORE_HOLDOUT,
    signals.build_point_in_time_signals: signals_sql.POINT_IN_TIME_SIGNALS,
    pair_log.session_pairs: pair_log_sql.SESSION_PAIRS,
    pair_log.session_pair_log_rows: pair_log_sql.SESSION_PAIR_LOG_ROWS,
    sessions.session_summary: sessions_sql.SESSION_SUMMARY,
    sessions.time_holdout: sessions_sql.TIME_HOLDOUT,
    impressions.impression_time_features: impressions_sql.TIME_FEATURES,
    impressions.impression_product_features: impressions_sql.PRODUCT_FEATURES,
    impressions.impression_price_features: impressions_sql.PRICE_FEATURES,
    impressions.impression_user_features: impressions_sql.USER_FEATURES,
    impressions.impression_signal_features: impressions_sql.SIGNAL_FEATURES,
    impressions.term_tag_match: impressions_sql.PATTERN_MATCHES,
    impressions.term_tag_match_literal: impressions_sql.LITERAL_MATCHES,
    impressions.session_zscores: impressions_sql.SESSION_ZSCORES,
    features.build_feature_tables: features_sql.FEATURE_TABLES,
    features.write_training_splits: features_sql.SESSION_SPLITS,
    features.train_medians: features_sql.TRAIN_MEDIANS,
    features.feature_fill_report: features_sql.FILL_REPORT,
    features.feature_drift_report: features_sql.FEATURE_DRIFT,
    screening.feature_spearman: screening_sql.TOP_SPEARMAN,
    screening.single_feature_auc: screening_sql.SINGLE_FEATURE_AUC,
    screening.signal_leakage_report: screening_sql.SIGNAL_LEAKAGE,
    scoring.score_saved_ranker: scoring_sql.FIRST_CLICK_RANKER_SCORES,
    scoring.ensemble_blend_scores: scoring_sql.BLEND_SCORES,
    scoring.rank_within_session: scoring_sql.SESSION_RANKS,
    scoring.write_ranked_lists: scoring_sql.RANKED_LISTS,
    scoring.rank_sessions_from_saved_run: scoring_sql.SAVED_RUN_LISTS,
    scoring.ctr_baseline_lists: scoring_sql.CTR_BASELINE_LISTS,
    evaluation.session_ndcg: evaluation_sql.SESSION_NDCG,
    evaluation.session_auc: evaluation_sql.SESSION_AUC,
    evaluation.ranking_report: evaluation_sql.RANKING_REPORT,
    evaluation.saved_feature_importance: evaluation_sql.FEATURE_IMPORTANCE,
    evaluation.blend_against_baseline: evaluation_sql.BLEND_AGAINST_BASELINE,
    evaluation.blend_weight_search: evaluation_sql.BLEND_WEIGHT_SEARCH,
    evaluation.validation_curve: evaluation_sql.VALIDATION_CURVE,
    evaluation.trim_saved_rankers: evaluation_sql.EARLY_STOPS,
    evaluation.select_rankers_by_cutoff: evaluation_sql.WINNERS_BY_CUTOFF,
    evaluation.ranking_quality_by_user_band: evaluation_sql.QUALITY_BY_USER_BAND,
    evaluation.ranking_quality_by_term: evaluation_sql.QUALITY_BY_TERM,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_dirty_data(spark, odd_shop, job):
    assert_tables_equal(job(spark, odd_shop), run_sql(odd_shop, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job",
    [
        signals.build_signal_tables,
        features.build_feature_tables,
        scoring.write_ranked_lists,
        evaluation.ranking_report,
        evaluation.trim_saved_rankers,
    ],
)
def test_matches_sql_on_sample_data(spark, sample_shop, job):
    assert_tables_equal(job(spark, sample_shop), run_sql(sample_shop, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job",
    [
        pair_log.session_pair_log_rows,
        features.feature_drift_report,
        scoring.write_ranked_lists,
        evaluation.validation_curve,
        evaluation.ranking_quality_by_term,
    ],
)
def test_matches_sql_with_large_table_query_plans(spark, odd_shop, configure, job):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.files.openCostInBytes", 2_000)
    configure(LARGE_GROUP_CONFIG_KEY, 3)
    assert Lookups.of(Shop(spark, odd_shop), wanted=()).crowded_prices is not None
    assert_tables_equal(job(spark, odd_shop), run_sql(odd_shop, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job",
    [
        impressions.impression_time_features,
        impressions.impression_price_features,
        signals.term_content_signals_before_holdout,
    ],
)
def test_matches_sql_in_non_default_time_zone(spark, odd_shop, configure, job):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_tables_equal(job(spark, odd_shop), run_sql(odd_shop, SQL_BY_JOB[job]))


@pytest.mark.parametrize(
    "job",
    [
        features.feature_fill_report,
        scoring.write_ranked_lists,
        evaluation.ranking_report,
    ],
)
def test_matches_sql_with_null_non_id_columns_and_no_saved_trees(spark, tmp_path, job):
    shop = write_synthetic_shop(tmp_path, sessions=20)
    for path in tmp_path.iterdir():
        table = pq.read_table(path)
        columns = {
            n: table[n] if "_id" in n else [None] * len(table)
            for n in table.column_names
        }
        n_rows = 0 if path.stem == "ranker_trees" else len(table)
        pq.write_table(pa.table(columns, schema=table.schema)[:n_rows], path)
    assert_tables_equal(job(spark, shop), run_sql(shop, SQL_BY_JOB[job]))


def test_report_from_saved_splits_matches_sql_on_raw_tables(
    spark, odd_shop, odd_splits
):
    report = evaluation.ranking_report(
        spark, odd_splits, f"{odd_shop}/ranker_trees.parquet"
    )
    assert_tables_equal(report, run_sql(odd_shop, evaluation_sql.RANKING_REPORT))
