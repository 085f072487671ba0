"""Explainability jobs for the saved ensemble: feature attribution and ranker agreement.

``rankers_path`` points to a saved table of trees and defaults to the one in the data directory.
"""

from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from shelfrank import presets
from shelfrank.columns import FINAL_SCORE, PRODUCT, SESSION
from shelfrank.plans.feature_set import FeatureSet
from shelfrank.plans.recipe import resolve_literal_terms
from shelfrank.plans.scoring import load_saved_rankers, load_saved_recipe
from shelfrank.ranking import scoring, shapley
from shelfrank.ranking.agreement import scorer_agreement
from shelfrank.ranking.model import Ranker
from shelfrank.session import create_local_dataframe
from shelfrank.sources.shop import Shop
from shelfrank.sources.sinks import JobOutput

CONTRIBUTIONS = "contributions"


def explain_blended_scores(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each feature's contribution to the blended score of every test product.

    The ``shap_<feature>`` columns are exact Shapley values. Features outside a coalition are
    marginalised using the paths that all training rows take through the trees. These columns and
    ``base_score`` sum to ``final_score``.
    """
    features, rankers = _load_features_and_rankers(spark, data_dir, rankers_path)
    blend_weights = presets.BLEND_WEIGHTS
    ranker_counts = Counter(ranker.objective for ranker in rankers)
    rankers = [ranker for ranker in rankers if ranker.objective in blend_weights]
    weights = [
        blend_weights[ranker.objective] / ranker_counts[ranker.objective]
        for ranker in rankers
    ]
    scored_df = scoring.with_blended_score(features.test, rankers, blend_weights)
    shap_df = shapley.with_contributions(
        scored_df, features.train, rankers, weights, presets.FEATURES
    )
    shap_columns = map(shapley.contribution_column, presets.FEATURES)
    output_df = shap_df.select(
        SESSION, PRODUCT, FINAL_SCORE, shapley.BASE_SCORE, *shap_columns
    )
    return JobOutput(spark, output_dir).write_table(CONTRIBUTIONS, output_df)


def ranker_agreement_report(
    spark: SparkSession, data_dir: str, rankers_path: str | None = None
) -> DataFrame:
    """Report pairwise agreement of the saved rankers on test sessions to identify redundant ones.

    Sessions where either ranker scores all products equally are excluded. For each pair, the report
    gives the session count, the mean Kendall tau-b (0 if there are no sessions) and the number of
    sessions where both rankers put the same product first.
    """
    features, rankers = _load_features_and_rankers(
        spark, data_dir, rankers_path, for_scoring=True
    )
    scorers = {f"score_{i}": [ranker] for i, ranker in enumerate(rankers)}
    scored_df = scoring.with_scores(features.test, scorers).select(
        SESSION, PRODUCT, *scorers
    )
    agreement_df = scorer_agreement(scored_df, list(scorers))
    ranker_ids = [
        (i, ranker.objective, ranker.member_no) for i, ranker in enumerate(rankers)
    ]
    pairs_df = create_local_dataframe(
        spark,
        [left + right for left, right in combinations(ranker_ids, 2)],
        "one int, objective_a string, member_no_a int, "
        "other int, objective_b string, member_no_b int",
    )
    return (
        pairs_df.join(agreement_df, ["one", "other"], "left")
        .drop("one", "other")
        .fillna(0)
    )


def _load_features_and_rankers(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None,
    for_scoring: bool = False,
) -> tuple[FeatureSet, list[Ranker]]:
    shop = Shop(spark, data_dir)
    rankers = load_saved_rankers(shop, rankers_path)
    recipe = load_saved_recipe(spark, data_dir, rankers_path)
    literal_terms = resolve_literal_terms(recipe)
    return (
        FeatureSet(shop, literal_terms=literal_terms, for_scoring=for_scoring),
        rankers,
    )


JOBS = (explain_blended_scores, ranker_agreement_report)
