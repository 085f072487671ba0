"""Jobs that score the test impressions and build ranked lists.

``rankers_path`` points to a saved tree table and defaults to the one in the data directory.
Search terms are matched as in training, according to the recipe saved with the rankers.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank import presets
from shelfrank.columns import (
    FINAL_SCORE,
    OBJECTIVES,
    PRODUCT,
    SESSION,
    TEST,
    score_column,
)
from shelfrank.operators import lists
from shelfrank.operators.joins import look_up
from shelfrank.operators.signals import Signal
from shelfrank.plans.feature_set import FeatureSet
from shelfrank.plans.recipe import FILL_VALUES, Recipe, resolve_literal_terms
from shelfrank.ranking import scoring
from shelfrank.ranking.model import Ranker, load_rankers, read_tree_table
from shelfrank.session import run_concurrently
from shelfrank.sources import files
from shelfrank.sources.schemas import TEST_SESSIONS
from shelfrank.sources.scratch import materialize
from shelfrank.sources.shop import Shop
from shelfrank.sources.sinks import JobOutput

RANKERS = "ranker_trees.parquet"
EXPORTED_FILL_VALUES = "ranker_fill_values.parquet"
RANKED_LISTS = "ranked_lists"


def score_saved_ranker(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None = None,
    objective: str = "click",
    member_no: int = 1,
    cut_round: int = 20,
) -> DataFrame:
    """Compute one saved ranker's raw test scores, using all rounds and the first ``cut_round``."""
    test_df, rankers = _load_test_rows_and_rankers(spark, data_dir, rankers_path)
    selected = [
        r for r in rankers if (r.objective, r.member_no) == (objective, member_no)
    ]
    scorers = {
        "score": selected,
        f"score_at_{cut_round}": [r.up_to(cut_round) for r in selected],
    }
    return scoring.with_scores(test_df, scorers).select(SESSION, PRODUCT, *scorers)


def ensemble_blend_scores(
    spark: SparkSession, data_dir: str, rankers_path: str | None = None
) -> DataFrame:
    """Compute each test row's mean score per objective and their weighted sum, ``final_score``."""
    return compute_blended_scores(
        *_load_test_rows_and_rankers(spark, data_dir, rankers_path)
    )


def rank_within_session(
    spark: SparkSession, data_dir: str, rankers_path: str | None = None
) -> DataFrame:
    """Rank each session's test rows by descending ``final_score``, breaking ties by product ID."""
    scored_df = ensemble_blend_scores(spark, data_dir, rankers_path)
    ranked_df = lists.rank_in_session(
        scored_df.select(SESSION, PRODUCT, FINAL_SCORE), FINAL_SCORE
    )
    return ranked_df.select(SESSION, "rank_no", PRODUCT, FINAL_SCORE)


def write_ranked_lists(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None = None,
    output_dir: str | None = None,
    fill_values_path: str | None = None,
    literal_terms: bool | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write a CSV with one ranked product list per test session, overwriting existing output.

    Training sessions are not required when ``fill_values_path`` points to a training run's saved
    fill values. Fails if a tree splits on a feature whose source log is missing.
    """
    inputs = _load_test_rows_and_rankers(
        spark, data_dir, rankers_path, fill_values_path, literal_terms
    )
    ranked_df = lists.ranked_lists(compute_blended_scores(*inputs), FINAL_SCORE)
    return JobOutput(spark, output_dir).write_csv(RANKED_LISTS, ranked_df, single_file)


def rank_sessions_from_saved_run(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write ranked lists from a saved run's artifacts, without reading the training sessions.

    ``run_dir`` defaults to the data directory. It holds the rankers and their fill values, either
    as written by a training job or exported as ``ranker_fill_values.parquet``.
    """
    run_dir = run_dir or data_dir
    has_fill_values = files.exists(spark, f"{run_dir}/{FILL_VALUES}")
    fill_values_path = (
        f"{run_dir}/{FILL_VALUES if has_fill_values else EXPORTED_FILL_VALUES}"
    )
    rankers_path = f"{run_dir}/{RANKERS}"
    return write_ranked_lists(
        spark, data_dir, rankers_path, output_dir, fill_values_path, None, single_file
    )


def ctr_baseline_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write baseline lists that rank products by historical click-through rate, without a model."""
    shop = Shop(spark, data_dir)
    impressions_df = shop.read(TEST_SESSIONS).select(SESSION, PRODUCT)
    ctr_df = with_historical_rate(
        impressions_df, shop, presets.CONTENT_SEARCH, "content_ctr"
    )
    ranked_df = lists.ranked_lists(ctr_df, "content_ctr")
    return JobOutput(spark, output_dir).write_csv(RANKED_LISTS, ranked_df, single_file)


def read_saved_trees(shop: Shop, rankers_path: str | None) -> DataFrame:
    """Read the tree table at ``rankers_path``, defaulting to the one in the shop's directory."""
    return read_tree_table(shop.spark, rankers_path or f"{shop.folder}/{RANKERS}")


def load_saved_rankers(shop: Shop, rankers_path: str | None) -> list[Ranker]:
    """Load the rankers from the table returned by ``read_saved_trees``."""
    return load_rankers(read_saved_trees(shop, rankers_path))


def load_saved_recipe(
    spark: SparkSession, data_dir: str, rankers_path: str | None
) -> Recipe | None:
    """Load the recipe saved in the same directory as the tree table, if any."""
    run_dir = (
        str(rankers_path).rstrip("/").rpartition("/")[0] if rankers_path else data_dir
    )
    return Recipe.find(spark, run_dir or ".")


def compute_blended_scores(rows: DataFrame, rankers: Sequence[Ranker]) -> DataFrame:
    """Score imputed feature rows, returning IDs, four objective scores and the default blend."""
    scored_df = scoring.with_blended_score(rows, rankers, presets.BLEND_WEIGHTS)
    return scored_df.select(
        SESSION, PRODUCT, *map(score_column, OBJECTIVES), FINAL_SCORE
    )


def with_historical_rate(
    impressions: DataFrame, shop: Shop, signal: Signal, rate: str
) -> DataFrame:
    """Join a signal's ``rate`` column onto the impressions, filling unmatched rows with 0.

    The result is materialized because sorting it by session scans it more than once.
    """
    rates_df = signal.roll_up(shop.read(signal.log)).select(*signal.keys, rate)
    return materialize(
        look_up(impressions, rates_df, signal.keys).fillna(0, [rate]), "rated"
    )


def _load_test_rows_and_rankers(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None,
    fill_values_path: str | None = None,
    literal_terms: bool | None = None,
) -> tuple[DataFrame, list[Ranker]]:
    shop = Shop(spark, data_dir, may_lack_times=bool(fill_values_path))

    def build_test_features() -> DataFrame:
        if not fill_values_path:
            is_literal = resolve_literal_terms(
                load_saved_recipe(spark, data_dir, rankers_path), literal_terms
            )
            return FeatureSet(shop, literal_terms=is_literal, for_scoring=True).test
        recipe = Recipe.load(spark, fill_values_path)
        features = FeatureSet(
            shop, [TEST], literal_terms=resolve_literal_terms(recipe, literal_terms)
        )
        return recipe.imputer.transform(features.raw)

    trees_df = read_saved_trees(shop, rankers_path)
    return tuple(
        run_concurrently(spark, [build_test_features, partial(load_rankers, trees_df)])
    )


JOBS = (
    score_saved_ranker,
    ensemble_blend_scores,
    rank_within_session,
    write_ranked_lists,
    rank_sessions_from_saved_run,
    ctr_baseline_lists,
)
