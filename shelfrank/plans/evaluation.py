"""Jobs that evaluate the per-session ranking quality of saved rankers and simple baselines.

NDCG is NDCG@10 unless a job takes a cutoff ``k``. It covers sessions with at least two rows and one
positive; AUC covers sessions with at least one positive and one negative. Means weight all sessions
equally and are 0 when no session qualifies.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from shelfrank import presets
from shelfrank.columns import (
    FINAL_SCORE,
    LABELS,
    OBJECTIVE_LABELS,
    OBJECTIVES,
    SESSION,
    TERM,
    TRAIN,
    USER,
    score_column,
)
from shelfrank.functions.features import get_band_name, user_bands
from shelfrank.operators import metrics
from shelfrank.operators.joins import look_up
from shelfrank.operators.metrics import NDCG_DEPTH
from shelfrank.operators.quantiles import exact_medians
from shelfrank.operators.signals import Signal
from shelfrank.plans import reports
from shelfrank.plans.feature_set import FeatureSet
from shelfrank.plans.recipe import FILL_VALUES, resolve_literal_terms
from shelfrank.plans.scoring import (
    RANKERS,
    load_saved_recipe,
    read_saved_trees,
    with_historical_rate,
)
from shelfrank.plans.splits import Splits
from shelfrank.ranking import scoring, sweeps
from shelfrank.ranking.early_stopping import PATIENCE, judge_curve
from shelfrank.ranking.model import Ranker, load_rankers
from shelfrank.session import run_concurrently, create_local_dataframe
from shelfrank.sources.schemas import TRAIN_SESSIONS, USER_METADATA
from shelfrank.sources.scratch import materialize
from shelfrank.sources.shop import Shop
from shelfrank.sources.sinks import JobOutput

BASELINE = "content_ctr"

# Validation NDCG gains this small are floating-point noise and do not justify keeping more trees.
_MIN_GAIN = 1e-12


def session_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click NDCG per training session, ranking by historical click-through rate."""
    metrics_df = _evaluate_historical_rate(
        Shop(spark, data_dir), presets.CONTENT_SEARCH, BASELINE, "clicked"
    )
    return metrics_df.filter(isnotnull("ndcg")).select(
        SESSION, "impressions", "positives", "ndcg"
    )


def session_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order AUC per training session, ranking by historical conversion rate."""
    shop = Shop(spark, data_dir)
    metrics_df = _evaluate_historical_rate(
        shop, presets.CONTENT_SITEWIDE, "content_cvr", "ordered"
    )
    negatives = (col("impressions") - col("positives")).alias("negatives")
    return metrics_df.filter(isnotnull("auc")).select(
        SESSION, "positives", negatives, "auc"
    )


def ranking_report(
    spark: SparkSession, data_dir: str, rankers_path: str | None = None
) -> DataFrame:
    """Report AUC on both splits and validation NDCG for the saved click and order ensembles."""
    return reports.quality_report(
        *_load_splits_and_rankers(spark, data_dir, rankers_path)
    )


def saved_feature_importance(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None = None,
    top: int = reports.TOP_IMPORTANCES,
) -> DataFrame:
    """Return the top features of the saved click and order rankers by mean splits per ranker."""
    trees_df = read_saved_trees(Shop(spark, data_dir), rankers_path)
    return reports.top_importances(trees_df, presets.FEATURES, top)


def feature_ablation_report(
    spark: SparkSession, data_dir: str, rankers_path: str | None = None
) -> DataFrame:
    """Report validation NDCG loss per ablated feature for the saved click and order ensembles.

    Split counts show how often a feature is used, not whether it helps. Each feature in turn is
    replaced with its median over the fit split, simulating an outage of its source.
    """
    splits, rankers = _load_splits_and_rankers(spark, data_dir, rankers_path)
    medians = exact_medians(splits.fit, splits.features)
    fill_values = {name: median.value or 0.0 for name, median in medians.items()}
    ensembles = {
        OBJECTIVE_LABELS[objective]: [
            ranker for ranker in rankers if ranker.objective == objective
        ]
        for objective in presets.MAIN_OBJECTIVES
    }
    ablation_metrics = sweeps.ablation_qualities(
        splits.validation, ensembles, fill_values
    )
    rows = [
        (
            objective,
            feature,
            ablated.ndcg,
            baseline.ndcg - ablated.ndcg,
            baseline.sessions,
        )
        for objective, (baseline, *ablations) in zip(
            presets.MAIN_OBJECTIVES, ablation_metrics
        )
        for feature, ablated in zip(fill_values, ablations)
    ]
    schema = (
        "objective string, feature string, "
        "validation_ndcg double, ndcg_loss double, validation_sessions bigint"
    )
    return create_local_dataframe(spark, rows, schema)


def blend_against_baseline(
    spark: SparkSession, data_dir: str, rankers_path: str | None = None
) -> DataFrame:
    """Compare validation NDCG and AUC per label for the blend, each objective and two baselines."""
    splits, rankers = _load_splits_and_rankers(spark, data_dir, rankers_path)
    scored_df = scoring.with_blended_score(
        splits.validation, rankers, presets.BLEND_WEIGHTS
    )
    df = scored_df.withColumn("constant", lit(0.0))
    scorers = [FINAL_SCORE, *map(score_column, OBJECTIVES), BASELINE, "constant"]
    return metrics.compute_mean_metrics(
        df, [name for name in scorers if name in df.columns], LABELS
    )


def blend_weight_search(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None = None,
    step_pct: int = 5,
    min_pct: int = 10,
) -> DataFrame:
    """Grid-search blend weights that sum to 100%, reporting click and order validation NDCG."""
    splits, rankers = _load_splits_and_rankers(spark, data_dir, rankers_path)
    candidates = product(range(min_pct, 101, step_pct), repeat=len(OBJECTIVES) - 1)
    grid = [
        (*pcts, 100 - sum(pcts)) for pcts in candidates if 100 - sum(pcts) >= min_pct
    ]
    blends = [dict(zip(map(score_column, OBJECTIVES), weights)) for weights in grid]
    scored_df = scoring.with_objective_scores(splits.validation, rankers, OBJECTIVES)
    by_label = sweeps.blend_qualities(scored_df, blends, presets.MAIN_LABELS)
    rows = [
        (*weights, *(r.ndcg for r in results))
        for weights, *results in zip(grid, *by_label)
    ]
    columns = [f"{objective}_pct int" for objective in OBJECTIVES]
    columns += [f"{objective}_ndcg double" for objective in presets.MAIN_OBJECTIVES]
    return create_local_dataframe(spark, rows, ", ".join(columns))


def validation_curve(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None = None,
    k: int = NDCG_DEPTH,
) -> DataFrame:
    """Compute each saved ranker's validation NDCG per boosting round to show where it plateaus."""
    splits, rankers = _load_splits_and_rankers(spark, data_dir, rankers_path)
    curves = sweeps.validation_curves(splits.validation, rankers, OBJECTIVE_LABELS, [k])
    rows = [
        (ranker.objective, ranker.member_no, round_no, *round_metrics)
        for ranker, curve in zip(rankers, curves)
        for round_no, round_metrics in curve.items()
    ]
    schema = (
        "objective string, member_no int, round_no int, "
        "validation_ndcg double, validation_sessions bigint"
    )
    return create_local_dataframe(spark, rows, schema)


def trim_saved_rankers(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None = None,
    output_dir: str | None = None,
    patience: int = PATIENCE,
    k: int = NDCG_DEPTH,
) -> DataFrame:
    """Write the saved rankers truncated to their best round and return early stopping results."""
    splits, rankers = _load_splits_and_rankers(spark, data_dir, rankers_path)
    curves = sweeps.validation_curves(splits.validation, rankers, OBJECTIVE_LABELS, [k])
    rows = [
        (ranker.objective, ranker.member_no, *judge_curve(curve, patience, _MIN_GAIN))
        for ranker, curve in zip(rankers, curves)
    ]
    schema = (
        "objective string, member_no int, "
        "best_round int, stop_round int, stopped_early boolean, validation_ndcg double"
    )
    results_df = create_local_dataframe(spark, rows, schema)
    trees_df = read_saved_trees(Shop(spark, data_dir), rankers_path)
    join_keys = ["objective", "member_no"]
    filtered_df = trees_df.join(results_df, join_keys).filter(
        col("round_no") <= col("best_round")
    )
    # Materialize first because the output may overwrite the source table.
    trimmed_df = materialize(filtered_df.select(*trees_df.columns), "trees")
    output = JobOutput(spark, output_dir)
    if recipe := load_saved_recipe(spark, data_dir, rankers_path):
        output.write_table(FILL_VALUES, recipe.table(spark))
    written_df = output.write_table(RANKERS, trimmed_df)
    return results_df.join(
        written_df.groupBy(join_keys).agg(count("*").alias("trees_kept")), join_keys
    )


def select_rankers_by_cutoff(
    spark: SparkSession,
    data_dir: str,
    rankers_path: str | None = None,
    patience: int = PATIENCE,
    cutoffs: Sequence[int] = (1, 3, 5, 10, 20),
) -> DataFrame:
    """Report early stopping results per NDCG cutoff and flag each objective's best saved ranker.

    All cutoffs share one shuffle of the validation rows. Ties go to the lowest ``member_no``.
    """
    splits, rankers = _load_splits_and_rankers(spark, data_dir, rankers_path)
    curves = sweeps.validation_curves(
        splits.validation, rankers, OBJECTIVE_LABELS, cutoffs
    )
    rows = []
    for (ranker, k), curve in zip(product(rankers, cutoffs), curves):
        result = judge_curve(curve, patience, _MIN_GAIN)
        session_count = curve[result.best_round].sessions
        rows.append((ranker.objective, ranker.member_no, k, *result, session_count))
    schema = (
        "objective string, member_no int, k int, best_round int, stop_round int, "
        "stopped_early boolean, validation_ndcg double, validation_sessions bigint"
    )
    window = Window.partitionBy("objective", "k")
    ndcg = col("validation_ndcg")
    top_member_no = when(F.max(ndcg).over(window) - ndcg <= _MIN_GAIN, col("member_no"))
    return (
        create_local_dataframe(spark, rows, schema)
        .withColumn("leading", top_member_no)
        .withColumn("is_best", col("member_no") == F.min("leading").over(window))
        .drop("leading")
    )


def ranking_quality_by_user_band(
    spark: SparkSession, data_dir: str, rankers_path: str | None = None
) -> DataFrame:
    """Compute the blend's mean click NDCG by user age band, tenure band and gender.

    A session with multiple users is attributed to the user with the smallest ID.
    """
    shop = Shop(spark, data_dir)
    scored_df = _score_training_rows(shop, rankers_path)
    metrics_df = metrics.compute_session_metrics(scored_df, [FINAL_SCORE], ["clicked"])
    session_users_df = (
        shop.read(TRAIN_SESSIONS).groupBy(SESSION).agg(F.min(USER).alias(USER))
    )
    sessions_df = metrics_df.filter(isnotnull("ndcg")).join(session_users_df, SESSION)
    users_df = shop.read(USER_METADATA)
    bands = [
        get_band_name(rules).alias(name)
        for name, rules in user_bands(users_df.columns).items()
    ]
    return (
        look_up(sessions_df, users_df, [USER])
        .groupBy(*bands)
        .agg(
            count("*").alias("session_count"),
            metrics.mean_over_sessions(col("ndcg")).alias("mean_ndcg"),
        )
    )


def ranking_quality_by_term(
    spark: SparkSession, data_dir: str, rankers_path: str | None = None
) -> DataFrame:
    """Compare click NDCG of the blend and the click-through rate baseline per search term.

    A search is the set of rows sharing a session and term. ``term_impr`` gives the term's
    impression volume. Both it and the baseline are null when their source log is missing.
    """
    shop = Shop(spark, data_dir)
    scored_df = _score_training_rows(shop, rankers_path, with_terms=True)
    scorers = [name for name in (FINAL_SCORE, BASELINE) if name in scored_df.columns]
    metrics_df = metrics.compute_session_metrics(
        scored_df, scorers, ["clicked"], [SESSION, TERM]
    )
    model_ndcg, baseline_ndcg = (
        when(col(metrics.SCORER) == scorer, col("ndcg"))
        for scorer in (FINAL_SCORE, BASELINE)
    )
    baseline_mean = when(
        lit(BASELINE in scorers), metrics.mean_over_sessions(baseline_ndcg)
    )
    term_metrics_df = (
        metrics_df.filter(isnotnull("ndcg"))
        .groupBy(TERM)
        .agg(
            count(model_ndcg).alias("search_count"),
            metrics.mean_over_sessions(model_ndcg).alias("model_ndcg"),
            baseline_mean.alias("baseline_ndcg"),
        )
    )
    term_signals_df = presets.TERM_SEARCH.roll_up(shop.read(presets.TERM_SEARCH.log))
    return term_metrics_df.join(term_signals_df.select(TERM, "term_impr"), TERM, "left")


def _evaluate_historical_rate(
    shop: Shop, signal: Signal, rate: str, label: str
) -> DataFrame:
    impressions_df = shop.read(TRAIN_SESSIONS).select(SESSION, *signal.keys, label)
    return metrics.compute_session_metrics(
        with_historical_rate(impressions_df, shop, signal, rate), [rate], [label]
    )


def _load_splits_and_rankers(
    spark: SparkSession, data_dir: str, rankers_path: str | None
) -> tuple[Splits, list[Ranker]]:
    trees_df = read_saved_trees(Shop(spark, data_dir), rankers_path)
    literal_terms = resolve_literal_terms(
        load_saved_recipe(spark, data_dir, rankers_path)
    )
    open_splits = partial(
        Splits.open, spark, data_dir, literal_terms, with_products=False
    )
    return tuple(
        run_concurrently(spark, [open_splits, partial(load_rankers, trees_df)])
    )


def _score_training_rows(
    shop: Shop, rankers_path: str | None, with_terms: bool = False
) -> DataFrame:
    trees_df = read_saved_trees(shop, rankers_path)
    literal_terms = resolve_literal_terms(
        load_saved_recipe(shop.spark, shop.folder, rankers_path)
    )
    build_features = partial(
        FeatureSet, shop, [TRAIN], literal_terms=literal_terms, with_terms=with_terms
    )
    tasks = [
        lambda: build_features(with_products=False).train,
        partial(load_rankers, trees_df),
    ]
    return scoring.with_blended_score(
        *run_concurrently(shop.spark, tasks), presets.BLEND_WEIGHTS
    )


JOBS = (
    session_ndcg,
    session_auc,
    ranking_report,
    saved_feature_importance,
    feature_ablation_report,
    blend_against_baseline,
    blend_weight_search,
    validation_curve,
    trim_saved_rankers,
    select_rankers_by_cutoff,
    ranking_quality_by_user_band,
    ranking_quality_by_term,
)
