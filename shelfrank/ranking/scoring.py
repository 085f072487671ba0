"""Score feature rows with any number of rankers in a single Arrow pass, without a shuffle."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfrank.columns import FINAL_SCORE, score_column
from shelfrank.functions.numeric import weighted_sum
from shelfrank.ranking.forest import Forest
from shelfrank.ranking.model import Ranker, check_model_size
from shelfrank.shipping import ship_package


class MissingFeatureError(ValueError):
    """Raised when a feature required by a ranker is missing from the input."""


def required_features(df: DataFrame, rankers: Sequence[Ranker]) -> list[str]:
    """Return the features that the rankers split on, raising if any is missing from ``df``."""
    features = sorted({name for ranker in rankers for name in ranker.features})
    if missing := sorted(set(features).difference(df.columns)):
        raise MissingFeatureError(
            f"The rankers need features that are absent: {missing}"
        )
    return features


def build_forest(rankers: Sequence[Ranker]) -> Forest:
    """Build a ``Forest`` from all the rankers' trees, raising if it is too large to broadcast."""
    check_model_size(sum(ranker.leaves for ranker in rankers))
    return Forest([tree for ranker in rankers for tree in ranker.trees.values()])


def with_scores(df: DataFrame, ensembles: Mapping[str, Sequence[Ranker]]) -> DataFrame:
    """Add a column for each ensemble: the mean raw score of its rankers, or 0 if it has none."""
    all_rankers = [ranker for rankers in ensembles.values() for ranker in rankers]
    features = required_features(df, all_rankers)
    score_cols = list(ensembles)
    ship_package(df.sparkSession)
    forests = [
        (build_forest(rankers), max(len(rankers), 1)) for rankers in ensembles.values()
    ]
    broadcast_forests = df.sparkSession.sparkContext.broadcast(forests)

    @arrow_udf(StructType([StructField(name, DoubleType()) for name in score_cols]))
    def score(*columns: pa.Array) -> pa.Array:
        values = {
            name: c.to_numpy(zero_copy_only=False) for name, c in zip(features, columns)
        }
        zeros = np.zeros(len(columns[0]))
        mean_scores = [
            sum(forest.leaf_values(values, len(zeros)), zeros) / num_members
            for forest, num_members in broadcast_forests.value
        ]
        return pa.StructArray.from_arrays(mean_scores, score_cols)

    scored = df.withColumn("_scores", score(*features or [lit(0.0)]))
    return scored.withColumns({name: col("_scores")[name] for name in score_cols}).drop(
        "_scores"
    )


def with_objective_scores(
    df: DataFrame, rankers: Sequence[Ranker], objectives: Sequence[str]
) -> DataFrame:
    """Add ``<objective>_score`` for each of ``objectives``: the mean raw score of its rankers."""
    ensembles = {
        score_column(o): [r for r in rankers if r.objective == o] for o in objectives
    }
    return with_scores(df, ensembles)


def with_blended_score(
    df: DataFrame, rankers: Sequence[Ranker], weights: Mapping[str, float]
) -> DataFrame:
    """Add the score of each objective in ``weights`` and their weighted sum, ``final_score``."""
    blended_score = weighted_sum(
        {score_column(objective): w for objective, w in weights.items()}
    )
    return with_objective_scores(df, rankers, list(weights)).withColumn(
        FINAL_SCORE, blended_score
    )
