"""Session-level fit and validation splits of the training features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank import presets
from shelfrank.columns import FIT, LABELS, PRODUCT, SESSION, SPLIT, TRAIN, VALIDATION
from shelfrank.operators import holdout
from shelfrank.operators.joins import union_by_name
from shelfrank.plans.feature_set import FeatureSet
from shelfrank.plans.recipe import Recipe
from shelfrank.session import run_concurrently
from shelfrank.sources import files, schemas
from shelfrank.sources.scratch import materialize
from shelfrank.sources.shop import Shop
from shelfrank.sources.sinks import JobOutput

logger = logging.getLogger(__name__)

HOLDOUT_RULES = {"time": holdout.latest_sessions, "random": holdout.random_sessions}

_PARTS = (FIT, VALIDATION)


@dataclass(frozen=True)
class Splits:
    """Imputed training ``rows`` with a ``split`` column. The rows are cheap to rescan.

    ``recipe`` holds the preprocessing settings, or None if the splits were saved without them.
    """

    rows: DataFrame
    recipe: Recipe | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        literal_terms: bool = False,
        with_products: bool = True,
    ) -> "Splits":
        """Load the splits saved in ``data_dir``, or build them from its raw tables.

        Newly built splits include product IDs, which training needs, only if ``with_products``.
        """
        if all(files.is_complete(spark, f"{data_dir}/{split}") for split in _PARTS):
            split_dfs = [spark.read.parquet(f"{data_dir}/{split}") for split in _PARTS]
            return cls._of_parts(split_dfs, Recipe.find(spark, data_dir))
        return split_features(
            Shop(spark, data_dir), [TRAIN], None, literal_terms, with_products
        )[1]

    @property
    def features(self) -> list[str]:
        """The model feature columns present in ``rows``."""
        return [name for name in presets.FEATURES if name in self.rows.columns]

    @property
    def fit(self) -> DataFrame:
        """The rows used to train the rankers."""
        return self.rows.filter(col(SPLIT) == FIT)

    @property
    def validation(self) -> DataFrame:
        """The rows used to evaluate the rankers."""
        return self.rows.filter(col(SPLIT) == VALIDATION)

    def write(self, output: JobOutput) -> "Splits":
        """Write each split's keys, features and labels, and return the saved splits."""
        columns = [SESSION, PRODUCT, *self.features, *LABELS]
        write_tasks = [
            partial(output.write_table, name, df.select(*columns), compression="zstd")
            for name, df in zip(_PARTS, (self.fit, self.validation))
        ]
        return self._of_parts(run_concurrently(output.spark, write_tasks), self.recipe)

    @classmethod
    def _of_parts(
        cls, split_dfs: Sequence[DataFrame], recipe: Recipe | None
    ) -> "Splits":
        tagged_dfs = (
            df.withColumn(SPLIT, lit(name)) for name, df in zip(_PARTS, split_dfs)
        )
        return cls(union_by_name(tagged_dfs), recipe)


def materialize_session_summary(shop: Shop) -> DataFrame:
    """Materialize each training session's size and latest timestamp for holdout selection."""
    return materialize(
        holdout.summarize_sessions(shop.read(schemas.TRAIN_SESSIONS)), "sessions"
    )


def split_features(
    shop: Shop,
    sides: Sequence[str],
    holdout_by: str | None = None,
    literal_terms: bool = False,
    with_products: bool = True,
) -> tuple[FeatureSet, Splits]:
    """Build the features and select the holdout sessions concurrently.

    Defaults to a time-based holdout, falling back to a random one if the table has no timestamps.
    """
    if holdout_by is None and not shop.has_times(schemas.TRAIN_SESSIONS):
        logger.warning("Without session times, falling back to the random holdout")
        holdout_by = "random"
    holdout_by = holdout_by or "time"
    if holdout_by not in HOLDOUT_RULES:
        raise ValueError(
            f"holdout_by must be one of {list(HOLDOUT_RULES)}, not {holdout_by!r}"
        )
    tasks = [
        lambda: FeatureSet(
            shop, sides, literal_terms=literal_terms, with_products=with_products
        ),
        lambda: HOLDOUT_RULES[holdout_by](materialize_session_summary(shop)),
    ]
    features, is_holdout = run_concurrently(shop.spark, tasks)
    train_df = features.train.withColumn(SPLIT, holdout.split_label(is_holdout))
    return features, Splits(train_df, features.recipe)
