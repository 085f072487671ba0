"""Feature preprocessing settings, saved with the rankers so that scoring matches training."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfrank import presets
from shelfrank.operators.imputation import Imputer
from shelfrank.sources import files
from shelfrank.sources.shop import MissingTableError

logger = logging.getLogger(__name__)

FILL_VALUES = "fill_values"

_RECIPE_SCHEMA = "feature string, fill_value double, literal_terms boolean"


@dataclass(frozen=True)
class Recipe:
    """A training run's imputation values and whether it matched search terms literally."""

    imputer: Imputer
    literal_terms: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recipe":
        """Load from ``path``, defaulting missing fill values to 0 and ignoring unknown features."""
        if not files.exists(spark, path):
            raise MissingTableError(f"There are no saved fill values at {path}")
        recipe_df = spark.read.schema(_RECIPE_SCHEMA).parquet(path)
        rows = (
            recipe_df.filter(col("feature").isin(*presets.FEATURES))
            .distinct()
            .collect()
        )
        fill_values = {row.feature: row.fill_value for row in rows}
        imputer = Imputer(
            {name: fill_values.get(name) or 0.0 for name in presets.FEATURES}
        )
        return cls(imputer, any(row.literal_terms for row in rows))

    @classmethod
    def find(cls, spark: SparkSession, run_dir: str) -> "Recipe | None":
        """Load the recipe saved in ``run_dir``, or return None if it is missing or incomplete."""
        path = f"{run_dir}/{FILL_VALUES}"
        return cls.load(spark, path) if files.is_complete(spark, path) else None

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``feature`` with its ``fill_value`` and the ``literal_terms`` flag."""
        return self.imputer.table(spark).withColumn(
            "literal_terms", lit(self.literal_terms)
        )


def resolve_literal_terms(recipe: Recipe | None, override: bool | None = None) -> bool:
    """Return ``override`` if set, else the recipe's ``literal_terms`` (False without a recipe)."""
    if override is None:
        return bool(recipe and recipe.literal_terms)
    if recipe and recipe.literal_terms != override:
        logger.warning(
            "The rankers were trained with literal_terms=%s", recipe.literal_terms
        )
    return override
