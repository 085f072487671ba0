"""Impute missing feature values using training set statistics."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.quantiles import exact_medians
from shelfrank.session import create_local_dataframe

_FILL_VALUES_SCHEMA = "feature string, fill_value double"


@dataclass(frozen=True)
class Imputer:
    """Replaces nulls with a per-feature fill value."""

    fill_values: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        median_filled: Collection[str],
    ) -> "Imputer":
        """Use the training median, if any, for ``median_filled`` features, and 0 otherwise."""
        medians = exact_medians(
            train_df, [name for name in features if name in median_filled]
        )
        median_values = {
            name: median.value for name, median in medians.items() if median.count
        }
        return cls({name: median_values.get(name, 0.0) for name in features})

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``feature`` and its ``fill_value``."""
        return create_local_dataframe(
            spark, self.fill_values.items(), _FILL_VALUES_SCHEMA
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Cast each feature present in ``df`` to double and fill its nulls. NaN is preserved."""

        def build_fill_expr(name: str) -> str:
            if name not in self.fill_values:
                return f"`{name}`"
            return f"coalesce(double(`{name}`), double('{self.fill_values[name]!r}')) AS `{name}`"

        return df.selectExpr(*map(build_fill_expr, df.columns))
