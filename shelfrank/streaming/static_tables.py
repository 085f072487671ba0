"""Static lookup tables, sorted by join key so that read cost scales with micro-batch size."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from shelfrank.columns import DAY, HOUR, PRODUCT
from shelfrank.operators.profiling import Keys
from shelfrank.plans.feature_set import Lookups
from shelfrank.session import run_concurrently, create_local_dataframe
from shelfrank.sources import files
from shelfrank.sources.key_layout import KeySortedTable, parts_for
from shelfrank.sources.sinks import JobOutput

# The manifest is written last and acts as the commit marker for all other tables.
_MANIFEST = "contents"
_MANIFEST_SCHEMA = "version string, keys array<string>"


class StaticTables:
    """One table per join key under ``output_dir``, computed only if ``version`` is not yet stored.

    Impressions in a micro-batch share days, users and terms far more often than products, so the
    product is always the last sort key.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        version: str,
        build_tables: Callable[[], Mapping[Keys, DataFrame]],
    ):
        self._output = output = JobOutput(spark, f"{output_dir}/static_tables")
        manifest = self._contents()
        if table_specs := [
            tuple(keys)
            for stored_version, keys in manifest
            if stored_version == version
        ]:
            tables = run_concurrently(
                spark, [partial(self._table, keys) for keys in table_specs]
            )
        else:
            if manifest:
                output.write_table(
                    _MANIFEST, create_local_dataframe(spark, [], _MANIFEST_SCHEMA)
                )
            table_specs = build_tables()
            tables = run_concurrently(
                spark, [partial(self._table, *spec) for spec in table_specs.items()]
            )
            entries = [(version, keys) for keys in table_specs]
            output.write_table(
                _MANIFEST, create_local_dataframe(spark, entries, _MANIFEST_SCHEMA)
            )
        self._tables = dict(zip(table_specs, tables))

    def whole(self) -> dict[Keys, DataFrame]:
        """Return each table in full, without file pruning."""
        return {keys: table.whole for keys, table in self._tables.items()}

    def parts_for(self, batch_df: DataFrame) -> dict[Keys, DataFrame]:
        """Return each table pruned to the files that can contain the keys in ``batch_df``."""
        return dict(zip(self._tables, parts_for(batch_df, list(self._tables.values()))))

    def lookups_for(self, impressions: DataFrame) -> Lookups:
        """Return lookups filtered to these impressions' keys, to avoid shuffling static tables."""
        pruned_tables = self.parts_for(impressions.withColumn(DAY, to_date(HOUR)))
        return Lookups.from_tables(pruned_tables).narrowed_to(impressions)

    def _contents(self) -> list[tuple[str, list[str]]]:
        spark = self._output.spark
        path = self._output.path(_MANIFEST)
        is_committed = files.is_complete(spark, path)
        return (
            spark.read.schema(_MANIFEST_SCHEMA).parquet(path).collect()
            if is_committed
            else []
        )

    def _table(self, keys: Keys, df: DataFrame | None = None) -> KeySortedTable:
        sort_keys = sorted(keys, key=lambda key: key == PRODUCT)
        output = JobOutput(self._output.spark, self._output.path("-".join(sort_keys)))
        if df is None:
            return KeySortedTable(output, sort_keys)
        return KeySortedTable.write(output, df, sort_keys)
