"""Streaming job that maintains a ranked list per session as impressions arrive.

A session's z-scores depend on all its rows, so one late row can reorder the earlier ones. Incoming
impressions are therefore appended to a history table. A second stream reads that table and tracks,
in Spark's state store, which files contain rows for each session. Regardless of history size, a
micro-batch reads only the history files for the sessions it updates, and only the static table
files that contain those sessions' join keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from shelfrank import presets
from shelfrank.columns import (
    DAY,
    FINAL_SCORE,
    HOUR,
    PREDICTION,
    SESSION,
    SIDE,
    TEST,
    TRAIN,
)
from shelfrank.operators.imputation import Imputer
from shelfrank.operators.joins import look_up
from shelfrank.operators.lists import ranked_lists
from shelfrank.plans.feature_set import (
    SMALL_IMPRESSIONS_THRESHOLD,
    Lookups,
    raw_features,
)
from shelfrank.plans.recipe import FILL_VALUES, Recipe, resolve_literal_terms
from shelfrank.plans.scoring import (
    RANKED_LISTS,
    compute_blended_scores,
    load_saved_rankers,
    load_saved_recipe,
)
from shelfrank.ranking.model import Ranker
from shelfrank.sources.keyed_table import KeyedTable, keep_latest
from shelfrank.sources.schemas import TEST_SESSIONS
from shelfrank.sources.scratch import materialize, short_lived
from shelfrank.sources.shop import Shop
from shelfrank.sources.sinks import JobOutput
from shelfrank.streaming.arrivals import (
    FILES_PER_BATCH,
    batch_name,
    read_file_stream,
    run_chained_streams,
)
from shelfrank.streaming.static_tables import StaticTables


@dataclass(frozen=True)
class _SessionRanker:
    """Ranks each session's impressions using the given rankers, static tables and feature recipe."""

    rankers: Sequence[Ranker]
    static: StaticTables
    recipe: Recipe

    def lists_of(self, impressions: DataFrame) -> DataFrame:
        """Return a ranked list per session. Expects complete sessions, materialized so their size is known."""
        test_df = impressions.withColumn(SIDE, lit(TEST))
        pruned_lookups = self.static.parts_for(test_df.withColumn(DAY, to_date(HOUR)))
        lookups = Lookups.placed(
            test_df,
            pruned_lookups,
            are_few=test_df.count() <= SMALL_IMPRESSIONS_THRESHOLD,
        )
        raw_features_df = raw_features(
            test_df, lookups, literal_terms=self.recipe.literal_terms
        )
        imputed_df = self.recipe.imputer.transform(
            materialize(raw_features_df, "features")
        )
        return ranked_lists(
            compute_blended_scores(imputed_df, self.rankers), FINAL_SCORE
        )


def stream_ranked_lists(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    output_dir: str,
    rankers_path: str | None = None,
    literal_terms: bool | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score incoming impressions with saved rankers and upsert their sessions' ranked lists.

    The first run saves the shop's lookup tables and training medians; restarts reuse them.
    """
    shop = Shop(spark, data_dir)
    history_path = f"{output_dir}/history"
    rankers = load_saved_rankers(shop, rankers_path)
    use_literal_terms = resolve_literal_terms(
        load_saved_recipe(spark, data_dir, rankers_path), literal_terms
    )
    session_ranker = _SessionRanker(
        rankers, *_load_static_inputs(shop, output_dir, use_literal_terms)
    )
    lists_table = open_lists_table(spark, output_dir)

    def build_history_writer() -> DataStreamWriter:
        arrivals_df = read_file_stream(
            spark, arrivals_dir, TEST_SESSIONS, files_per_batch
        )
        return arrivals_df.writeStream.format("parquet").option("path", history_path)

    def build_lists_writer() -> DataStreamWriter:
        history_df = read_file_stream(
            spark, history_path, TEST_SESSIONS, files_per_batch
        )
        files_by_session = history_df.select(SESSION, "_metadata.file_name").groupBy(
            SESSION
        )
        session_files_df = files_by_session.agg(collect_set("file_name").alias("files"))
        return session_files_df.writeStream.outputMode("update").foreachBatch(
            upsert_lists
        )

    def upsert_lists(session_files_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            impressions_df = _read_session_history(
                materialize(session_files_df, "touched"), history_path
            )
            lists_table.upsert(
                session_ranker.lists_of(materialize(impressions_df, "sessions")),
                batch_name(batch_id),
            )

    builders = {"history": build_history_writer, "lists": build_lists_writer}
    run_chained_streams(
        {
            f"{output_dir}/checkpoints/{name}": builder
            for name, builder in builders.items()
        },
        every,
    )
    return lists_table.read()


def _read_session_history(session_files_df: DataFrame, history: str) -> DataFrame:
    """Read all history rows for the given sessions, scanning only the files listed in the ``files`` column."""
    file_names = session_files_df.select(explode("files")).distinct().collect()
    reader = session_files_df.sparkSession.read.schema(TEST_SESSIONS.ddl)
    history_df = reader.parquet(*[f"{history}/{name}" for (name,) in file_names])
    return look_up(history_df, session_files_df.select(SESSION), [SESSION], "left_semi")


def open_lists_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the ranked lists table in ``output_dir``. It can be read while the job is running."""
    schema = f"{SESSION} string, {PREDICTION} string"
    return KeyedTable(
        spark, f"{output_dir}/{RANKED_LISTS}", schema, keep_latest([SESSION])
    )


def _load_static_inputs(
    shop: Shop, output_dir: str, literal_terms: bool
) -> tuple[StaticTables, Recipe]:
    """Load the lookup tables and fill values, saving them on the first run so rankings stay consistent."""
    spark = shop.spark
    output = JobOutput(shop.spark, output_dir)
    static_tables = StaticTables(
        spark, output_dir, "first run", lambda: Lookups.of(shop).merged()
    )
    if recipe := Recipe.find(spark, output.folder):
        return static_tables, recipe

    impressions_df = shop.impressions([TRAIN], with_row_id=True)
    train_df = raw_features(
        impressions_df, Lookups.placed(impressions_df, static_tables.whole())
    )
    feature_cols = [name for name in presets.FEATURES if name in train_df.columns]
    median_cols = [name for name in feature_cols if name in presets.MEDIAN_FILLED]
    with short_lived():
        materialized_df = materialize(train_df.select(*median_cols), "features")
        recipe = Recipe(
            Imputer.fit(materialized_df, feature_cols, median_cols), literal_terms
        )
    output.write_table(FILL_VALUES, recipe.table(spark))
    return static_tables, recipe


JOBS = (stream_ranked_lists,)
