"""Streaming enrichment of impressions with catalogue, price and user data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from shelfrank.columns import DAY, HOUR, PRODUCT, USER
from shelfrank.functions import features
from shelfrank.plans.feature_set import PRICE_KEYS, REQUIRED_LOOKUPS, Lookups
from shelfrank.session import create_local_dataframe
from shelfrank.sources import files
from shelfrank.sources.schemas import TEST_SESSIONS
from shelfrank.sources.scratch import short_lived
from shelfrank.sources.shop import Shop
from shelfrank.sources.sinks import JobOutput
from shelfrank.streaming.arrivals import FILES_PER_BATCH, read_file_stream, run
from shelfrank.streaming.static_tables import StaticTables

ADDED_COLUMNS = (
    "leaf_category_name",
    "merchant_count",
    "content_freshness_days",
    "selling_price",
    "content_rate_avg",
    "discount_pct",
    "user_age",
)


def stream_enrich_impressions(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Enrich new impressions with product, same-day price and user data and append them to a table.

    The table is partitioned by ``batch``, so a replayed micro-batch overwrites its own partition.
    Lookup tables are stored sorted by join key and rebuilt only if their sources have changed since
    the last run. Each micro-batch reads only the files that can contain its keys.
    """
    shop = Shop(spark, data_dir)
    version = shop.version_of(REQUIRED_LOOKUPS)
    static_tables = StaticTables(
        spark, output_dir, version, lambda: Lookups.of(shop, wanted=()).merged()
    )
    output = JobOutput(spark, f"{output_dir}/enriched_impressions")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived():
            output.write_table(
                f"batch={batch_id}",
                enrich(batch_df, static_tables.lookups_for(batch_df)),
            )

    impressions = read_file_stream(spark, arrivals_dir, TEST_SESSIONS, files_per_batch)
    run(impressions.writeStream.foreachBatch(write_batch), output_dir, every)
    empty_df = enrich(
        create_local_dataframe(spark, [], TEST_SESSIONS.ddl),
        Lookups(static_tables.whole(), None),
    )
    if not files.exists(spark, output.folder):
        return empty_df
    return spark.read.schema(empty_df.schema).parquet(output.folder).drop("batch")


def enrich(impressions: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``ADDED_COLUMNS`` to the impressions, repeating an impression for each same-day price."""
    df = lookups.add_to(impressions.withColumn(DAY, to_date(HOUR)), PRODUCT)
    df = lookups.add_to(lookups.add_to(df, USER), *PRICE_KEYS)
    derived_columns = features.product_features(col(DAY)) | features.price_features()
    df = df.withColumns(derived_columns | {"user_age": features.user_age()})
    return df.select(*impressions.columns, *ADDED_COLUMNS)


JOBS = (stream_enrich_impressions,)
