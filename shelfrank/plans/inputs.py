"""Jobs that profile and validate the input tables before a run."""

from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    to_date,
    zeroifnull,
)

from shelfrank import presets
from shelfrank.columns import DAY, HOUR, PRODUCT, TERM, USER
from shelfrank.functions.hashing import key_hash
from shelfrank.operators.joins import join_coverage, union_by_name
from shelfrank.plans.feature_set import PRICE_KEYS, daily_prices
from shelfrank.session import run_concurrently, create_local_dataframe
from shelfrank.sources import schemas
from shelfrank.sources.schemas import SchemaError, Table
from shelfrank.sources.shop import SESSION_TABLES, Shop

_KEY_KINDS = {USER: "user", PRODUCT: "product", TERM: "term"}

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8% and takes 8 KB.
_SKETCH_BITS = 14


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input table's row count and size in MiB. Both are null for a missing log.

    No column data is read: counts come from the Parquet footers and sizes from the file listing.
    """
    shop = _opened(spark, data_dir)

    def profile_table(table: Table) -> tuple:
        if not shop.holds(table):
            return table.name, table.required, None, None
        files_df = spark.read.load(
            shop.path(table), "binaryFile", recursiveFileLookup=True
        )
        size_bytes = files_df.agg(zeroifnull(F.sum("length"))).first()[0]
        return table.name, table.required, shop.read(table).count(), size_bytes / 2**20

    rows = run_concurrently(
        spark, [partial(profile_table, table) for table in shop.layout.tables]
    )
    schema = "table_name string, is_required boolean, row_count bigint, size_mib double"
    return create_local_dataframe(spark, rows, schema)


def validate_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every table's schema and count the nulls in each column.

    Fails on a missing required table, a missing column or an incompatible type. A missing log is
    reported and produces no rows.
    """
    shop = _opened(spark, data_dir)

    def count_nulls(table: Table) -> DataFrame:
        df = shop.read(table)
        if missing := [name for name in table.columns if name not in df.columns]:
            raise SchemaError(f"Table {table.name} lacks the columns {missing}")
        counts = ", ".join(f"'{name}', count(*) - count({name})" for name in df.columns)
        return df.selectExpr("count(*) AS row_count", f"map({counts}) AS nulls").select(
            lit(table.name).alias("table_name"),
            explode("nulls").alias("column_name", "null_count"),
            "row_count",
        )

    report = union_by_name(map(count_nulls, filter(shop.holds, shop.layout.tables)))
    return report.select("table_name", "column_name", "row_count", "null_count")


def approx_signal_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each log's distinct key counts in one pass, without shuffling the keys."""
    shop = Shop(spark, data_dir)
    logs = [table for table in shop.layout.tables if not table.required]
    shop.open(logs)

    def build_estimate_expr(log: Table, keys: tuple[str, ...]) -> Column:
        sketch = hll_sketch_agg(key_hash(keys), _SKETCH_BITS)
        return struct(
            lit(log.name).alias("log_name"),
            lit("_".join(_KEY_KINDS[key] for key in keys)).alias("key_kind"),
            count("*").alias("log_rows"),
            hll_sketch_estimate(sketch).alias("approx_keys"),
        )

    def estimate_key_counts(log: Table) -> DataFrame:
        signal_keys = [
            s.keys for s in presets.SIGNALS if shop.layout.source_of(s.log) == log
        ]
        estimates = array(*[build_estimate_expr(log, keys) for keys in signal_keys])
        return (
            shop.read(log).agg(estimates.alias("estimates")).select(inline("estimates"))
        )

    return union_by_name(map(estimate_key_counts, logs))


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched impressions and extra rows from join fan-out for each side and lookup."""
    shop = _opened(spark, data_dir)
    sides = {
        side: shop.read(table).withColumn(DAY, to_date(HOUR))
        for side, table in SESSION_TABLES.items()
    }
    lookups = defaultdict(dict)
    lookups[PRICE_KEYS][schemas.CONTENT_PRICE_REVIEWS.name] = daily_prices(shop)
    for key, table in [
        (PRODUCT, schemas.CONTENT_METADATA),
        (USER, schemas.USER_METADATA),
    ]:
        lookups[(key,)][table.name] = shop.read(table)
    for signal in presets.SIGNALS:
        lookups[signal.keys][signal.name] = shop.read(signal.log)
    rollup_names = {signal.name for signal in presets.SIGNALS}
    return union_by_name(
        join_coverage(sides, tables, keys, rollup_names)
        for keys, tables in lookups.items()
    )


def _opened(spark: SparkSession, data_dir: str) -> Shop:
    shop = Shop(spark, data_dir)
    shop.open(shop.layout.tables)
    return shop


JOBS = (
    source_profile,
    validate_input_tables,
    approx_signal_key_counts,
    join_coverage_report,
)
