"""Jobs that filter and sample the user-product search log, which is by far the largest log.

A session pair is a non-null (user, product) pair that appears in a training or test impression.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfrank import presets
from shelfrank.columns import PAIR
from shelfrank.functions.hashing import parquet_row_id
from shelfrank.operators import sampling
from shelfrank.operators.sampling import IS_KEPT
from shelfrank.sources.schemas import USER_CONTENT_SEARCH_LOG
from shelfrank.sources.shop import Shop

# Sampling rate for log rows that do not match a session pair.
SAMPLE_RATE = 0.2

_ROW_ID = "_row_id"


def session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per user-product pair, including pairs with a null user."""
    return (
        Shop(spark, data_dir)
        .impressions()
        .groupBy(*PAIR)
        .agg(count("*").alias("impressions"))
    )


def session_pair_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log rows of session pairs, unchanged: the only ones that can affect a feature."""
    shop = Shop(spark, data_dir)
    pairs_df = sampling.distinct_pairs(shop.impressions())
    return sampling.filter_by_pairs(shop.read(USER_CONTENT_SEARCH_LOG), pairs_df)


def priority_sample(
    spark: SparkSession,
    data_dir: str,
    rate: float = SAMPLE_RATE,
    seed: int = presets.SEED,
) -> DataFrame:
    """Downsample the log, keeping all session pair rows and others with probability ``rate``."""
    flagged_df = sampling.mark_priority_sample(
        *_load_log_and_pairs(spark, data_dir), _ROW_ID, rate, seed
    )
    return flagged_df.filter(col(IS_KEPT)).drop(IS_KEPT)


def priority_sampled_totals(
    spark: SparkSession,
    data_dir: str,
    rate: float = SAMPLE_RATE,
    seed: int = presets.SEED,
) -> DataFrame:
    """User-product totals of the thinned log: exact for session pairs, not scaled up for others."""
    return (
        _aggregate_sample(spark, data_dir, rate, seed)
        .filter("kept_rows > 0")
        .drop("total_rows")
    )


def priority_sample_audit(
    spark: SparkSession,
    data_dir: str,
    rate: float = SAMPLE_RATE,
    seed: int = presets.SEED,
) -> DataFrame:
    """Return a one-row summary of how much of the log ``priority_sample`` retains, by reason."""
    return sampling.audit_sample(_aggregate_sample(spark, data_dir, rate, seed))


def _aggregate_sample(
    spark: SparkSession, data_dir: str, rate: float, seed: int
) -> DataFrame:
    log_df, pairs_df = _load_log_and_pairs(spark, data_dir)
    totals = presets.USER_CONTENT_SEARCH.totals
    return sampling.aggregate_priority_sample(
        log_df, pairs_df, _ROW_ID, rate, seed, totals
    )


def _load_log_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    shop = Shop(spark, data_dir)
    log_df = shop.read(USER_CONTENT_SEARCH_LOG)
    return log_df.withColumn(_ROW_ID, parquet_row_id(log_df)), sampling.distinct_pairs(
        shop.impressions()
    )


JOBS = (
    session_pairs,
    session_pair_log_rows,
    priority_sample,
    priority_sampled_totals,
    priority_sample_audit,
)
