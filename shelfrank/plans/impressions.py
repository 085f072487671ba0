"""Jobs that each add one feature group to the training and test impressions, for inspection.

No imputation is applied: a feature is null if its input is null or its lookup has no match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from shelfrank import presets
from shelfrank.columns import HOUR, PRODUCT, SESSION, SIDE, TERM, USER
from shelfrank.functions import features
from shelfrank.functions.text import needs_python, term_match_features
from shelfrank.operators.joins import look_up
from shelfrank.operators.zscores import with_zscores
from shelfrank.plans.feature_set import with_daily_prices, with_signals
from shelfrank.session import run_concurrently, repartition_small_scan
from shelfrank.sources.schemas import (
    CONTENT_METADATA,
    CONTENT_PRICE_REVIEWS,
    USER_METADATA,
)
from shelfrank.sources.shop import Shop

_IDS = (SIDE, SESSION, PRODUCT)
_IDS_WITH_USER = (SIDE, SESSION, USER, PRODUCT)


def impression_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression's hour, weekday and date, independent of the session time zone."""
    df = Shop(spark, data_dir).impressions().select(*_IDS, HOUR)
    return df.withColumns(features.time_features(col(HOUR)))


def impression_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with its product's metadata, age in days and multi-merchant flag."""
    shop = Shop(spark, data_dir)
    df = look_up(shop.impressions(), shop.read(CONTENT_METADATA), [PRODUCT])
    metadata_columns = [name for name in CONTENT_METADATA.columns if name != PRODUCT]
    derived = features.product_features(to_date(HOUR))
    return df.select(*_IDS, HOUR, *metadata_columns).withColumns(derived)


def impression_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each impression to its same-day price updates and derive the price features."""
    shop = Shop(spark, data_dir)
    price_columns = [name for name in CONTENT_PRICE_REVIEWS.columns if name != PRODUCT]
    df = with_daily_prices(shop.impressions(), shop).select(*_IDS, HOUR, *price_columns)
    return df.withColumns(features.price_features())


def impression_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with its user's age and flags for age, tenure and gender."""
    shop = Shop(spark, data_dir)
    df = look_up(shop.impressions(), shop.read(USER_METADATA), [USER])
    derived = features.user_features(df.columns)
    return df.withColumns(derived).select(*_IDS_WITH_USER, *derived)


def impression_signal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each impression with the totals, rates and flags of all nine behaviour signals."""
    shop = Shop(spark, data_dir)
    df = with_signals(shop.impressions(with_row_id=True), shop, presets.SIGNALS)
    signal_columns = [
        name for signal in presets.SIGNALS for name in signal.value_columns
    ]
    return df.select(*_IDS_WITH_USER, TERM, *signal_columns)


def term_tag_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the search term against the tags as a regex. Invalid patterns yield null."""
    return _compute_term_matches(Shop(spark, data_dir), literal=False)


def term_tag_match_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the search term against the tags as a literal string. Safe for any user input."""
    return _compute_term_matches(Shop(spark, data_dir), literal=True)


def session_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-scores of each product's price and rating within its session."""
    shop = Shop(spark, data_dir)
    df = with_daily_prices(shop.impressions(), shop)
    values_df = df.select(*_IDS, *presets.SESSION_ZSCORES.values())
    return with_zscores(values_df, [SIDE, SESSION], presets.SESSION_ZSCORES)


def _compute_term_matches(shop: Shop, literal: bool) -> DataFrame:
    impressions = shop.impressions()

    def join_tags() -> DataFrame:
        repartitioned_df = repartition_small_scan(impressions, SESSION, PRODUCT)
        return look_up(repartitioned_df, shop.read(CONTENT_METADATA), [PRODUCT])

    steps = [join_tags, lambda: not literal and needs_python(impressions, TERM)]
    df, use_python = run_concurrently(shop.spark, steps)
    matches = term_match_features(col(TERM), col("cv_tags"), literal, use_python)
    return df.withColumns(matches).select(*_IDS, TERM, *matches)


JOBS = (
    impression_time_features,
    impression_product_features,
    impression_price_features,
    impression_user_features,
    impression_signal_features,
    term_tag_match,
    term_tag_match_literal,
    session_zscores,
)
