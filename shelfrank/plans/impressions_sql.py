"""DuckDB reference queries for the jobs in ``impressions``.

Each ``with_*`` function wraps a query and adds one feature group.
"""

from shelfrank.plans.signals_sql import SIGNAL_TABLES
from shelfrank.plans.sql_parts import IMPRESSIONS


def with_time_features(query: str) -> str:
    """Add the hour, weekday and date."""
    return f"""
    SELECT *, hour(ts_hour)::INT AS hour_of_day, isodow(ts_hour)::INT AS day_of_week,
        ts_hour::DATE AS ts_date
    FROM ({query})
    """


def with_product_features(query: str) -> str:
    """Join the product metadata and derive the product features."""
    return f"""
    SELECT *, (merchant_count > 1)::TINYINT AS multi_merchant,
        (ts_hour::DATE - content_creation_date::DATE)::INT AS content_freshness_days,
        (content_freshness_days <= 30)::TINYINT AS is_new_product
    FROM ({query}) LEFT JOIN content_metadata USING (content_id_hashed)
    """


def with_price_features(query: str) -> str:
    """Join the same-day price updates and derive the price features."""
    return f"""
    SELECT shown.*, prices.* EXCLUDE (content_id_hashed),
        selling_price / (content_rate_avg + 1e-6) AS price_to_rating,
        (original_price - selling_price) / (original_price + 1e-6) AS discount_pct,
        content_review_wth_media_count / (content_review_count + 1e-6) AS media_review_ratio,
        (content_review_count > 0)::TINYINT AS has_reviews,
        (content_rate_avg > 4)::TINYINT AS high_rating
    FROM ({query}) AS shown LEFT JOIN content_price_reviews AS prices
        ON shown.content_id_hashed = prices.content_id_hashed AND ts_hour::DATE = update_date::DATE
    """


def with_user_features(query: str) -> str:
    """Add the user's age and flags for age, tenure and gender."""
    return f"""
    SELECT shown.*, 2025 - user_birth_year AS user_age,
        (user_age < 25)::TINYINT AS user_is_young,
        (user_age BETWEEN 25 AND 45)::TINYINT AS user_is_adult,
        (user_age > 45)::TINYINT AS user_is_senior,
        (user_tenure_in_days < 180)::TINYINT AS user_new,
        (user_tenure_in_days BETWEEN 180 AND 719)::TINYINT AS user_mid,
        (user_tenure_in_days >= 720)::TINYINT AS user_old,
        (user_gender = 'female')::TINYINT AS user_is_female,
        (user_gender = 'male')::TINYINT AS user_is_male
    FROM ({query}) AS shown LEFT JOIN user_metadata USING (user_id_hashed)
    """


def with_signals(query: str) -> str:
    """Left join all nine signal tables."""
    joins = [
        f"LEFT JOIN ({table}) USING ({keys})" for table, keys in SIGNAL_TABLES.values()
    ]
    return "\n".join([f"SELECT * FROM ({query})", *joins])


def with_term_matches(query: str, match_function: str = "regexp_matches") -> str:
    """Add both term match flags. ``query`` must include ``cv_tags``."""
    return f"""
    SELECT * EXCLUDE (cv_tags),
        try({match_function}(' ' || cv_tags || ' ', ' ' || search_term_normalized || ' '))::TINYINT
            AS term_exact_word_match,
        try({match_function}(cv_tags, search_term_normalized))::TINYINT AS term_in_cv_tags
    FROM ({query})
    """


def with_zscores(query: str) -> str:
    """Add price and rating z-scores, rounded to 12 decimals. ``query`` must include prices."""

    def zscore(column: str) -> str:
        # Subtract the session minimum so that identical values have a mean of exactly 0.
        shifted = f"({column} - least_{column})"
        stddev = f"stddev_samp({shifted}) OVER own_session"
        return f"round(({shifted} - avg({shifted}) OVER own_session) / ({stddev} + 1e-6), 12)"

    return f"""
    SELECT * EXCLUDE (least_selling_price, least_content_rate_avg),
        {zscore("selling_price")} AS price_zscore, {zscore("content_rate_avg")} AS rating_zscore
    FROM (
        SELECT *, min(selling_price) OVER own_session AS least_selling_price,
            min(content_rate_avg) OVER own_session AS least_content_rate_avg
        FROM ({query}) WINDOW own_session AS (PARTITION BY side, session_id)
    ) WINDOW own_session AS (PARTITION BY side, session_id)
    """


def _select_impressions(columns: str) -> str:
    return f"SELECT side, session_id, {columns} FROM ({IMPRESSIONS})"


_IMPRESSIONS_WITH_TIME = _select_impressions("content_id_hashed, ts_hour")
_IMPRESSIONS_WITH_TAGS = f"""
SELECT side, session_id, content_id_hashed, search_term_normalized, cv_tags
FROM ({IMPRESSIONS}) LEFT JOIN content_metadata USING (content_id_hashed)
"""

TIME_FEATURES = with_time_features(_IMPRESSIONS_WITH_TIME)
PRODUCT_FEATURES = with_product_features(_IMPRESSIONS_WITH_TIME)
PRICE_FEATURES = with_price_features(_IMPRESSIONS_WITH_TIME)
USER_FEATURES = with_user_features(
    _select_impressions("user_id_hashed, content_id_hashed")
)
SIGNAL_FEATURES = with_signals(
    _select_impressions("user_id_hashed, content_id_hashed, search_term_normalized")
)
PATTERN_MATCHES = with_term_matches(_IMPRESSIONS_WITH_TAGS)
LITERAL_MATCHES = with_term_matches(_IMPRESSIONS_WITH_TAGS, "contains")
SESSION_ZSCORES = with_zscores(f"""
SELECT side, session_id, content_id_hashed, selling_price, content_rate_avg FROM ({PRICE_FEATURES})
""")
