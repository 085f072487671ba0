"""DuckDB reference queries for the ``signals`` jobs."""

from shelfrank.plans.pair_log_sql import SESSION_PAIR_LOG_ROWS
from shelfrank.plans.sessions_sql import TIME_HOLDOUT
from shelfrank.plans.sql_parts import IMPRESSIONS, union_all

_USER = "user_id_hashed"
_PRODUCT = "content_id_hashed"
_TERM = "search_term_normalized"


def _search_totals(source: str, keys: str, prefix: str) -> str:
    return f"""
    SELECT {keys},
        coalesce(sum(total_search_impression), 0)::BIGINT AS {prefix}_impr,
        coalesce(sum(total_search_click), 0)::BIGINT AS {prefix}_click,
        {prefix}_click / ({prefix}_impr + 1e-6) AS {prefix}_ctr
    FROM {source} GROUP BY {keys}
    """


def _sitewide_totals(source: str, keys: str, prefix: str) -> str:
    return f"""
    SELECT {keys},
        coalesce(sum(total_click), 0)::BIGINT AS {prefix}_total_click,
        coalesce(sum(total_order), 0)::BIGINT AS {prefix}_total_order,
        {prefix}_total_order / ({prefix}_total_click + 1e-6) AS {prefix}_cvr
    FROM {source} GROUP BY {keys}
    """


CONTENT_SEARCH_SIGNALS = _search_totals("content_top_terms_log", _PRODUCT, "content")
CONTENT_SITEWIDE_SIGNALS = _sitewide_totals("content_sitewide_log", _PRODUCT, "content")
TERM_CONTENT_SIGNALS = _search_totals(
    "content_top_terms_log", f"{_PRODUCT}, {_TERM}", "term_content"
)
USER_SITEWIDE_SIGNALS = _sitewide_totals("user_sitewide_log", _USER, "user")
USER_TERM_SIGNALS = _search_totals(
    "user_top_terms_log", f"{_USER}, {_TERM}", "user_term"
)
TERM_SEARCH_SIGNALS = _search_totals("content_top_terms_log", _TERM, "term")

USER_SEARCH_SIGNALS = f"""
SELECT *, (user_search_impr > 0)::TINYINT AS has_user_search_history
FROM ({_search_totals("user_top_terms_log", _USER, "user_search")})
"""

USER_CONTENT_SEARCH_SIGNALS = f"""
SELECT *, (user_content_impr > 0)::TINYINT AS has_user_content_history
FROM ({_search_totals(f"({SESSION_PAIR_LOG_ROWS})", f"{_USER}, {_PRODUCT}", "user_content")})
"""

USER_CONTENT_SITEWIDE_SIGNALS = """
SELECT user_id_hashed, content_id_hashed,
    coalesce(sum(total_click), 0)::BIGINT AS user_content_total_click,
    coalesce(sum(total_order), 0)::BIGINT AS user_content_total_order,
    coalesce(sum(total_cart), 0)::BIGINT AS user_content_total_cart,
    coalesce(sum(total_fav), 0)::BIGINT AS user_content_total_fav,
    user_content_total_order / (user_content_total_click + 1e-6) AS user_content_cvr,
    user_content_total_cart / (user_content_total_click + 1e-6) AS user_content_cart_ratio,
    user_content_total_fav / (user_content_total_click + 1e-6) AS user_content_fav_ratio,
    (user_content_total_click > 0)::TINYINT AS has_user_content_interaction
FROM user_content_sitewide_log GROUP BY user_id_hashed, content_id_hashed
"""

# Each signal's query and join keys, in the order its columns are added to impressions.
SIGNAL_TABLES = {
    "content_search_signals": (CONTENT_SEARCH_SIGNALS, _PRODUCT),
    "content_sitewide_signals": (CONTENT_SITEWIDE_SIGNALS, _PRODUCT),
    "term_content_signals": (TERM_CONTENT_SIGNALS, f"{_PRODUCT}, {_TERM}"),
    "user_sitewide_signals": (USER_SITEWIDE_SIGNALS, _USER),
    "user_search_signals": (USER_SEARCH_SIGNALS, _USER),
    "user_term_signals": (USER_TERM_SIGNALS, f"{_USER}, {_TERM}"),
    "term_search_signals": (TERM_SEARCH_SIGNALS, _TERM),
    "user_content_search_signals": (
        USER_CONTENT_SEARCH_SIGNALS,
        f"{_USER}, {_PRODUCT}",
    ),
    "user_content_sitewide_signals": (
        USER_CONTENT_SITEWIDE_SIGNALS,
        f"{_USER}, {_PRODUCT}",
    ),
}


def _main_rate(name: str, signal_sql: str, keys: str) -> str:
    numerator, denominator = (
        ("order", "click") if "sitewide" in name else ("click", "impr")
    )
    return f"""
    SELECT '{name}' AS signal_name, {keys},
        COLUMNS('_{numerator}$') AS numerator, COLUMNS('_{denominator}$') AS denominator
    FROM ({signal_sql})
    """


STACKED_SIGNALS = f"""
SELECT signal_name, {_USER}, {_PRODUCT}, {_TERM}, numerator, denominator,
    numerator / (denominator + 1e-6) AS rate
FROM ({union_all([_main_rate(name, *signal) for name, signal in SIGNAL_TABLES.items()])})
"""

_LOG_BEFORE_HOLDOUT = f"""(
    SELECT *, (SELECT min(last_seen)::DATE FROM ({TIME_HOLDOUT})) AS cutoff_date
    FROM content_top_terms_log
) WHERE ts_date < cutoff_date"""

TERM_CONTENT_SIGNALS_BEFORE_HOLDOUT = _search_totals(
    _LOG_BEFORE_HOLDOUT, f"{_PRODUCT}, {_TERM}, cutoff_date", "term_content"
)


def _sum_before(log: str, counter: str, *keys: str) -> str:
    time_filter = (
        "ts_date < shown.ts_hour::DATE"
        if "user" not in log
        else "ts_hour < shown.ts_hour"
    )
    conditions = " AND ".join([*(f"{key} = shown.{key}" for key in keys), time_filter])
    return f"(SELECT sum(coalesce(total_{counter}, 0))::BIGINT FROM {log} WHERE {conditions})"


def _rate_before(log: str, numerator: str, *keys: str) -> str:
    denominator = "search_impression" if numerator == "search_click" else "click"
    return f"{_sum_before(log, numerator, *keys)} / ({_sum_before(log, denominator, *keys)} + 1e-6)"


POINT_IN_TIME_SIGNALS = f"""
SELECT side, session_id, {_USER}, {_PRODUCT}, {_TERM}, ts_hour,
    {_rate_before("content_top_terms_log", "search_click", _PRODUCT)} AS content_ctr,
    {_rate_before("content_sitewide_log", "order", _PRODUCT)} AS content_cvr,
    {_rate_before("user_sitewide_log", "order", _USER)} AS user_cvr,
    {_rate_before("user_content_search_log", "search_click", _USER, _PRODUCT)} AS user_content_ctr,
    {_rate_before("user_content_sitewide_log", "order", _USER, _PRODUCT)} AS user_content_cvr,
    ({_sum_before("user_content_search_log", "search_impression", _USER, _PRODUCT)} > 0)::TINYINT
        AS has_user_content_history,
    ({_sum_before("user_content_sitewide_log", "click", _USER, _PRODUCT)} > 0)::TINYINT
        AS has_user_content_interaction,
    {_sum_before("user_content_sitewide_log", "click", _USER, _PRODUCT)}
        AS user_content_total_click,
    {_rate_before("user_content_sitewide_log", "cart", _USER, _PRODUCT)} AS user_content_cart_ratio,
    {_rate_before("user_content_sitewide_log", "fav", _USER, _PRODUCT)} AS user_content_fav_ratio,
    {_rate_before("content_top_terms_log", "search_click", _PRODUCT, _TERM)} AS term_content_ctr,
    {_rate_before("user_top_terms_log", "search_click", _USER)} AS user_search_ctr
FROM ({IMPRESSIONS}) AS shown
"""
