"""DuckDB reference queries for the exact (non-approximate) jobs in ``inputs``."""

from shelfrank.plans.signals_sql import SIGNAL_TABLES
from shelfrank.plans.sql_parts import union_all
from shelfrank.sources.schemas import FLAT

NULL_COUNTS = union_all([f"""
        SELECT '{table.name}' AS table_name, '{column}' AS column_name,
            count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count
        FROM {table.name}
        """ for table in FLAT.tables for column in table.columns])

_LOOKUPS = SIGNAL_TABLES | {
    "content_metadata": ("FROM content_metadata", "content_id_hashed"),
    "user_metadata": ("FROM user_metadata", "user_id_hashed"),
    "content_price_reviews": (
        "SELECT *, update_date::DATE AS ts_date FROM content_price_reviews",
        "content_id_hashed, ts_date",
    ),
}

JOIN_COVERAGE = union_all([f"""
        SELECT '{side}' AS side, '{name}' AS lookup, count(*) AS impressions,
            count(matches) AS matched, coalesce(sum(matches - 1), 0)::BIGINT AS extra_rows
        FROM (SELECT *, ts_hour::DATE AS ts_date FROM {side}_sessions)
        LEFT JOIN (SELECT {keys}, count(*) AS matches FROM ({table}) GROUP BY ALL) USING ({keys})
        """ for side in ("train", "test") for name, (table, keys) in _LOOKUPS.items()])
