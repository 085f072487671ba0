"""DuckDB reference queries for the ``pair_log`` jobs that do not use sampling."""

from shelfrank.plans.sql_parts import IMPRESSIONS

SESSION_PAIRS = f"""
SELECT user_id_hashed, content_id_hashed, count(*) AS impressions FROM ({IMPRESSIONS}) GROUP BY ALL
"""

SESSION_PAIR_LOG_ROWS = f"""
SELECT * FROM user_content_search_log
SEMI JOIN ({SESSION_PAIRS}) USING (user_id_hashed, content_id_hashed)
"""
