"""DuckDB reference queries for the ``sessions`` jobs."""

SESSION_SUMMARY = """
SELECT session_id, count(*) AS impressions, max(ts_hour) AS last_seen
FROM train_sessions GROUP BY session_id
"""

TIME_HOLDOUT = f"""
SELECT session_id, last_seen FROM ({SESSION_SUMMARY})
QUALIFY count(*) OVER () >= 10
    AND row_number() OVER (ORDER BY last_seen DESC NULLS LAST, session_id DESC)
        <= greatest(1, count(*) OVER () // 20)
"""
