"""DuckDB reference SQL for the ``enrichment`` output after all test impressions are processed.

The other streaming jobs converge to a batch job's result and are validated against that job's SQL.
"""

from shelfrank.plans.impressions_sql import (
    with_price_features,
    with_product_features,
    with_user_features,
)

ENRICHED_IMPRESSIONS = f"""
SELECT session_id, user_id_hashed, content_id_hashed, ts_hour, search_term_normalized,
    leaf_category_name, merchant_count, content_freshness_days,
    selling_price, content_rate_avg, discount_pct, user_age
FROM ({with_user_features(with_price_features(with_product_features("FROM test_sessions")))})
"""
