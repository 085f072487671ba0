"""DuckDB reference queries for the results that the ``screening`` jobs compute or approximate."""

from shelfrank.columns import LABELS
from shelfrank.plans.features_sql import FIT_ROWS
from shelfrank.plans.impressions_sql import with_signals
from shelfrank.plans.sessions_sql import TIME_HOLDOUT
from shelfrank.plans.sql_parts import auc_per_group, cross_join_values, with_ctes
from shelfrank.presets import FEATURES

_UNPIVOTED_FEATURES = f"""
SELECT label, feature, session_id, score, hit FROM ({FIT_ROWS})
UNPIVOT (score FOR feature IN ({", ".join(FEATURES)}))
UNPIVOT (hit FOR label IN ({", ".join(LABELS)}))
"""

ALL_SPEARMAN = f"""
SELECT label, feature,
    if(min(score) < max(score) AND min(hit) < max(hit), abs(corr(score_rank, hit_rank)), 0)
        AS abs_spearman
FROM (
    SELECT *,
        rank() OVER (PARTITION BY label, feature ORDER BY score)
            + (count(*) OVER (PARTITION BY label, feature, score) - 1) / 2 AS score_rank,
        rank() OVER (PARTITION BY label, feature ORDER BY hit)
            + (count(*) OVER (PARTITION BY label, feature, hit) - 1) / 2 AS hit_rank
    FROM ({_UNPIVOTED_FEATURES})
)
GROUP BY label, feature
"""

TOP_SPEARMAN = f"""
SELECT *,
    row_number() OVER (
        PARTITION BY label
        ORDER BY round(abs_spearman, 12) DESC, list_position({list(FEATURES)}, feature)
    )::INT AS rank_no
FROM ({ALL_SPEARMAN}) WHERE label IN ('clicked', 'ordered') QUALIFY rank_no <= 20
"""

SINGLE_FEATURE_AUC = f"""
SELECT label, feature, coalesce(avg(auc), 0) AS mean_auc, count(auc) AS session_count
{cross_join_values(label=["clicked", "ordered"], feature=FEATURES)}
LEFT JOIN ({auc_per_group(_UNPIVOTED_FEATURES, "label, feature, session_id")}) USING (label, feature)
GROUP BY label, feature
"""

_PRODUCT_RATES = (
    "content_ctr",
    "content_cvr",
    "term_content_ctr",
    "user_content_ctr",
    "user_content_cvr",
    "user_content_cart_ratio",
    "user_content_fav_ratio",
)

_HELD_OUT_RATES = f"""
SELECT label, feature, session_id, coalesce(rate, 0) AS score, coalesce(outcome, 0) AS hit
FROM ({with_signals(f"FROM train_sessions SEMI JOIN ({TIME_HOLDOUT}) USING (session_id)")})
UNPIVOT INCLUDE NULLS (rate FOR feature IN ({", ".join(_PRODUCT_RATES)}))
UNPIVOT INCLUDE NULLS (outcome FOR label IN (clicked, ordered))
"""

_RATE_AUCS = f"""
SELECT label, feature, count(auc) AS session_count, coalesce(avg(auc), 0) AS auc
{cross_join_values(label=["clicked", "ordered"], feature=_PRODUCT_RATES)}
LEFT JOIN ({auc_per_group(_HELD_OUT_RATES, "label, feature, session_id")}) USING (label, feature)
GROUP BY label, feature
"""

_PRE_HOLDOUT_LOGS = {
    log_table: f"FROM main.{log_table} WHERE {time_col} < (SELECT min(last_seen)::DATE FROM ({TIME_HOLDOUT}))"
    for log_table, time_col in [
        ("content_top_terms_log", "ts_date"),
        ("content_sitewide_log", "ts_date"),
        ("user_content_search_log", "ts_hour"),
        ("user_content_sitewide_log", "ts_hour"),
    ]
}

SIGNAL_LEAKAGE = f"""
SELECT label, feature, session_count, whole.auc AS whole_log_auc, earlier.auc AS earlier_log_auc
FROM ({_RATE_AUCS}) AS whole JOIN ({with_ctes(_RATE_AUCS, **_PRE_HOLDOUT_LOGS)}) AS earlier
    USING (label, feature, session_count)
"""
