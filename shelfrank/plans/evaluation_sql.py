"""DuckDB reference queries for the jobs in ``evaluation``."""

from shelfrank.columns import LABELS, OBJECTIVES
from shelfrank.plans import signals_sql
from shelfrank.plans.features_sql import TRAINING_ROWS, VALIDATION_ROWS
from shelfrank.plans.scoring_sql import (
    REACHED_LEAVES,
    over_numbered_rows,
    with_blended_score,
)
from shelfrank.plans.sql_parts import (
    auc_per_group,
    cross_join_values,
    ndcg_per_group,
    with_ctes,
)
from shelfrank.presets import FEATURES

SESSION_NDCG = ndcg_per_group(
    f"""
    SELECT session_id, coalesce(content_ctr, 0) AS score, coalesce(clicked, 0) AS hit
    FROM train_sessions LEFT JOIN ({signals_sql.CONTENT_SEARCH_SIGNALS}) USING (content_id_hashed)
    """,
    "session_id",
)

SESSION_AUC = auc_per_group(
    f"""
    SELECT session_id, coalesce(content_cvr, 0) AS score, coalesce(ordered, 0) AS hit
    FROM train_sessions LEFT JOIN ({signals_sql.CONTENT_SITEWIDE_SIGNALS}) USING (content_id_hashed)
    """,
    "session_id",
)

RANKING_REPORT = with_ctes(
    """
    SELECT objective,
        coalesce(avg(auc) FILTER (split = 'fit'), 0) AS fit_auc,
        count(auc) FILTER (split = 'fit') AS fit_auc_sessions,
        coalesce(avg(auc) FILTER (split = 'validation'), 0) AS validation_auc,
        count(auc) FILTER (split = 'validation') AS validation_auc_sessions,
        coalesce(avg(ndcg) FILTER (split = 'validation'), 0) AS validation_ndcg,
        count(ndcg) FILTER (split = 'validation') AS validation_ndcg_sessions
    FROM (FROM aucs UNION ALL BY NAME FROM ndcgs UNION ALL BY NAME FROM wanted) GROUP BY objective
    """,
    wanted=cross_join_values(objective=["click", "order"]),
    scored=f"""
    SELECT objective, split, session_id, score, hit FROM ({with_blended_score(TRAINING_ROWS)})
    UNPIVOT (
        (score, hit) FOR objective
        IN ((click_score, clicked) AS 'click', (order_score, ordered) AS 'order')
    )
    """,
    aucs=auc_per_group("FROM scored", "objective, split, session_id"),
    ndcgs=ndcg_per_group("FROM scored", "objective, split, session_id"),
)

FEATURE_IMPORTANCE = f"""
SELECT objective, feature, importance,
    row_number() OVER (
        PARTITION BY objective ORDER BY importance DESC, list_position({list(FEATURES)}, feature)
    )::INT AS rank_no
FROM (
    SELECT objective, feature,
        coalesce(
            sum(len(list_filter(split_feature, lambda name: name = feature)))
                / count(DISTINCT member_no), 0
        ) AS importance
    {cross_join_values(objective=["click", "order"], feature=FEATURES)}
    LEFT JOIN ranker_trees USING (objective) GROUP BY objective, feature
)
"""

_SCORERS = [f"{name}_score" for name in ("final", *OBJECTIVES)] + [
    "content_ctr",
    "constant",
]

BLEND_AGAINST_BASELINE = with_ctes(
    """
    SELECT label, scorer, coalesce(avg(ndcg), 0) AS mean_ndcg, count(ndcg) AS ndcg_sessions,
        coalesce(avg(auc), 0) AS mean_auc, count(auc) AS auc_sessions
    FROM (FROM aucs UNION ALL BY NAME FROM ndcgs UNION ALL BY NAME FROM wanted)
    GROUP BY label, scorer
    """,
    wanted=cross_join_values(label=LABELS, scorer=_SCORERS),
    scored=f"""
    SELECT label, scorer, session_id, score, hit
    FROM (SELECT *, 0::DOUBLE AS constant FROM ({with_blended_score(VALIDATION_ROWS)}))
    UNPIVOT (score FOR scorer IN ({", ".join(_SCORERS)}))
    UNPIVOT (hit FOR label IN ({", ".join(LABELS)}))
    """,
    aucs=auc_per_group("FROM scored", "label, scorer, session_id"),
    ndcgs=ndcg_per_group("FROM scored", "label, scorer, session_id"),
)

BLEND_WEIGHT_SEARCH = with_ctes(
    """
    SELECT click_pct, order_pct, cart_pct, fav_pct,
        coalesce(avg(ndcg) FILTER (label = 'clicked'), 0) AS click_ndcg,
        coalesce(avg(ndcg) FILTER (label = 'ordered'), 0) AS order_ndcg
    FROM shares LEFT JOIN ndcgs USING (click_pct, order_pct, cart_pct) GROUP BY ALL
    """,
    shares="""
    SELECT (5 * (n // 400))::INT AS click_pct, (5 * (n // 20 % 20))::INT AS order_pct,
        (5 * (n % 20))::INT AS cart_pct, 100 - click_pct - order_pct - cart_pct AS fav_pct
    FROM range(8000) AS numbers(n) WHERE least(click_pct, order_pct, cart_pct, fav_pct) >= 10
    """,
    ndcgs=ndcg_per_group(
        f"""
        SELECT click_pct, order_pct, cart_pct, label, session_id, hit,
            click_score * click_pct + order_score * order_pct
                + cart_score * cart_pct + fav_score * fav_pct AS score
        FROM (
            SELECT *, unnest((SELECT list(shares) FROM shares), recursive := true)
            FROM ({with_blended_score(VALIDATION_ROWS)})
        )
        UNPIVOT (hit FOR label IN (clicked, ordered))
        """,
        "click_pct, order_pct, cart_pct, label, session_id",
    ),
)

_RUNNING_SCORES = over_numbered_rows(
    f"""
    SELECT objective, member_no, round_no, session_id,
        sum(value) OVER (PARTITION BY row_no, objective, member_no ORDER BY round_no) AS score,
        CASE objective WHEN 'click' THEN clicked WHEN 'order' THEN ordered
            WHEN 'cart' THEN added_to_cart WHEN 'fav' THEN added_to_fav END AS hit
    FROM ({REACHED_LEAVES}) JOIN numbered USING (row_no)
    """,
    VALIDATION_ROWS,
)

VALIDATION_CURVE = f"""
SELECT objective, member_no, round_no,
    coalesce(avg(ndcg), 0) AS validation_ndcg, count(ndcg) AS validation_sessions
FROM ranker_trees
LEFT JOIN ({ndcg_per_group(_RUNNING_SCORES, "objective, member_no, round_no, session_id")})
    USING (objective, member_no, round_no)
GROUP BY objective, member_no, round_no
"""


def _early_stopping_sql(curves_sql: str, keys: str) -> str:
    """Build a query that applies early stopping to ``curves_sql``, partitioned by ``keys``."""
    return with_ctes(
        f"""
        SELECT {keys}, best_round, round_no AS stop_round,
            round_no - best_round >= 30 AS stopped_early, best AS validation_ndcg, trees_kept
        FROM visits QUALIFY step = max(step) OVER (PARTITION BY {keys})
        """,
        curve=f"""
        SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY round_no) AS step FROM ({curves_sql})
        """,
        visits=f"""
        SELECT {keys}, step, round_no,
            round_no AS best_round, validation_ndcg AS best, step AS trees_kept
        FROM curve WHERE step = 1
        UNION ALL
        SELECT {keys}, curve.step, curve.round_no,
            if(validation_ndcg - best > 1e-12, curve.round_no, best_round),
            if(validation_ndcg - best > 1e-12, validation_ndcg, best),
            if(validation_ndcg - best > 1e-12, curve.step, trees_kept)
        FROM visits JOIN curve USING ({keys})
        WHERE curve.step = visits.step + 1 AND visits.round_no - best_round < 30
        """,
    )


EARLY_STOPS = _early_stopping_sql(VALIDATION_CURVE, "objective, member_no")

_CUTOFFS = "(VALUES (1), (3), (5), (10), (20)) AS cutoffs (k)"
_CURVE_POINT_KEYS = "objective, member_no, k, round_no"
_CURVES_BY_CUTOFF = f"""
SELECT {_CURVE_POINT_KEYS}, coalesce(avg(ndcg), 0) AS validation_ndcg, count(ndcg) AS validation_sessions
FROM ranker_trees CROSS JOIN {_CUTOFFS}
LEFT JOIN ({ndcg_per_group(f"FROM ({_RUNNING_SCORES}), {_CUTOFFS}", f"{_CURVE_POINT_KEYS}, session_id", "k")})
    USING ({_CURVE_POINT_KEYS})
GROUP BY {_CURVE_POINT_KEYS}
"""

WINNERS_BY_CUTOFF = f"""
SELECT objective, member_no, k, best_round, stop_round, stopped_early, validation_ndcg,
    validation_sessions,
    member_no = min(member_no) FILTER (is_level) OVER (PARTITION BY objective, k) AS is_best
FROM (
    SELECT *,
        max(validation_ndcg) OVER (PARTITION BY objective, k) - validation_ndcg <= 1e-12 AS is_level
    FROM ({_early_stopping_sql(_CURVES_BY_CUTOFF, "objective, member_no, k, validation_sessions")})
)
"""

_CLICKS_BY_SCORER = f"""
SELECT scorer, session_id, search_term_normalized, score, clicked AS hit
FROM ({with_blended_score(TRAINING_ROWS)}) UNPIVOT (score FOR scorer IN (final_score, content_ctr))
"""

QUALITY_BY_USER_BAND = f"""
SELECT
    CASE WHEN user_birth_year IS NULL THEN 'unknown' WHEN 2025 - user_birth_year < 25 THEN 'young'
        WHEN 2025 - user_birth_year <= 45 THEN 'adult' ELSE 'senior' END AS age_band,
    CASE WHEN user_tenure_in_days IS NULL THEN 'unknown' WHEN user_tenure_in_days < 180 THEN 'new'
        WHEN user_tenure_in_days < 720 THEN 'mid' ELSE 'old' END AS tenure_band,
    CASE WHEN user_gender IS NULL THEN 'unknown'
        WHEN user_gender IN ('female', 'male') THEN user_gender ELSE 'other' END AS gender,
    count(*) AS session_count, avg(ndcg) AS mean_ndcg
FROM ({ndcg_per_group(_CLICKS_BY_SCORER, "scorer, session_id")})
JOIN (SELECT session_id, min(user_id_hashed) AS user_id_hashed FROM train_sessions GROUP BY ALL)
    USING (session_id)
LEFT JOIN user_metadata USING (user_id_hashed)
WHERE scorer = 'final_score' GROUP BY ALL
"""

QUALITY_BY_TERM = f"""
SELECT search_term_normalized, count(*) FILTER (scorer = 'final_score') AS search_count,
    avg(ndcg) FILTER (scorer = 'final_score') AS model_ndcg,
    avg(ndcg) FILTER (scorer = 'content_ctr') AS baseline_ndcg, term_impr
FROM ({ndcg_per_group(_CLICKS_BY_SCORER, "scorer, session_id, search_term_normalized")})
LEFT JOIN ({signals_sql.TERM_SEARCH_SIGNALS}) USING (search_term_normalized)
GROUP BY ALL
"""
