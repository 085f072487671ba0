"""DuckDB reference queries for the ``scoring`` jobs."""

from shelfrank.columns import OBJECTIVES
from shelfrank.plans.features_sql import RAW_FEATURES, TEST_ROWS
from shelfrank.plans.signals_sql import CONTENT_SEARCH_SIGNALS
from shelfrank.plans.sql_parts import with_ctes
from shelfrank.presets import FEATURES

_TREES = with_ctes(
    f"""
    SELECT *, range(depth) AS steps,
        list_transform(split_feature, lambda name: list_position({list(FEATURES)}, name)) AS place
    FROM ranker_trees JOIN (SELECT tree_id, max(depth) AS depth FROM paths GROUP BY ALL)
        USING (tree_id)
    """,
    paths="""
    SELECT tree_id, 0 AS node, 0 AS depth FROM ranker_trees
    UNION ALL
    SELECT tree_id, unnest([left_child[node + 1], right_child[node + 1]]), depth + 1
    FROM paths JOIN ranker_trees USING (tree_id) WHERE node >= 0
    """,
)

# Traverse every tree for each ``numbered`` row and return the leaf value.
REACHED_LEAVES = """
SELECT row_no, objective, member_no, round_no,
    leaf_value[-coalesce(list_reduce(
        steps,
        lambda node, step: CASE WHEN node < 0 THEN node
            WHEN feature_values[place[node + 1]] <= threshold[node + 1] THEN left_child[node + 1]
            ELSE right_child[node + 1] END,
        0::BIGINT
    ), -1)] AS value
FROM numbered, trees
"""


def over_numbered_rows(query: str, features_sql: str) -> str:
    """Prepend the ``numbered`` (feature rows with a row number) and ``trees`` CTEs to ``query``."""
    feature_array = f"[{', '.join(FEATURES)}] AS feature_values"
    numbered_sql = f"SELECT row_number() OVER () AS row_no, {feature_array}, * FROM ({features_sql})"
    return with_ctes(query, numbered=numbered_sql, trees=_TREES)


def with_blended_score(features_sql: str) -> str:
    """Build a query that adds the four objective scores and ``final_score`` to the feature rows."""
    mean_score_exprs = [f"""
        coalesce(
            sum(value) FILTER (objective = '{name}')
                / count(DISTINCT member_no) FILTER (objective = '{name}'), 0
        ) AS {name}_score
        """ for name in OBJECTIVES]
    query = f"""
    SELECT *, 0.25 * click_score + 0.45 * order_score + 0.20 * cart_score + 0.10 * fav_score
        AS final_score
    FROM numbered
    JOIN (
        SELECT row_no, {", ".join(mean_score_exprs)}
        FROM ({REACHED_LEAVES} UNION ALL BY NAME SELECT row_no FROM numbered) GROUP BY row_no
    ) USING (row_no)
    """
    return over_numbered_rows(query, features_sql)


FIRST_CLICK_RANKER_SCORES = over_numbered_rows(
    f"""
    SELECT session_id, content_id_hashed, coalesce(sum(value), 0) AS score,
        coalesce(sum(value) FILTER (round_no <= 20), 0) AS score_at_20
    FROM numbered
    LEFT JOIN (FROM ({REACHED_LEAVES}) WHERE objective = 'click' AND member_no = 1) USING (row_no)
    GROUP BY row_no, session_id, content_id_hashed
    """,
    TEST_ROWS,
)

BLEND_SCORES = f"""
SELECT session_id, content_id_hashed, click_score, order_score, cart_score, fav_score, final_score
FROM ({with_blended_score(TEST_ROWS)})
"""

SESSION_RANKS = f"""
SELECT session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY final_score DESC, content_id_hashed)::INT
        AS rank_no,
    content_id_hashed, final_score
FROM ({BLEND_SCORES})
"""

RANKED_LISTS = f"""
SELECT session_id, string_agg(content_id_hashed, ' ' ORDER BY rank_no) AS prediction
FROM ({SESSION_RANKS}) GROUP BY session_id
"""

_SAVED_FILL_COLUMNS = ", ".join(
    f"coalesce({name}, (SELECT fill_value FROM ranker_fill_values WHERE feature = '{name}'), 0)"
    f" AS {name}"
    for name in FEATURES
)
_SAVED_RUN_ROWS = f"""
SELECT session_id, content_id_hashed, {_SAVED_FILL_COLUMNS} FROM ({RAW_FEATURES}) WHERE side = 'test'
"""

SAVED_RUN_LISTS = f"""
SELECT session_id,
    string_agg(content_id_hashed, ' ' ORDER BY final_score DESC, content_id_hashed) AS prediction
FROM ({with_blended_score(_SAVED_RUN_ROWS)}) GROUP BY session_id
"""

CTR_BASELINE_LISTS = f"""
SELECT session_id,
    string_agg(content_id_hashed, ' ' ORDER BY coalesce(content_ctr, 0) DESC, content_id_hashed)
        AS prediction
FROM test_sessions LEFT JOIN ({CONTENT_SEARCH_SIGNALS}) USING (content_id_hashed)
GROUP BY session_id
"""
