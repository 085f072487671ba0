"""DuckDB reference queries for the exact (non-approximate) jobs in ``features``."""

from shelfrank.columns import LABELS
from shelfrank.plans import impressions_sql as add
from shelfrank.plans.sessions_sql import TIME_HOLDOUT
from shelfrank.plans.sql_parts import (
    IMPRESSIONS,
    cross_join_values,
    union_all,
    with_ctes,
)
from shelfrank.presets import FEATURES, MEDIAN_FILLED

_JOINED = add.with_signals(
    add.with_user_features(
        add.with_price_features(add.with_product_features(IMPRESSIONS))
    )
)

RAW_FEATURES = add.with_zscores(add.with_term_matches(add.with_time_features(_JOINED)))


def _fill_value_sql(feature: str) -> str:
    median = f"(SELECT median({feature}::DOUBLE) FROM unfilled WHERE side = 'train')"
    return f"coalesce({median}, 0)" if feature in MEDIAN_FILLED else "0::DOUBLE"


_IMPUTED_COLUMNS = [
    f"coalesce({name}::DOUBLE, {_fill_value_sql(name)}) AS {name}" for name in FEATURES
]
_IMPUTED_COLUMNS += [
    f"CASE side WHEN 'train' THEN coalesce({name}, 0) END AS {name}" for name in LABELS
]

FEATURE_TABLES = with_ctes(
    f"SELECT side, session_id, content_id_hashed, {', '.join(_IMPUTED_COLUMNS)} FROM unfilled",
    unfilled=RAW_FEATURES,
)

TEST_ROWS = f"SELECT * FROM ({FEATURE_TABLES}) WHERE side = 'test'"

_UNSPLIT_ROWS = with_ctes(
    f"SELECT session_id, search_term_normalized, {', '.join(_IMPUTED_COLUMNS)} FROM unfilled",
    unfilled=f"SELECT * FROM ({RAW_FEATURES}) WHERE side = 'train'",
)

TRAINING_ROWS = f"""
SELECT *,
    if(session_id IN (SELECT session_id FROM ({TIME_HOLDOUT})), 'validation', 'fit') AS split
FROM ({_UNSPLIT_ROWS})
"""
FIT_ROWS = f"SELECT * FROM ({TRAINING_ROWS}) WHERE split = 'fit'"
VALIDATION_ROWS = f"SELECT * FROM ({TRAINING_ROWS}) WHERE split = 'validation'"

SESSION_SPLITS = f"""
SELECT session_id, split, count(*) AS group_size,
    sum(clicked)::BIGINT AS click_rows, sum(ordered)::BIGINT AS order_rows,
    sum(added_to_cart)::BIGINT AS cart_rows, sum(added_to_fav)::BIGINT AS fav_rows
FROM ({TRAINING_ROWS}) GROUP BY ALL
"""

TRAIN_MEDIANS = with_ctes(
    union_all([f"""
            SELECT '{name}' AS feature, count({name}) AS value_count,
                median({name}::DOUBLE) AS median_value
            FROM unfilled WHERE side = 'train'
            """ for name in MEDIAN_FILLED]),
    unfilled=RAW_FEATURES,
)

FILL_REPORT = with_ctes(
    union_all([f"""
            SELECT '{side}' AS side, '{name}' AS feature, count(*) AS row_count,
                count(*) - count({name}) AS filled_rows, {_fill_value_sql(name)} AS fill_value
            FROM unfilled WHERE unfilled.side = '{side}'
            """ for side in ("train", "test") for name in FEATURES]),
    unfilled=RAW_FEATURES,
)

_DRIFT_COLUMNS = [
    f"round({n}, 4) AS {n}" if "zscore" in n else f"{n}::DOUBLE AS {n}"
    for n in FEATURES
]

FEATURE_DRIFT = with_ctes(
    f"""
    SELECT feature, count(*) FILTER (side = 'train') AS train_values,
        count(*) FILTER (side = 'test') AS test_values, max(abs(gap)) AS ks_distance,
        if(train_values * test_values > 0, count(*) FILTER (NOT is_inside), NULL) AS outside_values
    {cross_join_values(feature=FEATURES)} LEFT JOIN compared USING (feature) GROUP BY feature
    """,
    known=f"""
    FROM (SELECT side, {", ".join(_DRIFT_COLUMNS)} FROM ({RAW_FEATURES}))
    UNPIVOT (value FOR feature IN ({", ".join(FEATURES)}))
    """,
    compared="""
    SELECT feature, side,
        count(train) OVER so_far / nullif(count(train) OVER whole, 0)
            - count(test) OVER so_far / nullif(count(test) OVER whole, 0) AS gap,
        value BETWEEN min(train) OVER whole AND max(train) OVER whole AS is_inside
    FROM (
        SELECT *, if(side = 'train', value, NULL) AS train, if(side = 'test', value, NULL) AS test
        FROM known
    )
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
    """,
)
