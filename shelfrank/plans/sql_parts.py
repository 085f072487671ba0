"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries define the jobs' expected results. They are written for clarity rather than speed, and
no job runs them. Each input table is read through a view of the same name.
"""

from collections.abc import Iterable
from itertools import product

IMPRESSIONS = """
SELECT * FROM (
    SELECT 'train' AS side, * FROM train_sessions
    UNION ALL BY NAME
    SELECT 'test' AS side, * FROM test_sessions
)
"""


def with_ctes(query: str, **ctes: str) -> str:
    """Prepend ``ctes`` to ``query`` as named, materialized CTEs, which may be recursive."""
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in ctes.items()
    )
    return f"WITH RECURSIVE {cte_definitions}\n{query}"


def union_all(queries: list[str]) -> str:
    """Combine ``queries`` with UNION ALL, matching columns by name."""
    return (
        "SELECT * FROM ("
        + "\nUNION ALL BY NAME\n".join(f"({sql})" for sql in queries)
        + ")"
    )


def cross_join_values(**column_values: Iterable[str]) -> str:
    """Build a FROM clause with the Cartesian product of the values, so reports omit no rows."""
    rows = ", ".join(
        f"({', '.join(map(repr, row))})" for row in product(*column_values.values())
    )
    return f"FROM (VALUES {rows}) AS wanted({', '.join(column_values)})"


def ndcg_per_group(source_sql: str, group_keys: str, k: str = "10") -> str:
    """Build a query for per-group NDCG@k, where defined, from ``score`` and binary ``hit``."""
    return f"""
    SELECT {group_keys}, count(*) AS impressions, sum(hit)::BIGINT AS positives,
        sum(gain / log2(place + 1)) FILTER (place <= {k})
            / sum(hit / log2(ideal_place + 1)) FILTER (ideal_place <= {k}) AS ndcg
    FROM (
        SELECT *,
            avg(hit) OVER (PARTITION BY {group_keys}, score) AS gain,
            row_number() OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS place,
            row_number() OVER (PARTITION BY {group_keys} ORDER BY hit DESC) AS ideal_place
        FROM ({source_sql})
    )
    GROUP BY {group_keys} HAVING count(*) > 1 AND sum(hit) > 0
    """


def auc_per_group(source_sql: str, group_keys: str) -> str:
    """Build a query for per-group AUC using the rank-sum formula, skipping single-class groups."""
    return f"""
    SELECT {group_keys}, sum(hit)::BIGINT AS positives, count(*) - positives AS negatives,
        (sum(hit * mean_rank) - positives * (positives + 1) / 2) / (positives * negatives) AS auc
    FROM (
        SELECT *,
            rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mean_rank
        FROM ({source_sql})
    )
    GROUP BY {group_keys} HAVING sum(hit) BETWEEN 1 AND count(*) - 1
    """
