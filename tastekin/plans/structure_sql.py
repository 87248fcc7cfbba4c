"""DuckDB SQL equivalents of the :mod:`tastekin.plans.structure` results expressible in SQL."""

from tastekin.plans.neighbourhoods_sql import neighbour_table_sql
from tastekin.plans.shared_sql import HISTORY, TRAIN, latest_ratings_sql


def _alternating_updates_sql(
    ratings: str, initial_value: int, item_expr: str, user_expr: str, output_expr: str
) -> str:
    """Build SQL for ten alternating updates of item and user ``value``, each from the other."""
    iteration_ctes = "".join(
        f""",
    items_{n} AS MATERIALIZED (
        SELECT item_id, count(*) AS n_ratings, {item_expr} AS value
        FROM counted JOIN users_{n - 1} USING (user_id) GROUP BY item_id),
    users_{n} AS MATERIALIZED (
        SELECT user_id, count(*) AS n_ratings, {user_expr} AS value
        FROM counted JOIN items_{n} USING (item_id) GROUP BY user_id)"""
        for n in range(1, 11)
    )
    return f"""
    WITH counted AS MATERIALIZED (SELECT *, avg(rating) OVER () AS g FROM {ratings}),
    users_0 AS (SELECT DISTINCT user_id, {initial_value}::DOUBLE AS value FROM counted){iteration_ctes}
    SELECT 'user' AS side, user_id AS key_id, n_ratings, {output_expr} FROM users_10
    UNION ALL SELECT 'item', item_id, n_ratings, {output_expr} FROM items_10"""


_BIAS = "sum(rating - g - value) / (count(*) + 5)"

BIASES = _alternating_updates_sql(TRAIN, 0, _BIAS, _BIAS, "round(value, 9) AS bias")

REPUTATIONS = _alternating_updates_sql(
    latest_ratings_sql(HISTORY),
    1,
    "sum(value * rating) / sum(value)",
    "1 / (0.5 + avg((rating - value) ** 2))",
    "value AS score",
)

DENSE_CORE = f"""
    WITH RECURSIVE peeling AS (
        SELECT DISTINCT user_id, item_id, false AS is_final FROM {HISTORY}
        UNION ALL
        SELECT user_id, item_id, is_final FROM (
            SELECT user_id, item_id, stays, bool_and(stays) OVER () AS is_final FROM (
                SELECT *, count(*) OVER (PARTITION BY user_id) >= 20
                          AND count(*) OVER (PARTITION BY item_id) >= 10 AS stays
                FROM peeling WHERE NOT is_final))
        WHERE stays)
    SELECT side, key_id, count(*) AS n_in_core
    FROM (SELECT unnest(['user', 'item']) AS side, unnest([user_id, item_id]) AS key_id
          FROM peeling WHERE is_final)
    GROUP BY ALL"""

COMMUNITIES = f"""
    WITH RECURSIVE near AS (FROM ({neighbour_table_sql(latest_ratings_sql(TRAIN), 3)}) WHERE similarity > 0),
    links AS MATERIALIZED (
        SELECT user_id, neighbour_id FROM near INTERSECT SELECT neighbour_id, user_id FROM near),
    reach AS (
        SELECT DISTINCT user_id, user_id AS other FROM {TRAIN}
        UNION
        SELECT reach.user_id, neighbour_id FROM reach JOIN links ON links.user_id = other)
    SELECT user_id, min(other) AS community_id, count(*) AS community_size
    FROM reach GROUP BY user_id"""

_INFLUENCE_ITERATION_CTES = "".join(f""",
    scores_{n} AS MATERIALIZED (
        SELECT user_id, has_edges, 0.15 + 0.85 * (coalesce(received, 0)
               + avg(if(has_edges, 0, influence)) OVER ()) AS influence
        FROM scores_{n - 1} LEFT JOIN (
            SELECT neighbour_id AS user_id, sum(share * influence) AS received
            FROM edges JOIN scores_{n - 1} USING (user_id) GROUP BY neighbour_id)
        USING (user_id))""" for n in range(1, 21))

INFLUENCE = f"""
    WITH edges AS MATERIALIZED (
        SELECT *, similarity / sum(similarity) OVER (PARTITION BY user_id) AS share
        FROM ({neighbour_table_sql(latest_ratings_sql(TRAIN), 30)}) WHERE similarity > 0),
    scores_0 AS MATERIALIZED (
        SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM edges) AS has_edges,
               1::DOUBLE AS influence
        FROM {TRAIN}){_INFLUENCE_ITERATION_CTES}
    SELECT user_id, (SELECT count(*) FROM edges WHERE neighbour_id = s.user_id) AS n_followers,
           influence
    FROM scores_20 s"""
