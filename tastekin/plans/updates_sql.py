"""DuckDB SQL equivalents of the :mod:`tastekin.plans.updates` results, as full recomputations."""

from tastekin.plans.ingest_sql import PARSED_RATING_LINES
from tastekin.plans.neighbourhoods_sql import neighbour_table_sql
from tastekin.plans.shared_sql import (
    HISTORY,
    LATEST_COMBINED_RATINGS,
    RATING_OFFSET,
    VALID_ROW_FILTER,
    baseline_features_sql,
    baseline_model_ctes,
    latest_ratings_sql,
    neighbour_model_ctes,
    neighbour_predictions_sql,
    top_n_sql,
)

_CHANGES = f"""
    SELECT user_id, item_id, rating, rated_at, event_id, kind FROM rating_events
    WHERE (kind = 'rate' AND {VALID_ROW_FILTER})
       OR (kind = 'retract' AND user_id IS NOT NULL AND item_id IS NOT NULL)"""

_RATE_EVENTS = f"""(
    SELECT DISTINCT *, make_timestamp(epoch_us(rated_at))::DATE AS rating_day,
           make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM rating_events WHERE kind = 'rate' AND {VALID_ROW_FILTER})"""


def _current_ratings_sql(changes: str) -> str:
    latest_changes = latest_ratings_sql(
        f"({changes})", "rated_at DESC, event_id DESC NULLS LAST, rating DESC"
    )
    return f"SELECT * EXCLUDE (kind) FROM {latest_changes} WHERE kind = 'rate'"


CURRENT_RATINGS = _current_ratings_sql(_CHANGES)

MERGED_RATINGS = _current_ratings_sql(
    f"{_CHANGES} UNION ALL SELECT *, NULL, 'rate' FROM {HISTORY}"
)

BASELINE_DRIFT = f"""
    SELECT item_id, coalesce(earlier.n, 0) AS old_count, coalesce(later.n, 0) AS new_count,
           coalesce(round(earlier.w, 9), 0) AS old_deviation,
           coalesce(round(later.w, 9), 0) AS new_deviation
    FROM (WITH {baseline_model_ctes(latest_ratings_sql(HISTORY))} FROM items) earlier
    FULL JOIN (WITH {baseline_model_ctes(f"({MERGED_RATINGS})")} FROM items) later USING (item_id)"""

NEIGHBOUR_CHANGES = f"""
    SELECT user_id, neighbour_id,
           CASE WHEN earlier.rank IS NULL THEN 'added' WHEN later.rank IS NULL THEN 'removed'
                ELSE 'rescored' END AS change_kind,
           earlier.similarity AS old_similarity, later.similarity AS new_similarity
    FROM ({neighbour_table_sql(latest_ratings_sql(HISTORY), 30)}) earlier
    FULL JOIN ({neighbour_table_sql(LATEST_COMBINED_RATINGS, 30)}) later USING (user_id, neighbour_id)
    WHERE coalesce(abs(earlier.similarity - later.similarity) > 1e-6, true)"""

STORED_LINE_COUNTS = f"""
    SELECT file_id, status, count(*) AS n_lines, sum(rating) AS rating_sum
    FROM ({PARSED_RATING_LINES}) GROUP BY ALL"""

RUNNING_AVERAGES = f"""
    SELECT side, key_id, count(*) AS n_ratings, avg(rating) AS avg_rating
    FROM (SELECT unnest(['user', 'item', 'global']) AS side,
                 unnest([user_id, item_id, 0]) AS key_id, rating
          FROM ({MERGED_RATINGS}))
    GROUP BY ALL"""

DAILY_ITEM_RATINGS = f"""
    SELECT item_id, rating_day, count(*) FILTER (NOT is_late) AS n_ratings,
           avg(rating) FILTER (NOT is_late) AS avg_rating, count(*) FILTER (is_late) AS n_late
    FROM (SELECT *, epoch_us(received_at) - epoch_us(rated_at) > 168 * 3600e6 AS is_late
          FROM {_RATE_EVENTS})
    GROUP BY ALL"""

TRENDING_ITEMS = f"""
    WITH windows AS (
        SELECT last_day, item_id, count(DISTINCT user_id) AS n_raters, count(*) AS n_ratings,
               avg(rating) AS avg_rating
        FROM (SELECT *, rating_day + unnest(range(7))::INT AS last_day FROM {_RATE_EVENTS})
        GROUP BY ALL)
    SELECT last_day, rank, item_id, n_raters, n_ratings, avg_rating
    FROM {top_n_sql("windows", 10, "last_day", "n_raters DESC, item_id")}"""

RATING_SESSIONS = f"""
    WITH paused AS (
        SELECT *, epoch_us(rated_at)
                  - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
        FROM {_RATE_EVENTS}),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800e6)
                  OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
        FROM paused)
    SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings,
           avg(rating) AS avg_rating, min(rating) = max(rating) AS is_uniform
    FROM numbered GROUP BY user_id, sitting"""

READY_USERS = f"""
    WITH gained AS (
        SELECT user_id, item_id, min(received_at) AS gained_at
        FROM {_RATE_EVENTS} ANTI JOIN {HISTORY} USING (user_id, item_id) GROUP BY ALL),
    known AS (SELECT user_id, count(DISTINCT item_id) AS n FROM {HISTORY} GROUP BY user_id),
    progress AS (
        SELECT user_id, coalesce(n, 0) AS n_known, gained_at,
               n_known + count(*) OVER (PARTITION BY user_id ORDER BY gained_at) AS reached
        FROM gained LEFT JOIN known USING (user_id))
    SELECT user_id, n_known, min(gained_at) AS ready_at, max(reached) AS n_items
    FROM progress WHERE n_known < 20 AND reached >= 20 GROUP BY ALL"""

DAILY_BASELINE_ERROR = f"""
    SELECT received_day, count(*) AS n_events, count(*) FILTER (user_n = 0 OR n = 0) AS n_cold,
           avg(abs(rating - m - {RATING_OFFSET})) AS mae
    FROM {baseline_features_sql(HISTORY, _RATE_EVENTS)} GROUP BY received_day"""

SCORED_EVENTS = f"""
    WITH {neighbour_model_ctes(latest_ratings_sql(HISTORY))}
    SELECT event_id, user_id, item_id, rating, prediction
    FROM {neighbour_predictions_sql(_RATE_EVENTS, [30])}"""
