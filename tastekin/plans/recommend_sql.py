"""DuckDB SQL equivalents of the queries in :mod:`tastekin.plans.recommend`."""

from tastekin.plans.baselines_sql import DAMPING_ERRORS
from tastekin.plans.ingest_sql import PARSED_RATING_LINES, PARSED_SHEET_LINES
from tastekin.plans.neighbourhoods_sql import ITEM_BASED_PREDICTIONS
from tastekin.plans.shared_sql import (
    DAMPING,
    HISTORY,
    LATEST_COMBINED_RATINGS,
    COMBINED_RATINGS,
    PREDICTION,
    RATING_OFFSET,
    baseline_features_sql,
    baseline_model_ctes,
    latest_ratings_sql,
    neighbour_model_ctes,
    neighbour_predictions_sql,
    top_n_sql,
)
from tastekin.plans.updates_sql import CURRENT_RATINGS

_RECOMMENDATION_COLUMNS = "user_id, rank, item_id, title, prediction"
_SHEET_MODEL = neighbour_model_ctes(
    LATEST_COMBINED_RATINGS, has_taste="abs(total) >= 1e-6"
)

_SHEET_CANDIDATES = """(
    SELECT user_id, item_id, min(title) AS title FROM personal_sheets
    WHERE item_id IS NOT NULL GROUP BY ALL HAVING count(rating) = 0)"""

_ALL_CANDIDATES = f"""(
    SELECT user_id, unnest((SELECT list(item_id) FROM movies)) AS item_id
    FROM (SELECT DISTINCT user_id FROM {HISTORY})
    EXCEPT SELECT user_id, item_id FROM {HISTORY})"""

_ALL_PREDICTIONS = f"""(
    WITH {neighbour_model_ctes(latest_ratings_sql(HISTORY))},
    estimates AS (
        SELECT x.user_id, item_id, sum(s * d) / sum(abs(s)) AS w, count(*) AS n_support
        FROM neighbours x JOIN deviations r ON r.user_id = x.neighbour_id
        WHERE rank <= 30 GROUP BY ALL)
    SELECT user_id, item_id, n_support, {PREDICTION} AS prediction FROM (
        SELECT user_id, item_id, n_support, m, coalesce(w, 0) AS w
        FROM {_ALL_CANDIDATES} JOIN users USING (user_id)
        LEFT JOIN estimates USING (user_id, item_id)))"""


def _baseline_recommendations_sql(
    train: str, candidates: str, prediction_expr: str
) -> str:
    features = baseline_features_sql(train, candidates)
    return top_n_sql(f"(SELECT *, {prediction_expr} AS prediction FROM {features})", 5)


SHEET_BASELINE_RECOMMENDATIONS = f"SELECT {_RECOMMENDATION_COLUMNS} FROM {_baseline_recommendations_sql(COMBINED_RATINGS, _SHEET_CANDIDATES, PREDICTION)}"

SHEET_POPULARITY_RECOMMENDATIONS = f"""
    SELECT {_RECOMMENDATION_COLUMNS}
    FROM {_baseline_recommendations_sql(COMBINED_RATINGS, _SHEET_CANDIDATES, f"round(m + {RATING_OFFSET} * {DAMPING}, 9)")}"""

_TUNED_PREDICTION = (
    f"round(m + {RATING_OFFSET} / (1 + exp(-slope * (n - midpoint))), 9)"
)

TUNED_SHEET_RECOMMENDATIONS = f"""
    WITH choice AS (
        SELECT coalesce(max(slope), 0.023) AS slope, coalesce(max(midpoint), 300) AS midpoint,
               max(mae) AS tuning_mae
        FROM ({DAMPING_ERRORS}) WHERE is_best)
    SELECT {_RECOMMENDATION_COLUMNS}, slope, midpoint, tuning_mae
    FROM {_baseline_recommendations_sql(COMBINED_RATINGS, f"(FROM {_SHEET_CANDIDATES}, choice)", _TUNED_PREDICTION)}"""

UPLOAD_RESPONSES = f"""
    WITH delivered AS ({PARSED_RATING_LINES}), uploaded AS ({PARSED_SHEET_LINES}),
    uploaders AS (
        SELECT user_id, count(*) AS n_lines, count(*) FILTER (status = 'rejected') AS n_rejected,
               count(DISTINCT item_id) FILTER (status = 'rated') AS n_rated
        FROM uploaded GROUP BY user_id),
    ratings AS (SELECT *, NULL AS rated_at FROM delivered WHERE status = 'ok'),
    personal_sheets AS (
        FROM uploaded JOIN uploaders USING (user_id) WHERE status <> 'rejected' AND n_rated >= 20)
    SELECT user_id, coalesce(rank, 0) AS rank,
           CASE WHEN n_rejected = n_lines THEN 'unreadable' WHEN n_rated < 20 THEN 'too_few'
                WHEN item_id IS NULL THEN 'no_candidates' ELSE 'served' END AS outcome,
           item_id, title, prediction, n_rated, n_rejected,
           (SELECT count(*) FROM delivered WHERE status <> 'ok') AS n_bad_rating_lines
    FROM uploaders LEFT JOIN ({SHEET_BASELINE_RECOMMENDATIONS}) USING (user_id)"""

SHEET_NEIGHBOUR_RECOMMENDATIONS = f"""
    WITH {_SHEET_MODEL}
    SELECT k, {_RECOMMENDATION_COLUMNS}
    FROM {top_n_sql(neighbour_predictions_sql(_SHEET_CANDIDATES, [30, 300]), 5, "k, user_id")}"""

TOP_CONTRIBUTORS = f"""
    WITH {_SHEET_MODEL},
    supporters AS (
        SELECT listed.user_id, listed.item_id, neighbour_id, s AS similarity,
               r.rating AS neighbour_rating,
               round(s * d / sum(abs(s)) OVER (PARTITION BY listed.user_id, listed.item_id), 9)
                   AS contribution
        FROM {top_n_sql(neighbour_predictions_sql(_SHEET_CANDIDATES, [30]), 5)} listed
        JOIN neighbours x ON x.user_id = listed.user_id AND x.rank <= 30
        JOIN deviations r ON r.user_id = neighbour_id AND r.item_id = listed.item_id)
    SELECT user_id, item_id, rank, neighbour_id, similarity, neighbour_rating, contribution
    FROM {top_n_sql("supporters", 3, "user_id, item_id", "contribution DESC, neighbour_id")}"""

RECOMMENDER_COMPARISON = f"""
    WITH lists AS (
        SELECT 'baseline' AS method, {_RECOMMENDATION_COLUMNS} FROM ({SHEET_BASELINE_RECOMMENDATIONS})
        UNION ALL SELECT 'popularity', {_RECOMMENDATION_COLUMNS} FROM ({SHEET_POPULARITY_RECOMMENDATIONS})
        UNION ALL SELECT 'knn_' || k, {_RECOMMENDATION_COLUMNS} FROM ({SHEET_NEIGHBOUR_RECOMMENDATIONS})),
    marked AS (
        SELECT *, (SELECT count(*) FROM {HISTORY} r WHERE r.item_id = lists.item_id) AS popularity,
               bool_or(method = 'baseline') OVER pair AS in_baseline,
               bool_or(method = 'knn_30') OVER pair AS in_knn_30
        FROM lists WINDOW pair AS (PARTITION BY user_id, item_id))
    SELECT method, count(item_id) AS n_rows, count(DISTINCT item_id) AS n_items,
           avg(prediction) AS avg_prediction, avg(popularity) AS avg_popularity,
           count(*) FILTER (in_baseline) AS shared_with_baseline,
           count(*) FILTER (in_knn_30) AS shared_with_knn_30
    FROM unnest(['baseline', 'popularity', 'knn_30', 'knn_300']) AS methods(method)
    LEFT JOIN marked USING (method) GROUP BY method"""

CATALOGUE_BASELINE_RECOMMENDATIONS = f"""
    SELECT {_RECOMMENDATION_COLUMNS}
    FROM {_baseline_recommendations_sql(HISTORY, _ALL_CANDIDATES, PREDICTION)} JOIN movies USING (item_id)"""

CATALOGUE_NEIGHBOUR_RECOMMENDATIONS = f"""
    SELECT {_RECOMMENDATION_COLUMNS} FROM {top_n_sql(_ALL_PREDICTIONS, 5)} JOIN movies USING (item_id)"""

CATALOGUE_ITEM_BASED_RECOMMENDATIONS = f"""
    WITH train_ratings AS (FROM ratings),
    test_ratings AS (SELECT *, 3::DOUBLE AS rating FROM {_ALL_CANDIDATES})
    SELECT user_id, rank, item_id, title, n_support, prediction
    FROM {top_n_sql(f"({ITEM_BASED_PREDICTIONS})", 5)} JOIN movies USING (item_id)"""

RECOMMENDATION_UPTAKE = f"""
    WITH lists AS (
        SELECT 'baseline' AS method, {_RECOMMENDATION_COLUMNS} FROM ({CATALOGUE_BASELINE_RECOMMENDATIONS})
        UNION ALL SELECT 'knn', {_RECOMMENDATION_COLUMNS} FROM ({CATALOGUE_NEIGHBOUR_RECOMMENDATIONS})
        UNION ALL SELECT 'item_based', {_RECOMMENDATION_COLUMNS} FROM ({CATALOGUE_ITEM_BASED_RECOMMENDATIONS})),
    verdicts AS ({CURRENT_RATINGS})
    SELECT *, n_liked / nullif(n_findable, 0) AS recall FROM (
        SELECT method, count(item_id) AS n_recommended, count(rating) AS n_rated,
               count(*) FILTER (rating >= 4) AS n_liked, avg(abs(rating - prediction)) AS mae,
               (SELECT count(*) FROM verdicts JOIN {_ALL_CANDIDATES} USING (user_id, item_id)
                WHERE rating >= 4) AS n_findable
        FROM unnest(['baseline', 'knn', 'item_based']) AS methods(method)
        LEFT JOIN (FROM lists LEFT JOIN verdicts USING (user_id, item_id)) USING (method)
        GROUP BY method)"""

ITEM_AUDIENCES = f"""
    WITH supported AS (SELECT * FROM {_ALL_PREDICTIONS} WHERE n_support > 0)
    SELECT item_id, rank, user_id, n_support, prediction
    FROM {top_n_sql("supported", 10, "item_id", "prediction DESC, user_id")}"""

YEARLY_CHARTS = rf"""
    WITH {baseline_model_ctes(HISTORY)},
    scored AS (
        SELECT TRY_CAST(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1) AS INT) AS release_year,
               item_id, title, n AS n_ratings, round(w * {DAMPING}, 9) AS score
        FROM items JOIN movies USING (item_id))
    SELECT release_year, rank, item_id, title, n_ratings, score
    FROM {top_n_sql("scored", 5, "release_year", "score DESC, item_id")}"""
