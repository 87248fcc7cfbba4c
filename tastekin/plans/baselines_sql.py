"""DuckDB SQL reference queries for :mod:`tastekin.plans.baselines`."""

from tastekin.plans.shared_sql import (
    DEVIATION,
    HISTORY,
    PREDICTION,
    RATING_OFFSET,
    TEST,
    TRAIN,
    baseline_features_sql,
)

_FEATURES = baseline_features_sql(TRAIN, TEST)
FOLD = "((user_id::HUGEINT + item_id) % 5 + 5) % 5"


def _method_errors_sql(train: str, test: str) -> str:
    return f"""
    SELECT unnest(['global', 'user', 'item', 'baseline']) AS method, count(*) AS n_test,
           unnest([avg(abs(rating - g)), avg(abs(rating - m)),
                   avg(abs(rating - coalesce(item_mean, g))), avg(abs(rating - m - {RATING_OFFSET}))]) AS mae
    FROM {baseline_features_sql(train, test)}"""


def _count_band_sql(count_col: str) -> str:
    return f"""CASE WHEN {count_col} >= 100 THEN '100+' WHEN {count_col} >= 20 THEN '20-99'
                    WHEN {count_col} >= 1 THEN '1-19' ELSE '0' END"""


BASELINE_PREDICTIONS = f"""
    SELECT user_id, item_id, rating, {PREDICTION} AS prediction FROM {_FEATURES}"""

SIMPLE_PREDICTOR_ERRORS = _method_errors_sql(TRAIN, TEST)

CROSS_VALIDATED_ERRORS = " UNION ALL ".join(
    f"SELECT {fold} AS fold, * FROM ("
    + _method_errors_sql(
        f"(SELECT * FROM {HISTORY} WHERE {FOLD} <> {fold})",
        f"(SELECT * FROM {HISTORY} WHERE {FOLD} = {fold})",
    )
    + ")"
    for fold in range(5)
)

ERRORS_BY_SEGMENT = f"""
    SELECT coalesce(u, 'all') AS user_band, coalesce(i, 'all') AS item_band, count(*) AS n_test,
           round(avg(abs(e)), 9) AS mae, round(sqrt(avg(e * e)), 9) AS rmse,
           round(avg(e), 9) AS bias
    FROM (SELECT {_count_band_sql("user_n")} AS u, {_count_band_sql("n")} AS i, m + {RATING_OFFSET} - rating AS e
          FROM {_FEATURES})
    GROUP BY CUBE (u, i) HAVING count(*) > 0"""

CALIBRATION = f"""
    SELECT floor(2 * prediction)::INT AS half_stars, count(*) AS n_test,
           avg(prediction) AS avg_prediction, avg(rating) AS avg_rating,
           avg((rating >= 4)::INT) AS liked_share
    FROM ({BASELINE_PREDICTIONS}) GROUP BY half_stars"""

QUARTERLY_BACKTEST = f"""
    WITH dated AS (
        SELECT *, date_trunc('quarter', make_timestamp(epoch_us(rated_at)))::DATE AS quarter_start
        FROM {HISTORY}),
    past AS (
        SELECT later.quarter_start, user_id, item_id, rating,
               avg(rating) OVER (PARTITION BY later.quarter_start, user_id) AS m
        FROM dated JOIN (SELECT DISTINCT quarter_start FROM dated) later
        ON dated.quarter_start < later.quarter_start),
    tested AS (
        SELECT quarter_start, n_train, rating, m IS NULL AS is_cold,
               coalesce(m, 0) AS m, coalesce(w, 0) AS w
        FROM dated
        JOIN (SELECT quarter_start, count(*) AS n_train FROM past GROUP BY 1) USING (quarter_start)
        LEFT JOIN (SELECT DISTINCT quarter_start, user_id, m FROM past)
            USING (quarter_start, user_id)
        LEFT JOIN (SELECT quarter_start, item_id, avg({DEVIATION}) AS w FROM past GROUP BY ALL)
            USING (quarter_start, item_id))
    SELECT quarter_start, n_train, count(*) AS n_test, count(*) FILTER (is_cold) AS n_cold,
           avg(abs(rating - m - {RATING_OFFSET})) AS mae
    FROM tested GROUP BY ALL"""

DAMPING_ERRORS = f"""
    WITH grid AS (
        SELECT slope, unnest([0, 3, 10, 30, 100, 300]) AS midpoint
        FROM unnest([0.005, 0.023, 0.1, 0.5]::DOUBLE[]) AS slopes(slope)),
    errors AS (
        SELECT *, (
            SELECT round(avg(abs(rating - m - {RATING_OFFSET} / (1 + exp(-slope * (n - midpoint))))), 9)
            FROM {_FEATURES}) AS mae
        FROM grid)
    SELECT *, mae IS NOT NULL AND row_number() OVER (ORDER BY mae, slope, midpoint) = 1 AS is_best
    FROM errors"""
