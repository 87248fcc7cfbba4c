"""DuckDB equivalent of the query in :mod:`tastekin.plans.models` that SQL can express."""

from tastekin.plans.shared_sql import TEST, TRAIN, baseline_features_sql

MEAN_REGRESSION = f"""
    WITH examples AS (
        SELECT rating,
               coalesce((sum(rating) OVER u - rating) / nullif(count(*) OVER u - 1, 0)
                        - avg(rating) OVER (), 0) AS x,
               coalesce((sum(rating) OVER i - rating) / nullif(count(*) OVER i - 1, 0)
                        - avg(rating) OVER (), 0) AS y
        FROM {TRAIN} WINDOW u AS (PARTITION BY user_id), i AS (PARTITION BY item_id)),
    moments AS (
        SELECT avg(rating) AS r, avg(x) AS mx, avg(y) AS my,
               count(*) * var_pop(x) + 1 AS xx, count(*) * var_pop(y) + 1 AS yy,
               count(*) * covar_pop(x, y) AS xy,
               count(*) * covar_pop(x, rating) AS xr, count(*) * covar_pop(y, rating) AS yr
        FROM examples),
    fitted AS (
        SELECT (xr * yy - yr * xy) / (xx * yy - xy * xy) AS user_weight,
               (yr * xx - xr * xy) / (xx * yy - xy * xy) AS item_weight,
               r - user_weight * mx - item_weight * my AS intercept
        FROM moments),
    tested AS (
        SELECT rating, if(user_n > 0, m - g, 0) AS x, coalesce(item_mean - g, 0) AS y
        FROM {baseline_features_sql(TRAIN, TEST)})
    SELECT intercept, user_weight, item_weight, (SELECT count(*) FROM tested) AS n_test,
           (SELECT avg(abs(rating
                   - least(greatest(intercept + user_weight * x + item_weight * y, 1), 5)))
            FROM tested WHERE intercept IS NOT NULL) AS mae
    FROM fitted"""
