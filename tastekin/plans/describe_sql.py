"""DuckDB SQL reference queries for :mod:`tastekin.plans.describe`."""

from tastekin.plans.shared_sql import (
    ALL_KS,
    DAMPING,
    HISTORY,
    TRAIN,
    baseline_model_ctes,
    cosine_model_ctes,
    latest_ratings_sql,
)

_GLOBAL_MEAN = f"(SELECT avg(rating) FROM {HISTORY})"

RATING_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, (SELECT count(*) FROM {HISTORY}) AS n_ratings,
           {_GLOBAL_MEAN} AS global_avg, count(*) AS n_keys, min(m) AS min_avg, max(m) AS max_avg,
           avg(m) AS mean_avg, avg(is_close::INT) AS ratio_close, bool_and(is_close) AS all_close
    FROM (SELECT avg(rating) AS m, abs(avg(rating) - {_GLOBAL_MEAN}) < 0.5 AS is_close
          FROM {HISTORY} GROUP BY {side}_id)""" for side in ("user", "item"))

CAPACITY_REPORT = f"""
    SELECT k, n_users, ratings_per_user, ratings_per_user + 4 * k AS bytes_per_user,
           floor(1e9 / bytes_per_user / 2)::BIGINT AS users_per_gb,
           8 * users_per_gb AS users_per_small_node, 1536 * users_per_gb AS users_per_large_node
    FROM (SELECT unnest({ALL_KS}) AS k, count(DISTINCT user_id) AS n_users,
                 count(DISTINCT (user_id, item_id)) / nullif(n_users, 0) AS ratings_per_user
          FROM {HISTORY})"""

HOSTING_COSTS = f"""
    SELECT k, machine, coalesce(n_users * bytes_per_user * 2 / 1e9, 0) AS needed_gb,
           ceil(needed_gb / ram_gb)::BIGINT AS n_machines, n_machines * price::DOUBLE AS purchase,
           n_machines * per_day::DOUBLE AS machines_per_day,
           least(n_machines * (0.012 * ram_gb + 0.088 * cpus)::DOUBLE,
                 20.40 * ceil(n_machines * greatest(ram_gb / 1536, cpus / 28))) AS rent_per_day,
           CASE WHEN purchase > 0 AND rent_per_day > machines_per_day
                THEN ceil(purchase / (rent_per_day - machines_per_day))::BIGINT
           END AS payback_days
    FROM (SELECT *,
                 unnest(['rented_server', 'bought_server', 'idle_board', 'busy_board']) AS machine,
                 unnest([1536, 1536, 8, 8]) AS ram_gb, unnest([28, 28, 0.25, 0.25]) AS cpus,
                 unnest([0, 35000, 94.83, 94.83]) AS price,
                 unnest([20.40, 0, 0.0108, 0.054]) AS per_day
          FROM ({CAPACITY_REPORT}))"""

USER_PROFILES = f"""
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
           avg(rating) AS avg_rating, round(stddev_pop(rating), 9) AS std_rating,
           abs(avg(rating) - {_GLOBAL_MEAN}) < 0.5 AS is_close,
           min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
    FROM {HISTORY} GROUP BY user_id"""

ITEM_PROFILES = f"""
    WITH {baseline_model_ctes(HISTORY)}
    SELECT item_id, title, n AS n_ratings, n_raters, avg_rating, avg_deviation, {DAMPING} AS damping
    FROM (SELECT item_id, title, count(rating) AS n, count(DISTINCT user_id) AS n_raters,
                 avg(rating) AS avg_rating, coalesce(round(avg(d), 9), 0) AS avg_deviation
          FROM movies FULL JOIN deviations USING (item_id) GROUP BY ALL)"""

ITEM_POPULARITY_CURVE = f"""
    SELECT item_id, row_number() OVER so_far AS rank, n_raters, n_products,
           sum(n_raters) OVER so_far / sum(n_raters) OVER () AS cum_rater_share,
           sum(n_products) OVER so_far / nullif(sum(n_products) OVER (), 0) AS cum_product_share
    FROM (SELECT item_id, count(DISTINCT user_id) AS n_raters,
                 n_raters * (n_raters - 1) AS n_products
          FROM {HISTORY} GROUP BY item_id)
    WINDOW so_far AS (ORDER BY n_raters DESC, item_id)"""

NORMALIZED_DEVIATIONS = f"""
    WITH {cosine_model_ctes(latest_ratings_sql(TRAIN))}
    SELECT user_id, item_id, rating, d AS deviation, p AS unit_deviation FROM units"""

ITEM_RATERS = f"""
    SELECT item_id, count(DISTINCT user_id) AS n_raters, list_sort(list(DISTINCT user_id)) AS raters
    FROM {TRAIN} GROUP BY item_id"""

ITEM_RATER_PAGES = f"""
    SELECT item_id, page_no, raters[1000 * page_no + 1:1000 * page_no + 1000] AS ids
    FROM (SELECT *, unnest(range((n_raters + 999) // 1000)) AS page_no FROM ({ITEM_RATERS}))"""

USER_ITEM_SETS = f"""
    WITH {baseline_model_ctes(latest_ratings_sql(TRAIN))}
    SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids,
           round(sqrt(sum(d * d)), 9) AS norm, round(sum(d), 9) AS sum_deviation
    FROM deviations GROUP BY user_id"""

RATING_MATRIX = f"""
    SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS row_index,
           dense_rank() OVER (ORDER BY item_id) - 1 AS col_index, rating
    FROM {latest_ratings_sql(HISTORY)}"""
