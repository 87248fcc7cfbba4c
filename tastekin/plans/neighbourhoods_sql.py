"""DuckDB SQL equivalents of the queries in :mod:`tastekin.plans.neighbourhoods`."""

from tastekin.plans.baselines_sql import (
    BASELINE_PREDICTIONS,
    CROSS_VALIDATED_ERRORS,
    FOLD,
)
from tastekin.plans.ingest_sql import PARSED_RATING_LINES
from tastekin.plans.shared_sql import (
    ALL_KS,
    HISTORY,
    PREDICTION,
    TEST,
    TRAIN,
    VALID_ROW_FILTER,
    baseline_model_ctes,
    cosine_model_ctes,
    latest_ratings_sql,
    neighbour_model_ctes,
    neighbour_predictions_sql,
    top_n_sql,
    weighted_predictions_sql,
)

_COSINE_MODEL = cosine_model_ctes(latest_ratings_sql(TRAIN))
_NEIGHBOUR_MODEL = neighbour_model_ctes(latest_ratings_sql(TRAIN))
_SELECT_PREDICTIONS = "SELECT user_id, item_id, rating, prediction FROM"
_MAE = "avg(abs(rating - prediction))"


def neighbour_table_sql(ratings: str, k: int) -> str:
    return f"""
    WITH {neighbour_model_ctes(ratings)}
    SELECT user_id, neighbour_id, rank::INT AS rank, s AS similarity
    FROM neighbours WHERE rank <= {k}"""


def _vote_predictions_sql(contributions: str) -> str:
    """Build a subquery predicting test ratings from ``contributions`` (user_id, item_id, s, d)."""
    return f"""(
        SELECT user_id, item_id, rating, n_support, {PREDICTION} AS prediction FROM (
            SELECT user_id, item_id, rating, coalesce(m, 0) AS m, coalesce(w, 0) AS w,
                   coalesce(n_support, 0) AS n_support
            FROM {TEST} LEFT JOIN users USING (user_id) LEFT JOIN (
                SELECT user_id, item_id, sum(s * d) / nullif(sum(abs(s)), 0) AS w,
                       count(*) AS n_support
                FROM {contributions} GROUP BY ALL) USING (user_id, item_id)))"""


def _user_count_sql(train: str, test: str) -> str:
    return f"SELECT count(*) FROM (SELECT user_id FROM {train} UNION SELECT user_id FROM {test})"


def _sparse_errors_sql(train: str, test: str, k_values: list[int]) -> str:
    return f"""
    WITH {neighbour_model_ctes(train, n_rivals=_user_count_sql(train, test))},
    nonzero AS (SELECT * FROM deviations WHERE d <> 0)
    SELECT k, count(rating) AS n_test, {_MAE} AS mae
    FROM unnest({k_values}) AS sizes(k) LEFT JOIN (
        WITH deviations AS (FROM nonzero) FROM {neighbour_predictions_sql(test, k_values)}) USING (k)
    GROUP BY k"""


COSINE_PAIRS = f"""
    WITH {_COSINE_MODEL}
    SELECT user_id AS user_a, neighbour_id AS user_b, n_common, s AS similarity
    FROM cosines WHERE user_id < neighbour_id"""

JACCARD_PAIRS = f"""
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size
        FROM (SELECT DISTINCT user_id, item_id FROM {TRAIN}))
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
           a.size + b.size - n_common AS n_union, n_common / n_union AS similarity
    FROM sets a JOIN sets b ON a.item_id = b.item_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size"""

COMMON_ITEM_HISTOGRAM = f"""
    WITH pairs AS ({COSINE_PAIRS})
    SELECT * FROM (
        SELECT n_common, count(*) AS n_pairs, count(*) FILTER (similarity > 0) AS n_positive,
               count(*) FILTER (similarity < 0) AS n_negative,
               avg(abs(similarity)) AS mean_abs_similarity
        FROM pairs GROUP BY n_common
        UNION ALL
        SELECT 0, n * (n - 1) // 2 - (SELECT count(*) FROM pairs), 0, 0, 0
        FROM (SELECT count(DISTINCT user_id) AS n FROM {TRAIN}))
    WHERE n_pairs > 0"""

SIMILAR_ITEMS = f"""
    WITH {baseline_model_ctes(latest_ratings_sql(TRAIN))},
    entries AS (SELECT *, sqrt(sum(d * d) OVER (PARTITION BY item_id)) AS norm FROM deviations),
    pairs AS (
        SELECT a.item_id, b.item_id AS similar_id, count(*) AS n_common,
               round(sum(a.d * b.d) / nullif(max(a.norm * b.norm), 0), 9) AS similarity
        FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY ALL HAVING n_common >= 3 AND similarity > 0)
    SELECT item_id, rank, similar_id, n_common, similarity
    FROM {top_n_sql("pairs", 30, "item_id", "similarity DESC, similar_id")}"""

NEAREST_NEIGHBOURS = neighbour_table_sql(latest_ratings_sql(TRAIN), 200)

COSINE_PREDICTIONS = f"WITH {_COSINE_MODEL} {_SELECT_PREDICTIONS} {weighted_predictions_sql(TEST, 'cosines')}"

JACCARD_PREDICTIONS = f"""
    WITH {baseline_model_ctes(latest_ratings_sql(TRAIN))},
    jaccards AS (
        SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS neighbour_id,
               similarity AS s
        FROM ({JACCARD_PAIRS}))
    {_SELECT_PREDICTIONS} {weighted_predictions_sql(TEST, "jaccards")}"""

NEIGHBOUR_PREDICTIONS = f"WITH {_NEIGHBOUR_MODEL} {_SELECT_PREDICTIONS} {neighbour_predictions_sql(TEST, [30])}"

NEAREST_RATER_PREDICTIONS = f"""
    WITH {_COSINE_MODEL},
    raters AS (
        SELECT q.user_id, q.item_id, r.user_id AS rater, coalesce(s, 0) AS s, d
        FROM (SELECT DISTINCT user_id, item_id FROM {TEST}) q
        JOIN deviations r ON r.item_id = q.item_id AND r.user_id <> q.user_id
        LEFT JOIN cosines c ON c.user_id = q.user_id AND c.neighbour_id = r.user_id)
    {_SELECT_PREDICTIONS} {_vote_predictions_sql(top_n_sql("raters", 10, "user_id, item_id", "s DESC, rater"))}"""

ITEM_BASED_PREDICTIONS = f"""
    WITH {baseline_model_ctes(latest_ratings_sql(TRAIN))},
    votes AS (
        SELECT q.user_id, q.item_id, similarity AS s, d
        FROM (SELECT DISTINCT user_id, item_id FROM {TEST}) q
        JOIN ({SIMILAR_ITEMS}) USING (item_id)
        JOIN deviations own ON own.user_id = q.user_id AND own.item_id = similar_id)
    SELECT * FROM {_vote_predictions_sql("votes")}"""

SIMILARITY_REPORT = f"""
    WITH errors AS (
        SELECT (SELECT {_MAE} FROM ({BASELINE_PREDICTIONS})) AS baseline_mae,
               (SELECT {_MAE} FROM ({COSINE_PREDICTIONS})) AS cosine_mae,
               (SELECT {_MAE} FROM ({JACCARD_PREDICTIONS})) AS jaccard_mae),
    histogram AS (
        SELECT *, sum(n_common * n_pairs) OVER () / sum(n_pairs) OVER () AS mean
        FROM ({COMMON_ITEM_HISTOGRAM})),
    workload AS (
        SELECT 2 * coalesce(sum(n_pairs), 0)::BIGINT AS n_pairs, min(n_common) AS min_common,
               max(n_common) AS max_common, max(mean) AS mean_common,
               sqrt(sum(n_pairs * (n_common - mean) ** 2) / sum(n_pairs)) AS std_common,
               16 * coalesce(sum(n_positive + n_negative), 0)::BIGINT AS nonzero_bytes
        FROM histogram)
    SELECT errors.*, cosine_mae - baseline_mae AS cosine_minus_baseline,
           jaccard_mae - cosine_mae AS jaccard_minus_cosine, workload.*
    FROM errors POSITIONAL JOIN workload"""

NEIGHBOURHOOD_REPORT = f"""
    WITH {_NEIGHBOUR_MODEL},
    errors AS (
        SELECT k, {_MAE} AS mae,
               {_MAE} - (SELECT {_MAE} FROM ({BASELINE_PREDICTIONS})) AS minus_baseline
        FROM unnest({ALL_KS}) AS sizes(k)
        LEFT JOIN {neighbour_predictions_sql(TEST, ALL_KS)} USING (k) GROUP BY k)
    SELECT *, k IS NOT DISTINCT FROM min(k) FILTER (minus_baseline < -1e-12) OVER () AS is_lowest,
           8 * k * (SELECT count(*) FROM users) AS neighbour_bytes,
           floor(8e9 / (24 * k))::BIGINT AS users_in_ram
    FROM errors"""

SPARSE_NEIGHBOURHOOD_ERRORS = _sparse_errors_sql(
    latest_ratings_sql(TRAIN), TEST, [100, 200]
)

_INGESTED_TRAIN_TEST_CTES = f"""
    accepted AS (SELECT * FROM ({PARSED_RATING_LINES}) WHERE status = 'ok'),
    train AS {latest_ratings_sql("(FROM accepted WHERE file_role = 'train')", "file_id DESC, line_no DESC")},
    test AS (SELECT * EXCLUDE (file_role, status) FROM accepted WHERE file_role = 'test')"""

SCORED_TEST_LINES = f"""
    WITH {_INGESTED_TRAIN_TEST_CTES}, {neighbour_model_ctes("train", n_rivals=_user_count_sql("train", "test"))},
    nonzero AS (SELECT * FROM deviations WHERE d <> 0)
    SELECT file_id, line_no, user_id, item_id, rating, n_support, prediction
    FROM (WITH deviations AS (FROM nonzero) FROM {neighbour_predictions_sql("test", [200])})"""

KNN_ERROR_FROM_FILES = f"""
    WITH {_INGESTED_TRAIN_TEST_CTES}
    SELECT k, (SELECT count(*) FROM train) AS n_train, n_test,
           ({_user_count_sql("train", "test")}) AS n_users, mae
    FROM ({_sparse_errors_sql("train", "test", [200])})"""

_FOLD_ERRORS = " UNION ALL ".join(f"""(
    WITH {neighbour_model_ctes(latest_ratings_sql(f"(FROM {HISTORY} WHERE {FOLD} <> {fold})"))}
    SELECT {fold} AS fold, k, count(rating) AS n_test, {_MAE} AS mae
    FROM unnest({ALL_KS}) AS sizes(k)
    LEFT JOIN {neighbour_predictions_sql(f"(FROM {HISTORY} WHERE {FOLD} = {fold})", ALL_KS)} USING (k)
    GROUP BY k)""" for fold in range(5))

CROSS_VALIDATED_SIZES = f"""
    WITH errors AS (
        SELECT *, round(avg(mae) OVER (PARTITION BY k), 9) AS cv_mae, (
            SELECT round(avg(mae), 9) FROM ({CROSS_VALIDATED_ERRORS}) WHERE method = 'baseline'
        ) AS baseline_cv_mae
        FROM ({_FOLD_ERRORS}))
    SELECT *,
        k IN (SELECT k FROM errors WHERE cv_mae IS NOT NULL ORDER BY cv_mae, k LIMIT 1) AS is_best,
        k IN (SELECT k FROM errors WHERE cv_mae < baseline_cv_mae ORDER BY k LIMIT 1) AS is_lowest
    FROM errors"""

COVERAGE_BY_K = f"""
    WITH {_NEIGHBOUR_MODEL}
    SELECT k, count(rating) AS n_test, count(*) FILTER (n_support > 0) AS n_covered,
           count(*) FILTER (weakest < 0) AS n_with_negative, avg(n_support) AS avg_support,
           {_MAE} FILTER (n_support > 0) AS covered_mae
    FROM unnest({ALL_KS}) AS sizes(k) LEFT JOIN {neighbour_predictions_sql(TEST, ALL_KS)} USING (k)
    GROUP BY k"""

GAIN_OVER_BASELINE = f"""
    WITH gains AS (
        SELECT round(baseline.mae - knn.mae, 9) AS gain
        FROM (SELECT user_id, {_MAE} AS mae FROM ({BASELINE_PREDICTIONS}) GROUP BY 1) baseline
        JOIN (SELECT user_id, {_MAE} AS mae FROM ({NEIGHBOUR_PREDICTIONS}) GROUP BY 1) knn
        USING (user_id) WHERE user_id IN (SELECT user_id FROM {TRAIN}))
    SELECT count(*) AS n_users, count(*) FILTER (gain > 1e-6) AS n_better,
           count(*) FILTER (gain < -1e-6) AS n_worse, n_users - n_better - n_worse AS n_equal,
           avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(*)) AS std_error
    FROM gains"""

RANKING_SCORES = f"""
    WITH judged AS (
        SELECT user_id, item_id, rating >= 4 AS is_liked,
               count(*) FILTER (rating >= 4) OVER (PARTITION BY user_id) AS n_liked
        FROM {latest_ratings_sql(f"(FROM test_ratings WHERE {VALID_ROW_FILTER})")} QUALIFY n_liked > 0),
    predicted AS (
        SELECT 'baseline' AS method, user_id, item_id, prediction FROM ({BASELINE_PREDICTIONS})
        UNION SELECT 'knn', user_id, item_id, prediction FROM ({NEIGHBOUR_PREDICTIONS})),
    scores AS (
        SELECT method, user_id, n_liked, count(*) FILTER (is_liked) AS hits,
               sum(is_liked::INT / log2(rank + 1))
               / sum((rank <= n_liked)::INT / log2(rank + 1)) AS ndcg
        FROM {top_n_sql("(FROM judged JOIN predicted USING (user_id, item_id))", 5, "method, user_id")}
        GROUP BY method, user_id, n_liked)
    SELECT method, count(user_id) AS n_users, avg(hits / 5) AS precision_at_5,
           avg(hits / n_liked) AS recall_at_5, avg(ndcg) AS ndcg_at_5
    FROM unnest(['baseline', 'knn']) AS methods(method) LEFT JOIN scores USING (method)
    GROUP BY method"""
