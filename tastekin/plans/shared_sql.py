"""Shared DuckDB SQL fragments. The ``*_model_ctes`` functions return CTEs for a WITH clause."""

# Check NaN explicitly: DuckDB skips range checks satisfied by Parquet statistics, which omit NaN.
RATING_IN_RANGE = "(rating BETWEEN 1 AND 5 AND NOT isnan(rating))"
VALID_ROW_FILTER = f"user_id IS NOT NULL AND item_id IS NOT NULL AND {RATING_IN_RANGE}"
HISTORY = f"(SELECT * FROM ratings WHERE {VALID_ROW_FILTER})"
TRAIN = f"(SELECT * FROM train_ratings WHERE {VALID_ROW_FILTER})"
TEST = f"(SELECT user_id, item_id, rating FROM test_ratings WHERE {VALID_ROW_FILTER})"
COMBINED_RATINGS = f"""(
    SELECT user_id, item_id, rating, 0 AS from_sheet, rated_at FROM ratings WHERE {VALID_ROW_FILTER}
    UNION ALL
    SELECT user_id, item_id, rating, 1, NULL FROM personal_sheets WHERE {VALID_ROW_FILTER})"""
ALL_KS = [10, 30, 50, 100, 200, 300, 400, 800, 943]

# Expressions over rating, m (user mean), w (estimated deviation) and n (movie rating count).
DEVIATION = """CASE WHEN rating > m THEN (rating - m) / (5 - m)
                    WHEN rating < m THEN (rating - m) / (m - 1) ELSE 0 END"""
RATING_OFFSET = "w * CASE WHEN w > 0 THEN 5 - m WHEN w < 0 THEN m - 1 ELSE 1 END"
PREDICTION = f"round(m + {RATING_OFFSET}, 9)"
DAMPING = "(1 / (1 + exp(-0.023::DOUBLE * (n - 300))))"


def latest_ratings_sql(
    ratings: str, order_by: str = "rated_at DESC, rating DESC"
) -> str:
    return f"""(
        SELECT * FROM {ratings}
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY {order_by}) = 1)"""


LATEST_COMBINED_RATINGS = latest_ratings_sql(
    COMBINED_RATINGS, "from_sheet DESC, rated_at DESC, rating DESC"
)


def baseline_model_ctes(ratings: str) -> str:
    """Build the ``users``, ``deviations`` and ``items`` CTEs."""
    return f"""
    users AS (SELECT user_id, avg(rating) AS m, count(*) AS user_n FROM {ratings} GROUP BY user_id),
    deviations AS (
        SELECT user_id, item_id, rating, {DEVIATION} AS d FROM {ratings} JOIN users USING (user_id)),
    items AS (
        SELECT item_id, avg(rating) AS item_mean, avg(d) AS w, count(*) AS n
        FROM deviations GROUP BY item_id)"""


def baseline_features_sql(train: str, targets: str) -> str:
    """Build a subquery adding ``m, user_n, item_mean, w, n`` and global mean ``g`` to ``targets``."""
    return f"""(
        WITH {baseline_model_ctes(train)}
        SELECT asked.*, coalesce(m, 0) AS m, coalesce(user_n, 0) AS user_n, item_mean,
               coalesce(w, 0) AS w, coalesce(n, 0) AS n, (SELECT avg(rating) FROM {train}) AS g
        FROM {targets} asked LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id))"""


def cosine_model_ctes(ratings: str, has_taste: str = "norm > 0") -> str:
    """Build the baseline CTEs plus ``norms``, ``units`` and ``cosines``.

    ``cosines`` has one row per ordered pair of users with a co-rated movie.
    """
    return f"""{baseline_model_ctes(ratings)},
    norms AS (SELECT user_id, sqrt(sum(d * d)) AS norm, sum(d) AS total FROM deviations GROUP BY 1),
    units AS (
        SELECT *, CASE WHEN {has_taste} THEN d / norm ELSE 0 END AS p
        FROM deviations JOIN norms USING (user_id)),
    cosines AS (
        SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS n_common,
               round(sum(a.p * b.p), 9) AS s
        FROM units a JOIN units b ON a.item_id = b.item_id AND a.user_id <> b.user_id
        GROUP BY ALL)"""


def neighbour_model_ctes(
    ratings: str,
    has_taste: str = "norm > 0",
    n_rivals: str = "SELECT count(*) - 1 FROM users",
) -> str:
    """Build the cosine CTEs plus ``neighbours``.

    Negative similarities are ranked backwards from ``n_rivals``, the candidate neighbour count.
    """
    return f"""{cosine_model_ctes(ratings, has_taste)},
    neighbours AS (
        SELECT user_id, neighbour_id, s, CASE WHEN s > 0
            THEN row_number() OVER (PARTITION BY user_id ORDER BY s DESC, neighbour_id)
            ELSE ({n_rivals}) + 1
                 - row_number() OVER (PARTITION BY user_id ORDER BY s, neighbour_id DESC)
            END AS rank
        FROM cosines WHERE s <> 0)"""


def weighted_predictions_sql(targets: str, weights: str) -> str:
    """Build a subquery scoring ``targets`` from raters in ``weights`` (user_id, neighbour_id, s)."""
    return f"""(
        SELECT * EXCLUDE (m, w), {PREDICTION} AS prediction FROM (
            SELECT asked.*, coalesce(m, 0) AS m, coalesce(w, 0) AS w,
                   coalesce(n_support, 0) AS n_support, weakest
            FROM {targets} asked LEFT JOIN users USING (user_id) LEFT JOIN (
                SELECT q.user_id, q.item_id, sum(s * d) / nullif(sum(abs(s)), 0) AS w,
                       count(*) AS n_support, min(s) AS weakest
                FROM (SELECT DISTINCT user_id, item_id FROM {targets}) q
                JOIN deviations r ON r.item_id = q.item_id
                JOIN {weights} x ON x.user_id = q.user_id AND x.neighbour_id = r.user_id
                GROUP BY ALL) USING (user_id, item_id)))"""


def neighbour_predictions_sql(targets: str, k_values: list[int]) -> str:
    """Build a subquery scoring ``targets`` from the ``neighbours`` CTE once per ``k``."""
    queries = (
        f"SELECT {k} AS k, * FROM "
        + weighted_predictions_sql(
            targets, f"(SELECT * FROM neighbours WHERE rank <= {k})"
        )
        for k in k_values
    )
    return f"({' UNION ALL '.join(queries)})"


def top_n_sql(
    relation: str,
    n: int,
    partition_by: str = "user_id",
    order_by: str = "prediction DESC, item_id",
) -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank
        FROM {relation} QUALIFY rank <= {n})"""
