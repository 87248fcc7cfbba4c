"""Recommend movies that users left unrated on their personal rating sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
)

from tastekin.concurrency import run_concurrently
from tastekin.functions.ratings import Damping, round_score
from tastekin.operators.baseline import BaselineModel
from tastekin.operators.census import Census
from tastekin.operators.cleaning import USER_ITEM_KEY, filter_valid_ratings
from tastekin.operators.deviations import build_user_vectors, get_vector_means
from tastekin.operators.joins import skew_safe_join, union_all, fill_missing_labels
from tastekin.operators.prediction import predict_for_each_k, predict_from_votes
from tastekin.operators.ranking import top_per_group
from tastekin.operators.sheets import (
    REQUIRED_RATINGS,
    SHEET_PRECEDENCE_COLUMNS,
    union_history_and_sheets,
    get_sheet_candidates,
)
from tastekin.operators.shortlists import (
    RECOMMENDATION_COLUMNS,
    DEFAULT_TOP_N,
    top_items_selector,
)
from tastekin.operators.votes import compute_neighbour_votes
from tastekin.sources.scratch import materialize

# Recommendations are produced for both a small and a large neighbourhood.
SHEET_NEIGHBOURHOOD_SIZES = (30, 300)


def _build_combined_vectors(ratings: DataFrame, sheets: DataFrame) -> DataFrame:
    return build_user_vectors(
        union_history_and_sheets(ratings, sheets),
        SHEET_PRECEDENCE_COLUMNS,
        mute_balanced=True,
    )


def recommend_with_baseline(
    ratings: DataFrame,
    sheets: DataFrame,
    n: int = DEFAULT_TOP_N,
    damped: Damping | None = None,
) -> DataFrame:
    """Return each sheet user's baseline top ``n``; ``damped`` favours movies with many ratings."""
    model = BaselineModel.fit(union_history_and_sheets(ratings, sheets))
    scored = model.predict(get_sheet_candidates(sheets), damped)
    return top_items_selector(n).select(scored).select(*RECOMMENDATION_COLUMNS)


def count_upload_lines(lines: DataFrame) -> DataFrame:
    """Count accepted lines, rejected lines and distinct rated movies per user and uploaded file."""
    return lines.groupBy("user_id", "file").agg(
        expr("count_if(status != 'rejected') AS n_accepted"),
        expr("count_if(status = 'rejected') AS n_rejected"),
        expr("count(DISTINCT if(status = 'rated', item_id, null)) AS n_rated"),
    )


def build_upload_responses(
    ratings: DataFrame, lines: DataFrame, counts: DataFrame, n: int
) -> DataFrame:
    """Return each uploader's baseline top ``n``, or a rank-0 row explaining why there are none.

    ``counts`` is the result of :func:`count_upload_lines` on ``lines``. Sheets with too few ratings
    are also excluded from the model.
    """
    eligible_users = counts.filter(f"n_rated >= {REQUIRED_RATINGS}").select("user_id")
    sheets = skew_safe_join(
        lines.filter("status != 'rejected'"), eligible_users, "user_id", "left_semi"
    )
    outcome_sql = f"""
        CASE WHEN n_accepted = 0 THEN 'unreadable'
             WHEN n_rated < {REQUIRED_RATINGS} THEN 'too_few'
             WHEN item_id IS NULL THEN 'no_candidates'
             ELSE 'served' END"""
    return counts.join(
        recommend_with_baseline(ratings, sheets, n), "user_id", "left"
    ).selectExpr(
        "user_id",
        "coalesce(rank, 0) AS rank",
        f"{outcome_sql} AS outcome",
        *RECOMMENDATION_COLUMNS[2:],
        "n_rated",
        "n_rejected",
    )


def recommend_with_neighbours(
    ratings: DataFrame,
    sheets: DataFrame,
    k_values: Sequence[int] = SHEET_NEIGHBOURHOOD_SIZES,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each sheet user's top ``n`` per neighbourhood size, searching only for those users."""
    vectors, candidates, census = run_concurrently(
        ratings.sparkSession,
        lambda: _build_combined_vectors(ratings, sheets),
        lambda: materialize(get_sheet_candidates(sheets), "candidates"),
        lambda: Census.of(union_history_and_sheets(ratings, sheets), sheets),
    )
    scored = predict_for_each_k(vectors, candidates, k_values, census=census)
    return (
        top_items_selector(n).select(scored, "k").select("k", *RECOMMENDATION_COLUMNS)
    )


def find_top_contributors(
    ratings: DataFrame,
    sheets: DataFrame,
    k: int,
    n: int = DEFAULT_TOP_N,
    n_contributors: int = 3,
) -> DataFrame:
    """Return the top contributing neighbours for each :func:`recommend_with_neighbours` result."""
    vectors = _build_combined_vectors(ratings, sheets)
    candidates = get_sheet_candidates(sheets).select(USER_ITEM_KEY)
    votes = materialize(
        compute_neighbour_votes(vectors, candidates, k).drop("rank"), "votes"
    )
    recommendations = top_items_selector(n).select(
        predict_from_votes(candidates, votes, get_vector_means(vectors))
    )
    total_weight = F.sum(F.abs("similarity")).over(Window.partitionBy(USER_ITEM_KEY))
    contributions = votes.join(recommendations, USER_ITEM_KEY, "left_semi").withColumn(
        "contribution", round_score(expr("similarity * deviation") / total_weight)
    )
    top_contributors = top_per_group(
        contributions,
        USER_ITEM_KEY,
        [desc("contribution"), "neighbour_id"],
        n_contributors,
    )
    neighbour_ratings = vectors.selectExpr(
        "user_id AS neighbour_id", "item_id", "rating AS neighbour_rating"
    )
    return skew_safe_join(
        top_contributors, neighbour_ratings, ["neighbour_id", "item_id"]
    ).select(
        *USER_ITEM_KEY,
        "rank",
        "neighbour_id",
        "similarity",
        "neighbour_rating",
        "contribution",
    )


def build_recommender_comparison(ratings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Compare recommenders by item coverage, popularity and overlap with two reference methods."""
    small_k_method = f"knn_{SHEET_NEIGHBOURHOOD_SIZES[0]}"
    methods = [
        "baseline",
        "popularity",
        *(f"knn_{k}" for k in SHEET_NEIGHBOURHOOD_SIZES),
    ]
    recommendations = union_all(
        df.selectExpr(f"{method_sql} AS method", *USER_ITEM_KEY, "prediction")
        for method_sql, df in (
            ("'baseline'", recommend_with_baseline(ratings, sheets)),
            (
                "'popularity'",
                recommend_with_baseline(ratings, sheets, damped=Damping()),
            ),
            ("concat('knn_', k)", recommend_with_neighbours(ratings, sheets)),
        )
    )
    recommendations = recommendations.withColumn(
        "listed_by", collect_set("method").over(Window.partitionBy(USER_ITEM_KEY))
    )
    popularity = (
        filter_valid_ratings(ratings)
        .groupBy("item_id")
        .agg(count("*").alias("popularity"))
    )
    overlap_cols = {
        f"shared_with_{other}": other for other in ("baseline", small_k_method)
    }
    metrics = (
        skew_safe_join(recommendations, popularity, "item_id", "left")
        .groupBy("method")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("item_id").alias("n_items"),
            avg("prediction").alias("avg_prediction"),
            expr("avg(coalesce(popularity, 0)) AS avg_popularity"),
            *(
                count_if(array_contains("listed_by", m)).alias(c)
                for c, m in overlap_cols.items()
            ),
        )
    )
    return fill_missing_labels(metrics, "method", methods).fillna(
        0, ["n_rows", "n_items", *overlap_cols]
    )
