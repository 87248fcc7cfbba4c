"""Personal rating sheets: partially rated movie lists that users submit for recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from tastekin.functions.ratings import is_valid_rating
from tastekin.operators.cleaning import USER_ITEM_KEY, filter_valid_ratings
from tastekin.operators.joins import skew_safe_join

# Minimum number of rated movies required for personal recommendations.
REQUIRED_RATINGS = 20

# Precedence when deduplicating by user and movie: sheet ratings override historical ratings.
SHEET_PRECEDENCE_COLUMNS = ("from_sheet", "rated_at")


def union_history_and_sheets(ratings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Union the valid historical and sheet ratings, flagging their source in ``from_sheet``."""
    history = ratings.selectExpr(
        *USER_ITEM_KEY, "rating", "false AS from_sheet", "rated_at"
    )
    sheet_ratings = sheets.selectExpr(*USER_ITEM_KEY, "rating", "true AS from_sheet")
    return filter_valid_ratings(
        history.unionByName(sheet_ratings, allowMissingColumns=True)
    )


def get_sheet_candidates(sheets: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, title`` for the unrated movies on each sheet."""
    return (
        sheets.filter("item_id IS NOT NULL")
        .groupBy(USER_ITEM_KEY)
        .agg(count("rating").alias("n_filled"), F.min("title").alias("title"))
        .filter("n_filled = 0")
        .drop("n_filled")
    )


def validate_sheets(
    sheets: DataFrame, movies: DataFrame, min_ratings: int = REQUIRED_RATINGS
) -> DataFrame:
    """Count each sheet's errors, and flag whether it has enough ratings and lists every movie."""
    valid_rating = when(is_valid_rating(), col("rating"))
    entry_stats = sheets.groupBy(USER_ITEM_KEY).agg(
        count("*").alias("n_rows"),
        count_if(col("item_id").isNull() | ~is_valid_rating()).alias("n_bad_rows"),
        F.min(valid_rating).alias("lowest"),
        F.max(valid_rating).alias("highest"),
    )
    catalogue = movies.selectExpr("item_id", "true AS is_known")
    counts = (
        skew_safe_join(entry_stats, catalogue, "item_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bad_rows").alias("n_bad_rows"),
            expr("count(item_id) FILTER (WHERE lowest IS NOT NULL) AS n_rated"),
            expr("count(item_id) FILTER (WHERE lowest < highest) AS n_conflicting"),
            expr("count(item_id) - count(is_known) AS n_unknown"),
            count("is_known").alias("n_known"),
        )
    )
    n_movies = movies.agg(count("*")).scalar()
    return (
        counts.withColumn("n_missing", n_movies - col("n_known"))
        .drop("n_known")
        .selectExpr(
            "*",
            f"n_rated >= {min_ratings} AS has_enough",
            "n_missing = 0 AS is_complete",
        )
    )
