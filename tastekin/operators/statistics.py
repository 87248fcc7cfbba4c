"""Descriptive statistics and profiles. Every function expects validated ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, lit, stddev_pop

from tastekin.functions.ratings import CLOSE_TOLERANCE, damping, is_close, round_score
from tastekin.operators.baseline import BaselineModel, global_mean
from tastekin.operators.cleaning import get_rated_pairs
from tastekin.operators.joins import union_all
from tastekin.operators.ranking import add_running_totals
from tastekin.sources.scratch import materialize

SIDES = ("user", "item")


def explode_by_side(df: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each row into two ``side, key_id`` rows, one for its user and one for its movie."""
    return df.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, key_id)", *columns
    )


def summarize_mean_spread(
    ratings: DataFrame, tolerance: float = CLOSE_TOLERANCE
) -> DataFrame:
    """Summarize the spread of per-user and per-movie mean ratings around the global mean."""
    global_avg = global_mean(ratings)

    def summarize_side(side: str) -> DataFrame:
        return (
            ratings.groupBy(f"{side}_id")
            .agg(
                avg("rating").alias("mean"), F.sum("rating").alias("total"), count("*")
            )
            .toDF("key_id", "mean", "total", "n")
            .withColumn("is_close", is_close("mean", global_avg, tolerance))
            .selectExpr(
                f"'{side}' AS side",
                "coalesce(sum(n), 0) AS n_ratings",
                "sum(total) / sum(n) AS global_avg",
                "count(*) AS n_keys",
                "min(mean) AS min_avg",
                "max(mean) AS max_avg",
                "avg(mean) AS mean_avg",
                "avg(double(is_close)) AS ratio_close",
                "bool_and(is_close) AS all_close",
            )
        )

    return union_all(map(summarize_side, SIDES))


def profile_users(ratings: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating and standard deviation."""
    profiles = ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("item_id").alias("n_items"),
        avg("rating").alias("avg_rating"),
        round_score(stddev_pop("rating")).alias("std_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return profiles.select(
        "user_id",
        "n_ratings",
        "n_items",
        "avg_rating",
        "std_rating",
        is_close("avg_rating", global_mean(ratings)).alias("is_close"),
        "first_rated_at",
        "last_rated_at",
    )


def count_raters(ratings: DataFrame) -> DataFrame:
    """Count distinct users per rated movie, returning ``item_id, n_raters``."""
    return get_rated_pairs(ratings).groupBy("item_id").agg(count("*").alias("n_raters"))


def profile_items(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute popularity, mean rating, mean deviation and damping per listed or rated movie."""
    item_stats = BaselineModel.fit(ratings).items.join(count_raters(ratings), "item_id")
    return (
        item_stats.join(movies, "item_id", "full")
        .fillna(0, ["item_count", "n_raters", "item_deviation"])
        .select(
            "item_id",
            "title",
            col("item_count").alias("n_ratings"),
            "n_raters",
            col("item_mean").alias("avg_rating"),
            round_score("item_deviation").alias("avg_deviation"),
            damping("item_count").alias("damping"),
        )
    )


def compute_popularity_curve(ratings: DataFrame) -> DataFrame:
    """Rank movies by rater count, with cumulative shares of raters and of co-rater pairs."""
    counts = count_raters(ratings).selectExpr(
        "*", "n_raters * (n_raters - 1) AS n_products"
    )
    counts = materialize(counts, "rater-counts")
    ranked = add_running_totals(
        counts,
        [desc("n_raters"), "item_id"],
        rank=lit(1),
        raters_so_far=col("n_raters"),
        products_so_far=col("n_products"),
    )
    total = counts.selectExpr(
        "struct(sum(n_raters) AS raters, sum(n_products) AS products)"
    )
    return ranked.withColumn("total", total.scalar()).selectExpr(
        "item_id",
        "rank",
        "n_raters",
        "n_products",
        "raters_so_far / total.raters AS cum_rater_share",
        "try_divide(products_so_far, total.products) AS cum_product_share",
    )
