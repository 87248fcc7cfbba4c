"""Data quality checks to run before relying on a model or its error metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from tastekin.functions.ratings import is_valid_rating
from tastekin.operators.cleaning import (
    USER_ITEM_KEY,
    get_rated_pairs,
    filter_valid_ratings,
)
from tastekin.operators.joins import skew_safe_join, fill_missing_labels
from tastekin.sources.lines import parse_rating_lines

AUDIT_CATEGORIES = (
    "null_user",
    "null_item",
    "null_rating",
    "out_of_range",
    "repeat",
    "superseded",
    "unknown_item",
    "good",
)
SPLIT_CATEGORIES = ("leaked", "cold_both", "cold_user", "cold_item", "warm")


def account_for_rows(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count raw rating rows and distinct users by each row's first matching audit category."""
    invalid_reason = (
        when(col("user_id").isNull(), "null_user")
        .when(col("item_id").isNull(), "null_item")
        .when(col("rating").isNull(), "null_rating")
        .when(~is_valid_rating(), "out_of_range")
    )
    invalid = ratings.select(
        "user_id", invalid_reason.alias("finding"), lit(1).alias("n")
    )
    pair_counts = (
        filter_valid_ratings(ratings)
        .groupBy(USER_ITEM_KEY)
        .agg(
            count("*").alias("n"),
            expr("count(DISTINCT (rated_at, rating)) AS n_versions"),
        )
    )
    catalogue = movies.selectExpr("item_id", "true AS is_known")
    valid = skew_safe_join(pair_counts, catalogue, "item_id", "left").selectExpr(
        "user_id",
        """stack(3,
            'repeat', n - n_versions,
            'superseded', n_versions - 1,
            if(is_known, 'good', 'unknown_item'), 1L) AS (finding, n)""",
    )
    totals = (
        invalid.unionByName(valid)
        .filter("finding IS NOT NULL AND n > 0")
        .groupBy("finding")
        .agg(F.sum("n").alias("n_rows"), count_distinct("user_id").alias("n_users"))
    )
    return fill_missing_labels(totals, "finding", AUDIT_CATEGORIES).fillna(0)


def split_situations(train: DataFrame, test: DataFrame) -> DataFrame:
    """Summarize valid test rows by category: train/test leakage, cold start or warm."""
    users = train.selectExpr("user_id", "true AS knows_user").distinct()
    items = train.selectExpr("item_id", "true AS knows_item").distinct()
    train_pairs = get_rated_pairs(train).withColumn("knows_pair", lit(True))
    test_pairs = test.groupBy(USER_ITEM_KEY).agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    flagged = skew_safe_join(
        test_pairs.join(train_pairs, USER_ITEM_KEY, "left"), users, "user_id", "left"
    )
    category = (
        when(col("knows_pair"), "leaked")
        .when(expr("knows_user AND knows_item"), "warm")
        .when(col("knows_user"), "cold_item")
        .when(col("knows_item"), "cold_user")
        .otherwise("cold_both")
    )
    totals = (
        skew_safe_join(flagged, items, "item_id", "left")
        .groupBy(category.alias("situation"))
        .agg(
            F.sum("n").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("item_id").alias("n_items"),
            expr("sum(total) / sum(n) AS avg_rating"),
        )
    )
    report = fill_missing_labels(totals, "situation", SPLIT_CATEGORIES)
    return report.fillna(0, ["n_rows", "n_users", "n_items"])


def parse_delivered_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse each delivered line with its file's separator from the manifest, and add ``file_role``."""
    formats = manifest.select("file_id", "file_role", "field_sep")
    return parse_rating_lines(skew_safe_join(lines, formats, "file_id", "left")).drop(
        "field_sep"
    )


def reconcile_line_counts(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each file's deduplicated line count with the expected count in the manifest."""
    deduplicated = lines.groupBy("file_id", "line_no", "raw_line").agg(
        count("*").alias("copies")
    )
    actual_counts = (
        parse_delivered_lines(deduplicated, manifest)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            expr("sum(copies - 1) AS n_redelivered"),
            expr("count_if(status = 'ok') AS n_ok"),
        )
    )
    verdict_sql = """
        CASE WHEN is_listed IS NULL THEN 'unlisted'
             WHEN n_lines = expected_lines THEN 'complete'
             WHEN n_lines = 0 THEN 'missing'
             WHEN expected_lines IS NULL THEN 'unchecked'
             WHEN n_lines < expected_lines THEN 'too_few'
             ELSE 'too_many' END"""
    return (
        manifest.selectExpr("file_id", "expected_lines", "true AS is_listed")
        .join(actual_counts, "file_id", "full")
        .fillna(0, ["n_lines", "n_redelivered", "n_ok"])
        .withColumn("verdict", expr(verdict_sql))
        .drop("is_listed")
    )
