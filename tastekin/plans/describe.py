"""Descriptive queries over the ratings: statistics, profiles, indexes and capacity estimates."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.jobs.reports import (
    report_capacity,
    report_hosting_costs,
    report_statistics,
)
from tastekin.operators import indexes, statistics
from tastekin.operators.cleaning import get_latest_ratings
from tastekin.operators.deviations import compute_unit_deviations
from tastekin.plans.inputs import resolve_output_path, load_history, load_training_set
from tastekin.sources.tables import read_table, table_path


def rating_statistics_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the global mean and whether per-user and per-movie means are close to it."""
    return report_statistics(
        spark, table_path(data_dir, "ratings"), resolve_output_path(spark, output)
    )


def capacity_report_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report how many users' ratings and neighbour lists fit in memory, per neighbourhood size."""
    return report_capacity(
        spark, table_path(data_dir, "ratings"), resolve_output_path(spark, output)
    )


def hosting_cost_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report rental and purchase costs of hosting the full-history neighbour model in memory."""
    return report_hosting_costs(
        spark, table_path(data_dir, "ratings"), resolve_output_path(spark, output)
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean, standard deviation and active period."""
    return statistics.profile_users(load_history(spark, data_dir))


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return popularity and rating statistics for each movie, including unrated movies."""
    return statistics.profile_items(
        load_history(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def item_popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by popularity, with their cumulative share of the similarity workload."""
    return statistics.compute_popularity_curve(load_history(spark, data_dir))


def normalized_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated training rating's deviation, raw and L2-normalized per user."""
    return compute_unit_deviations(load_training_set(spark, data_dir)).drop(
        "user_mean", "set_size"
    )


def item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's sorted list of raters in the training set."""
    return indexes.collect_rater_lists(load_training_set(spark, data_dir))


def item_rater_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the :func:`item_raters` lists into pages of 1,000 to support any number of raters."""
    return indexes.paginate_ids(
        load_training_set(spark, data_dir), "item_id", "user_id"
    )


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sorted training movies, with the norm and sum of their deviations."""
    return indexes.collect_item_sets(load_training_set(spark, data_dir))


def rating_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history as a sparse matrix with contiguous indexes, and return its entries."""
    ratings = get_latest_ratings(load_history(spark, data_dir))
    return indexes.RatingMatrix.write(
        ratings, resolve_output_path(spark, output)
    ).entries
