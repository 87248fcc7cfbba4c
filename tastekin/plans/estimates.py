"""Approximate queries with small, known error, much cheaper than exact ones on large data."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.operators import sampling, sketches
from tastekin.operators.approximate_neighbours import approximate_neighbours
from tastekin.operators.cleaning import get_rated_pairs
from tastekin.operators.duplicates import find_near_duplicate_users
from tastekin.operators.neighbours import DEFAULT_K, LARGE_K
from tastekin.plans.inputs import load_history, test_set, load_training_vectors


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and movies that each account for at least 0.1% of all ratings."""
    return sketches.find_hot_keys(load_history(spark, data_dir))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users, distinct rated movies and user base growth per month."""
    return sketches.estimate_monthly_reach(load_history(spark, data_dir))


def approx_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of mean rating and rating count for users and for movies."""
    return sketches.profile_quantiles(load_history(spark, data_dir))


def approx_similarity_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the full user similarity table without materialising it."""
    return sampling.estimate_similarity_workload(
        get_rated_pairs(load_history(spark, data_dir))
    )


def approx_knn_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the k-NN test MAE (k=200) to within 0.02 from a sample of users."""
    vectors = load_training_vectors(spark, data_dir)
    test = test_set(spark, data_dir)
    return sampling.estimate_neighbour_error(vectors, test, LARGE_K)


def approx_knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's 30 nearest neighbours, with bounded cost under popularity skew."""
    return approximate_neighbours(load_training_vectors(spark, data_dir), DEFAULT_K)


def approx_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate users whose rated movies have a Jaccard similarity of at least 0.5."""
    return find_near_duplicate_users(load_history(spark, data_dir))
