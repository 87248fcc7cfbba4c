"""Iterative algorithms that analyse the structure of the rating data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from tastekin.functions.ratings import round_score
from tastekin.learning.spectrum import leading_singular_values
from tastekin.operators import alternating, graph
from tastekin.operators.cleaning import get_latest_ratings, get_rated_pairs
from tastekin.operators.neighbours import DEFAULT_K, find_nearest_neighbours
from tastekin.plans.inputs import load_history, load_training_set, load_training_vectors


def user_item_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit user and item biases on the training set."""
    return alternating.fit_biases(load_training_set(spark, data_dir)).withColumn(
        "bias", round_score("bias")
    )


def rater_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores that down-weight users who often deviate from the consensus."""
    return alternating.compute_reputations(
        get_latest_ratings(load_history(spark, data_dir))
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bipartite k-core with at least 20 movies per user and 10 raters per movie."""
    return alternating.find_dense_core(get_rated_pairs(load_history(spark, data_dir)))


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components of the mutual k-NN graph (k=3)."""
    vectors = load_training_vectors(spark, data_dir)
    return graph.detect_communities(
        find_nearest_neighbours(vectors, 3), vectors.select("user_id").distinct()
    )


def neighbour_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's influence as PageRank over the k-NN graph (k=30)."""
    vectors = load_training_vectors(spark, data_dir)
    users = vectors.select("user_id").distinct()
    return graph.compute_pagerank(find_nearest_neighbours(vectors, DEFAULT_K), users)


def deviation_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten largest singular values of the matrix of user vectors."""
    singular_values = leading_singular_values(load_training_vectors(spark, data_dir))
    ranked = spark.range(1).select(
        posexplode(lit(singular_values).cast("array<double>"))
    )
    return ranked.selectExpr("pos + 1 AS rank", "col AS singular_value")
