"""Similarities, nearest neighbours, neighbourhood-based predictors and evaluation reports."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.concurrency import run_concurrently
from tastekin.jobs import reports, training
from tastekin.operators import neighbour_evaluation as evaluation
from tastekin.operators import prediction, similarity
from tastekin.operators.census import compute_vectors_and_stats
from tastekin.operators.histogram import compute_overlap_histogram
from tastekin.operators.neighbours import DEFAULT_K, LARGE_K, find_nearest_neighbours
from tastekin.plans.inputs import (
    resolve_output_path,
    load_history,
    get_table_paths,
    split,
    test_set,
    load_training_set,
    load_training_vectors,
)
from tastekin.sources.scratch import write_table


def _load_vectors_and_test_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_training_vectors(spark, data_dir), test_set(spark, data_dir).drop(
        "rated_at"
    )


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted cosine similarity for each user pair with a co-rated training movie."""
    vectors, pairing_cost = run_concurrently(
        spark,
        lambda: load_training_vectors(spark, data_dir),
        lambda: similarity.pairing_work(load_training_set(spark, data_dir)),
    )
    return similarity.cosine_pairs(vectors, pairing_cost)


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity for each user pair with a co-rated training movie."""
    return similarity.jaccard_pairs(load_training_set(spark, data_dir))


def common_item_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user pair counts and similarity statistics by number of co-rated movies."""
    return compute_overlap_histogram(load_training_vectors(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's 30 most similar movies, requiring at least three common raters."""
    return similarity.find_similar_items(load_training_vectors(spark, data_dir))


def knn_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each user's 200 nearest neighbours, and return the stored table."""
    vectors, stats = compute_vectors_and_stats(load_training_set(spark, data_dir))
    return write_table(
        find_nearest_neighbours(vectors, LARGE_K, stats),
        resolve_output_path(spark, output),
    )


def predict_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from all the movie's raters, weighted by adjusted cosine."""
    predictions = prediction.predict_with_all_raters(
        *_load_vectors_and_test_set(spark, data_dir), "cosine"
    )
    return predictions.withColumnRenamed("cosine", "prediction")


def predict_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from all the movie's raters, weighted by Jaccard similarity."""
    predictions = prediction.predict_with_all_raters(
        *_load_vectors_and_test_set(spark, data_dir), "jaccard"
    )
    return predictions.withColumnRenamed("jaccard", "prediction")


def predict_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from the user's 30 nearest neighbours."""
    train, test = split(spark, data_dir)
    vectors, stats = compute_vectors_and_stats(train, test)
    predictions = prediction.predict_with_neighbours(vectors, test, DEFAULT_K, stats)
    return predictions.drop("rated_at", "n_support")


def predict_nearest_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from the ten raters of the movie most similar to the user."""
    predictions = prediction.predict_with_nearest_raters(
        *_load_vectors_and_test_set(spark, data_dir)
    )
    return predictions.drop("n_support")


def predict_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test rating from the user's own ratings of similar movies."""
    vectors, test = _load_vectors_and_test_set(spark, data_dir)
    item_similarities = similarity.find_similar_items(vectors)
    return prediction.predict_with_similar_items(vectors, test, item_similarities)


def similarity_evaluation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the MAE of cosine and Jaccard weighting, with compute and storage costs."""
    input_paths = get_table_paths(data_dir, "train_ratings", "test_ratings")
    return reports.evaluate_similarities(
        spark, *input_paths, resolve_output_path(spark, output)
    )


def knn_evaluation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report MAE and memory usage for nine values of k, compared with the baseline."""
    input_paths = get_table_paths(data_dir, "train_ratings", "test_ratings")
    return reports.evaluate_neighbourhoods(
        spark, *input_paths, resolve_output_path(spark, output)
    )


def sparse_knn_evaluation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report k-NN MAE for k=100 and k=200 using sparse matrix semantics."""
    input_paths = get_table_paths(data_dir, "train_ratings", "test_ratings")
    return reports.evaluate_sparse_neighbourhoods(
        spark, *input_paths, resolve_output_path(spark, output)
    )


def knn_from_files_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the MAE of a k-NN model (k=200) trained and tested on the raw rating files."""
    input_paths = get_table_paths(data_dir, "rating_files", "rating_lines")
    output = resolve_output_path(spark, output)
    return reports.evaluate_delivery(spark, *input_paths, output, f"{output}/report")


def knn_train_and_score_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a k-NN model (k=200) on the raw rating files, save it, and score each test line."""
    input_paths = get_table_paths(data_dir, "rating_files", "rating_lines")
    output = resolve_output_path(spark, output)
    training.train_neighbours(spark, *input_paths, f"{output}/model")
    return training.score_lines(
        spark, *input_paths, f"{output}/model", f"{output}/predictions"
    )


def cross_validate_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the history for nine values of k and flag the best."""
    return evaluation.cross_validated_sizes(load_history(spark, data_dir))


def knn_coverage_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions supported by at least one neighbour for each value of k."""
    return evaluation.coverage_by_k(*_load_vectors_and_test_set(spark, data_dir))


def compare_knn_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users for whom k-NN (k=30) beats the baseline, with mean gain and standard error."""
    return evaluation.gain_over_baseline(*split(spark, data_dir), DEFAULT_K)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5, recall@5 and NDCG@5 on the test set for the baseline and k-NN (k=30)."""
    return evaluation.ranking_scores(*split(spark, data_dir), DEFAULT_K)
