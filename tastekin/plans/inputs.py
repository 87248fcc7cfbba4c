"""Shared input loaders and path helpers for the queries."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.operators.cleaning import filter_valid_ratings
from tastekin.operators.deviations import build_user_vectors
from tastekin.sources.scratch import scratch_path
from tastekin.sources.tables import read_table, table_path


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the full rating history."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid training rows."""
    return filter_valid_ratings(read_table(spark, data_dir, "train_ratings"))


def test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid test rows."""
    return filter_valid_ratings(read_table(spark, data_dir, "test_ratings"))


def split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the training and test sets."""
    return load_training_set(spark, data_dir), test_set(spark, data_dir)


def load_training_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user vectors from the latest training ratings."""
    return build_user_vectors(load_training_set(spark, data_dir))


def load_history_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user vectors from the latest ratings in the full history."""
    return build_user_vectors(load_history(spark, data_dir))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load the named tables without cleaning them."""
    return [read_table(spark, data_dir, name) for name in names]


def get_table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named tables."""
    return [table_path(data_dir, name) for name in names]


def resolve_output_path(spark: SparkSession, output: str | None) -> str:
    """Return the given output path, defaulting to a new scratch path."""
    return output or scratch_path(spark, "output")
