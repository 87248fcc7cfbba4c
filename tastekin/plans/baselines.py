"""Predictions and error reports for the mean and baseline predictors."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.jobs.reports import evaluate_baselines
from tastekin.operators import baseline_evaluation as evaluation
from tastekin.operators.baseline import BaselineModel
from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.plans.inputs import (
    resolve_output_path,
    load_history,
    get_table_paths,
    split,
)


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test rating with its baseline prediction."""
    train, test = split(spark, data_dir)
    return (
        BaselineModel.fit(train)
        .predict(test)
        .select(*USER_ITEM_KEY, "rating", "prediction")
    )


def baseline_evaluation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the test error of the global, user, item and baseline predictors."""
    input_paths = get_table_paths(data_dir, "train_ratings", "test_ratings")
    return evaluate_baselines(spark, *input_paths, resolve_output_path(spark, output))


def baseline_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline error, segmented by user activity and movie popularity."""
    return evaluation.errors_by_segment(*split(spark, data_dir))


def baseline_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean baseline prediction with the mean actual rating per half-star bucket."""
    return evaluation.calibration(predict_baseline(spark, data_dir))


def cross_validate_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the four simple predictors on each of five folds of the history."""
    return evaluation.cross_validated_errors(load_history(spark, data_dir))


def backtest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline error per quarter, training only on earlier ratings."""
    return evaluation.quarterly_backtest(load_history(spark, data_dir))


def damping_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error for each popularity damping setting and flag the best one."""
    return evaluation.damping_errors(*split(spark, data_dir))
