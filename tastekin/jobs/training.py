"""Jobs that train a neighbour model from raw rating files and use it for batch scoring."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.jobs.imports import parse_delivery, quarantine_bad_lines, filter_by_role
from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.operators.deviations import build_user_vectors
from tastekin.operators.neighbours import LARGE_K
from tastekin.operators.prediction import NeighbourModel
from tastekin.sources.reports import write_summary
from tastekin.sources.scratch import write_table
from tastekin.stores.imports import ImportedRatings
from tastekin.stores.models import load_model, save_model


def train_neighbours(
    spark: SparkSession, files: str, lines: str, model: str, k: int = LARGE_K
) -> DataFrame:
    """Fit and save a sparse neighbour model from the training files, and count lines by status.

    Creates the ``model`` directory with ``tables`` (means, deviations and neighbours),
    ``quarantine`` (invalid lines) and ``report`` (the line counts, which are also returned).
    """
    parsed = parse_delivery(spark, files, lines)
    quarantine_bad_lines(parsed, model)
    vectors = build_user_vectors(
        filter_by_role(parsed, "train"), recency=ImportedRatings.KEYS
    )
    fitted_model = NeighbourModel.fit_sparse(vectors, filter_by_role(parsed, "test"), k)
    save_model(spark, fitted_model, f"{model}/tables")
    counts = parsed.groupBy("status").count().toDF("status", "n_lines")
    return write_summary(counts, f"{model}/report")


def score_lines(
    spark: SparkSession, files: str, lines: str, model: str, output: str
) -> DataFrame:
    """Score valid test lines with a saved model and write predictions to a new Parquet table."""
    test_df = filter_by_role(parse_delivery(spark, files, lines, role="test"), "test")
    loaded_model = load_model(spark, NeighbourModel, f"{model}/tables")
    return write_table(
        loaded_model.predict(
            test_df.select(*ImportedRatings.KEYS, *USER_ITEM_KEY, "rating")
        ),
        output,
    )
