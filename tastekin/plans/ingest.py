"""Ingestion of rating files and personal sheets, and data quality checks on the inputs."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.jobs.exports import split_and_export
from tastekin.jobs.imports import import_rating_files, import_sheets
from tastekin.operators import audits
from tastekin.operators.sheets import validate_sheets
from tastekin.plans.inputs import (
    resolve_output_path,
    get_table_paths,
    split,
    load_tables,
)
from tastekin.sources.tables import table_path


def ingest_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid rating file lines, quarantine the rest, and return each line's status."""
    input_paths = get_table_paths(data_dir, "rating_files", "rating_lines")
    return import_rating_files(spark, *input_paths, resolve_output_path(spark, output))


def ingest_personal_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split uploaded sheet lines into ratings, candidates and rejects, and return each status."""
    return import_sheets(
        spark, table_path(data_dir, "sheet_lines"), resolve_output_path(spark, output)
    )


def split_and_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history as training and test files, holding out each user's ten latest ratings."""
    return split_and_export(
        spark, table_path(data_dir, "ratings"), resolve_output_path(spark, output)
    )


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each rating file's line count with the count declared by its sender."""
    return audits.reconcile_line_counts(
        *load_tables(spark, data_dir, "rating_lines", "rating_files")
    )


def validate_personal_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sheet has enough rated movies and covers the whole catalogue."""
    return validate_sheets(*load_tables(spark, data_dir, "personal_sheets", "movies"))


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows in the rating history and the rows with each data quality issue."""
    return audits.account_for_rows(*load_tables(spark, data_dir, "ratings", "movies"))


def audit_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train/test leakage and cold-start rows in the test set."""
    return audits.split_situations(*split(spark, data_dir))
