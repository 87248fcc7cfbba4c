"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double, rated_at timestamp"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "train_ratings": RATINGS_SCHEMA,
    "test_ratings": RATINGS_SCHEMA,
    "movies": "item_id bigint, title string",
    "personal_sheets": "user_id bigint, item_id bigint, title string, rating double",
    "sheet_lines": "user_id bigint, line_no bigint, raw_line string",
    "rating_files": (
        "file_id bigint, file_name string, file_role string, field_sep string, "
        "expected_lines bigint"
    ),
    "rating_lines": "file_id bigint, line_no bigint, raw_line string",
    "rating_events": (
        "event_id bigint, user_id bigint, item_id bigint, kind string, rating double, "
        "rated_at timestamp, received_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from any path with the fixed schema of the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 2**34
) -> DataFrame:
    """Read a table as a file stream, ingesting new files as they arrive."""
    # The file source requires a directory or a glob. This glob also matches a single file.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .selectExpr(f"cast(null as struct<{schema}>) AS row")
        .select("row.*")
    )
