"""Idempotent jobs that ingest raw text lines into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tastekin.operators.audits import parse_delivered_lines
from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.sources.lines import parse_sheet_lines
from tastekin.sources.scratch import materialize
from tastekin.sources.tables import read_with_schema
from tastekin.stores.imports import ImportedRatings, ImportedSheets


def _deduplicate_lines(parsed: DataFrame, reject_condition: str) -> DataFrame:
    """Deduplicate parsed lines, keeping raw text only for invalid ones to reduce shuffle size."""
    lines = parsed.withColumn(
        "raw_line", expr(f"if({reject_condition}, raw_line, null)")
    )
    return materialize(lines.distinct(), "parsed-lines")


def parse_delivery(
    spark: SparkSession, files: str, lines: str, role: str | None = None
) -> DataFrame:
    """Parse and deduplicate the table at ``lines`` using the file manifest at ``files``.

    If ``role`` is given, only lines from files with that role are parsed.
    """
    tables = read_with_schema(spark, lines, "rating_lines"), read_with_schema(
        spark, files, "rating_files"
    )
    parsed = parse_delivered_lines(*tables)
    return _deduplicate_lines(
        parsed.filter(col("file_role") == role) if role else parsed, "status != 'ok'"
    )


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse and deduplicate the lines of uploaded sheets."""
    return _deduplicate_lines(parse_sheet_lines(lines), "status = 'rejected'")


def filter_by_role(parsed: DataFrame, role: str) -> DataFrame:
    """Return the valid lines from files with the given role (``train`` or ``test``)."""
    return parsed.filter((col("status") == "ok") & (col("file_role") == role))


def quarantine_bad_lines(parsed: DataFrame, output: str) -> None:
    """Add invalid rating lines to the quarantine table under ``output``."""
    quarantine = ImportedRatings(parsed.sparkSession, output).quarantine
    quarantine.add_missing(parsed.filter("status != 'ok'"), ImportedRatings.KEYS)


def import_rating_files(
    spark: SparkSession, files: str, lines: str, output: str
) -> DataFrame:
    """Store valid rating lines by file role, quarantine the rest, and return each line's status."""
    parsed = parse_delivery(spark, files, lines)
    ImportedRatings(spark, output).add_missing(parsed)
    return parsed.select(
        "file_id", "line_no", "file_role", "status", *USER_ITEM_KEY, "rating"
    )


def import_sheets(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Store sheet lines as personal ratings, candidates or rejects, and return their statuses."""
    parsed = parse_uploads(read_with_schema(spark, lines, "sheet_lines"))
    ImportedSheets(spark, output).add_missing(parsed)
    return parsed.select("user_id", "line_no", "status", "item_id", "title", "rating")
