"""Job inputs: Parquet tables or delimited text files, with optional row count validation.

Malformed lines are never silently dropped. They fail the job unless the input specifies a
quarantine directory to write them to. Only blank lines are skipped.
"""

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
)

from tastekin.functions.text import is_blank, signed_number
from tastekin.operators.ranking import add_row_index
from tastekin.sources.lines import parse_rating_lines, parse_sheet_lines
from tastekin.sources.reports import write_report
from tastekin.sources.scratch import materialize
from tastekin.sources.tables import read_with_schema

FORMATS = ("parquet", "text")

_FILE_PATH_EXPR = "_metadata.file_path AS file"


class InputError(ValueError):
    """Raised when an input does not match its declared format or row count."""


@dataclass(frozen=True)
class Input:
    """A file, directory or glob pattern to read.

    ``format`` is ``parquet`` or ``text``. If omitted, Parquet is inferred when the path or its
    files end in ``.parquet``. ``separator`` is the field delimiter for rating files. The job fails
    if ``expected_rows`` is set and does not match. ``quarantine`` is a new directory for bad lines.
    """

    path: str
    separator: str = "\t"
    expected_rows: int | None = None
    format: str | None = None
    quarantine: str | None = None

    def __post_init__(self):
        if not self.separator:
            raise ValueError("the field separator must not be empty")
        if self.format not in (None, *FORMATS):
            raise ValueError(f"the format must be one of {FORMATS}")

    @classmethod
    def of(cls, source: "Input | str") -> "Input":
        return source if isinstance(source, cls) else cls(source)

    def is_parquet(self, spark: SparkSession) -> bool:
        if self.format or self.path.rstrip("/").endswith(".parquet"):
            return self.format != "text"
        first_file = (
            spark.read.format("binaryFile").load(self.path).select("path").first()
        )
        return first_file is not None and first_file.path.endswith(".parquet")

    def counted(self, df: DataFrame) -> DataFrame:
        """Validate the row count against ``expected_rows``, if set, and return ``df``."""
        if (
            self.expected_rows is not None
            and (n_rows := df.count()) != self.expected_rows
        ):
            raise InputError(
                f"{self.path} has {n_rows} rows, expected {self.expected_rows}"
            )
        return df

    def accepted(
        self, parsed: DataFrame, is_valid: Column, expected_content: str
    ) -> DataFrame:
        """Return the valid lines, materialized so that they are parsed only once.

        ``parsed`` must have the columns ``file, raw_line, status``.
        """
        invalid_text = when(~is_valid, col("raw_line"))
        lines = parsed.filter(~is_blank(col("raw_line"))).withColumn(
            "raw_line", invalid_text
        )
        lines = materialize(lines, "parsed-lines")
        n_lines, n_invalid = lines.agg(count("*"), count("raw_line")).first()
        if n_invalid:
            invalid_df = lines.filter("raw_line IS NOT NULL").select(
                "file", "status", "raw_line"
            )
            file, status, text = invalid_df.first()
            message = f"{n_invalid} of {n_lines} lines are bad, like {text[:80]!r} in {file} ({status})"
            if n_invalid == n_lines:
                raise InputError(f"{self.path} has no {expected_content}: {message}")
            if not self.quarantine:
                raise InputError(
                    f"{message}; name a quarantine folder to go on without them"
                )
            write_report(invalid_df, self.quarantine)
            warnings.warn(
                f"{message}; they were set aside in {self.quarantine}", stacklevel=3
            )
        return lines.filter("raw_line IS NULL")


Source = Input | str


def read_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``user_id, item_id, rating, rated_at``."""
    source = Input.of(source)
    if source.is_parquet(spark):
        return source.counted(read_with_schema(spark, source.path, "ratings"))
    lines = spark.read.text(source.path).selectExpr(
        _FILE_PATH_EXPR, "value AS raw_line"
    )
    lines = source.counted(lines).withColumn("field_sep", lit(source.separator))
    parsed = parse_rating_lines(lines, signed_number)
    template = "ratings separated by {!r}"
    valid_df = source.accepted(
        parsed, expr("status = 'ok'"), template.format(source.separator)
    )
    return valid_df.select("user_id", "item_id", "rating", "rated_at")


def _read_text_sheet_lines(
    spark: SparkSession, source: Input, first_user_id: Column | int
) -> DataFrame:
    files = spark.read.text(source.path, wholetext=True)
    files = add_row_index(files.selectExpr(_FILE_PATH_EXPR, "value"), ["file"], "place")
    lines = split(regexp_replace("value", r"\A\ufeff|(\r\n?|\n)\z", ""), r"\r\n?|\n")
    user_id = (col("place") + first_user_id).alias("user_id")
    user_lines = files.select(
        "file", user_id, posexplode(lines).alias("at", "raw_line")
    )
    return source.counted(
        user_lines.selectExpr("user_id", "at + 1L AS line_no", "raw_line", "file")
    )


def read_sheet_lines(
    spark: SparkSession, source: Source, first_user_id: Column | int
) -> DataFrame:
    """Read ``user_id, line_no, raw_line, file`` from a Parquet table of lines or from text sheets.

    Each text file is one user's sheet. User IDs are assigned sequentially from ``first_user_id``
    in file path order. For a Parquet table, ``file`` is null.
    """
    source = Input.of(source)
    if source.is_parquet(spark):
        lines = source.counted(read_with_schema(spark, source.path, "sheet_lines"))
        return lines.selectExpr("*", "string(null) AS file")
    return _read_text_sheet_lines(spark, source, first_user_id)


def read_sheets(
    spark: SparkSession, source: Source, first_user_id: Column | int
) -> DataFrame:
    """Read ``user_id, item_id, title, rating``, with user IDs as in :func:`read_sheet_lines`."""
    source = Input.of(source)
    if source.is_parquet(spark):
        return source.counted(read_with_schema(spark, source.path, "personal_sheets"))
    parsed = parse_sheet_lines(_read_text_sheet_lines(spark, source, first_user_id))
    valid_df = source.accepted(
        parsed, expr("status != 'rejected'"), "comma-separated sheet"
    )
    return valid_df.select("user_id", "item_id", "title", "rating")
