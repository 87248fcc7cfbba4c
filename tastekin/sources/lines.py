"""Parse text lines from rating files and personal sheets into typed rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    regexp_extract,
    size,
    timestamp_seconds,
    when,
)

from tastekin.functions.ratings import is_valid_rating
from tastekin.functions.text import (
    CSV_FIELD,
    parse_decimal,
    is_blank,
    split_on_literal,
    strip_padding,
    unquote_field,
    whole_number,
)

# A sheet line: item, title and an optional rating.
SHEET_LINE_PATTERN = rf"\A({CSV_FIELD}),({CSV_FIELD})(?:,({CSV_FIELD}))?\z"

# Unix timestamps for the first second of year 1 and the last second of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def parse_rating_lines(
    lines: DataFrame, parse_int: Callable[[Column], Column] = whole_number
) -> DataFrame:
    """Split each ``raw_line`` on its ``field_sep`` into user, movie, rating and epoch seconds.

    Adds ``status``, which is ``ok`` or the first validation error, and ``user_id``, ``item_id``,
    ``rating`` and ``rated_at``, which are null unless the line is ``ok``. The timestamp is
    optional and never invalidates a line. ``parse_int`` parses the IDs and the timestamp.
    """
    fields = col("fields")
    user, item, rating, seconds = (get(fields, index) for index in range(4))
    status = (
        when(expr("field_sep IS NULL OR field_sep = ''"), "unknown_file")
        .when(is_blank(col("raw_line")), "blank")
        .when(size(fields) < 3, "short")
        .when(expr("user_id IS NULL OR item_id IS NULL"), "bad_id")
        .when(col("rating").isNull(), "bad_rating")
        .when(~is_valid_rating(), "out_of_range")
        .otherwise("ok")
    )
    parsed_columns = {
        "user_id": parse_int(user),
        "item_id": parse_int(item),
        "rating": parse_decimal(rating),
        "rated_at": timestamp_seconds(
            when(
                parse_int(seconds).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
                parse_int(seconds),
            )
        ),
    }
    return (
        lines.withColumn("fields", split_on_literal("raw_line", "field_sep", limit=5))
        .withColumns(parsed_columns)
        .withColumn("status", status)
        .withColumns(
            {name: expr(f"if(status = 'ok', {name}, null)") for name in parsed_columns}
        )
        .drop("fields")
    )


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` as ``item,title[,rating]``, where the title may be quoted.

    Adds ``status`` (``rated``, ``unrated`` or ``rejected``) and ``item_id``, ``title`` and
    ``rating``, which are null for a rejected line.
    """
    field_names = ("item_field", "title_field", "rating_field")
    item, title, rating = map(col, field_names)
    line = strip_padding("raw_line")
    status = (
        when(whole_number(item).isNull(), "rejected")
        .when(rating == "", "unrated")
        .when(is_valid_rating(parse_decimal(rating)), "rated")
        .otherwise("rejected")
    )
    is_valid = col("status") != "rejected"
    return (
        lines.withColumns(
            {
                name: regexp_extract(line, SHEET_LINE_PATTERN, group)
                for group, name in enumerate(field_names, 1)
            }
        )
        .withColumns(
            {name: strip_padding(unquote_field(col(name))) for name in field_names}
        )
        .withColumn("status", status)
        .withColumns(
            {
                "item_id": when(is_valid, whole_number(item)),
                "title": when(is_valid & (title != ""), title),
                "rating": when(is_valid, parse_decimal(rating)),
            }
        )
        .drop(*field_names)
    )
