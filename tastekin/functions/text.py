"""Column expressions for parsing delimited text and movie titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    when,
)

# Optional padding around a field: spaces and ASCII control characters below 0x20.
PADDING = r"[\x00-\x20]*+"

# Patterns for an input id (18 digits always fit in a bigint), a signed integer, a rating, and
# the year at the end of a title.
WHOLE_NUMBER = rf"\A{PADDING}[0-9]{{1,18}}{PADDING}\z"
SIGNED_INTEGER = rf"\A{PADDING}-?[0-9]++{PADDING}\z"
DECIMAL_NUMBER = rf"\A{PADDING}[0-9]++(\.[0-9]++)?{PADDING}\z"
TITLE_YEAR = r"\(([0-9]{4})\) *\z"

# One CSV field: either quoted with inner quotes doubled, or containing no quotes or commas.
# The quantifiers are possessive, so a title of any length is matched without backtracking.
CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def strip_padding(text: Column | str) -> Column:
    """Strip leading and trailing padding."""
    return regexp_extract(text, r"(?s)[^\x00-\x20](.*[^\x00-\x20])?", 0)


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only padding."""
    return text.isNull() | text.rlike(rf"\A{PADDING}\z")


def split_on_literal(text: Column | str, separator: Column | str, limit: int) -> Column:
    """Split on a literal separator into at most ``limit`` fields; the last holds the remainder."""
    return split(text, regexp_replace(separator, r"(\p{Punct})", r"\\$1"), limit)


def whole_number(field: Column) -> Column:
    """Parse an optionally padded field of up to 18 ASCII digits as a bigint; null if invalid."""
    return when(field.rlike(WHOLE_NUMBER), field.try_cast("bigint"))


def signed_number(field: Column) -> Column:
    """Parse a field like :func:`whole_number`, but accept the full signed bigint range."""
    return when(field.rlike(SIGNED_INTEGER), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse an optionally padded field such as ``4`` or ``3.50`` as a double; null if invalid."""
    return when(field.rlike(DECIMAL_NUMBER), field.try_cast("double"))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field that matches :data:`CSV_FIELD`."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def extract_release_year(title: Column | str = "title") -> Column:
    """Extract the year in parentheses at the end of a title; null if absent."""
    return regexp_extract(title, TITLE_YEAR, 1).try_cast("int")
