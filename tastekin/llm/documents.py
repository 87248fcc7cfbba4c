"""Helpers for document DataFrames: join keys, column packing and deterministic sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    desc,
    floor,
    lit,
    log2,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tastekin.functions.hashing import uniform

MAX_STRATA = 1000
_LEVELS_PER_HALVING = 64


def text_column(name: str = "text") -> Column:
    """Return a column as valid UTF-8 text, replacing nulls with an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def document_key() -> Column:
    """Build a non-null ``document`` join key, shared only by rows with the same id and text."""
    key = struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("digest")
    )
    return key.alias("document")


def pack_columns(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``working_cols``."""
    return df.select(struct("*").alias("row"), *working_cols)


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, replacing columns of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *result_cols
    )


def bounded_sample(df: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample at most ``limit`` rows by ``doc_id``, for each non-null value of ``per`` if given.

    Each row is hashed to a level, with each level about 1% rarer than the one below. The sample is
    all rows at or above the lowest level that fits the limit, so it is deterministic and only
    counts are shuffled. Raises ``ValueError`` if ``per`` has more than ``MAX_STRATA`` values.
    """
    stratum = col(per).cast("string") if per else lit("")
    level = floor(-_LEVELS_PER_HALVING * log2(1 - uniform("sample", "doc_id")))
    counts = df.groupBy(stratum.alias("stratum"), level.alias("level")).count()
    level_window = Window.partitionBy("stratum").orderBy(desc("level"))
    min_levels = (
        counts.withColumn("taken", F.sum("count").over(level_window))
        .filter(f"taken <= {limit} AND stratum IS NOT NULL")
        .groupBy("stratum")
        .agg(F.min("level"))
        .take(MAX_STRATA + 1)
    )
    if len(min_levels) > MAX_STRATA:
        raise ValueError(f"{per} has more than {MAX_STRATA} different values")
    thresholds = create_map(*(lit(value) for pair in min_levels for value in pair))
    return df.filter(level >= thresholds.cast("map<string, bigint>")[stratum])


def sample_texts(documents: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``candidates`` and join in their ``text`` on ``doc_id``.

    The sample is broadcast to avoid shuffling the text.
    """
    sample = bounded_sample(candidates, limit)
    return documents.select("doc_id", "text").join(broadcast(sample), "doc_id")
