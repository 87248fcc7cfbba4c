"""Jobs that write ratings as delimited text."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count

from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.operators.joins import fill_missing_labels
from tastekin.operators.splitting import hold_out_latest
from tastekin.sources.inputs import InputError, Source, read_ratings
from tastekin.sources.reports import write_summary
from tastekin.sources.scratch import materialize

ROLES = ("train", "test")


def split_and_export(
    spark: SparkSession, ratings: Source, output: str, delimiter: str = "\t"
) -> DataFrame:
    """Export a train/test split for the evaluation jobs and return its rows.

    Each user's latest ratings are held out. Creates ``train`` and ``test`` directories under
    ``output``, with user, movie, rating and Unix timestamp in seconds on each line. The row count
    of each split is written to ``line_counts``.
    """
    if not re.fullmatch(r"[^0-9.\r\n-]+", delimiter):
        raise InputError(f"{delimiter!r} cannot separate numbers on a line")
    fields = (*USER_ITEM_KEY, "rating", "unix_seconds(rated_at) AS rated_seconds")
    split_df = hold_out_latest(read_ratings(spark, ratings)).selectExpr(
        *fields, "file_role"
    )
    split_df = materialize(split_df, "split")
    line = concat_ws(delimiter, *split_df.columns[:-1])
    for role in ROLES:
        split_df.filter(col("file_role") == role).select(line).write.text(
            f"{output}/{role}"
        )
    counts = split_df.groupBy("file_role").agg(count("*").alias("n_lines"))
    write_summary(
        fill_missing_labels(counts, "file_role", ROLES).fillna(0),
        f"{output}/line_counts",
    )
    return split_df
