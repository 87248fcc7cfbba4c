"""JSON reports: a directory of JSON Lines files with one object per result row."""

from pyspark.sql import DataFrame


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame of any size as JSON Lines and read it back. Fails if ``path`` exists."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_summary(df: DataFrame, path: str) -> DataFrame:
    """Write a small, fixed-size DataFrame as a single file, sorted by its first column."""
    return write_report(df.coalesce(1).sortWithinPartitions(df.columns[0]), path)
