"""Joins and unions shared by the other operators."""

import re
import zlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from tastekin.functions.hashing import hash_bucket

_BYTES_PER_NUMBER = 8
_FILTER_BUCKETS = 2**18


def fits_broadcast(table: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows`` rows of a numeric table fit the session's broadcast threshold."""
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit)
    return n_rows * _BYTES_PER_NUMBER * (len(table.columns) + 1) <= threshold_bytes


def skew_safe_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``table`` to ``df`` on integer keys that may be heavily skewed in ``df``.

    Adaptive query execution (AQE) broadcasts a table that turns out to be small, and otherwise
    splits skewed partitions across tasks. It only splits them if neither of the join's shuffles is
    shared, and an aggregation or another join on the same key would share one. Both sides therefore
    XOR the join key with a mask derived from the column names and join type: the same rows match,
    but the join gets its own shuffles.

    Iterative callers that know the table's row count can pass ``table_rows``. A small table is then
    broadcast up front, which avoids shuffling ``df`` in every iteration before AQE sees its size.
    """
    aliases = {key: f"_{key}" for key in ([on] if isinstance(on, str) else on)}
    mask = zlib.crc32(repr((df.columns, table.columns, how)).encode())
    condition = " AND ".join(
        f"{key} ^ {mask} = {alias} ^ {mask}" for key, alias in aliases.items()
    )
    table = table.withColumnsRenamed(aliases)
    if table_rows is not None and fits_broadcast(table, table_rows):
        table = broadcast(table)
    return df.join(table, expr(condition), how).drop(*aliases.values())


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` by the single column of ``keys``, allowing false positives.

    ``df`` is not shuffled. Only the occupied hash buckets are broadcast, so any number of keys is
    safe, and a small key set leaves few rows for the exact join that follows.
    """
    bucket = hash_bucket(keys.columns[0], _FILTER_BUCKETS)
    used_buckets = keys.select(bucket.alias("_in_use")).distinct()
    return df.join(broadcast(used_buckets), bucket == col("_in_use"), "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def fill_missing_labels(totals: DataFrame, column: str, labels: Sequence) -> DataFrame:
    """Ensure a small report has a row for each label, with null values for missing labels."""
    all_labels = totals.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(labels)))
    )
    return all_labels.toDF(column).join(totals, column, "left")
