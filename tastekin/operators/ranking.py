"""Ranks and running totals that avoid shuffling a whole group or table into one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tastekin.sources.scratch import materialize

# Spark applies a rank limit before the shuffle only if the limit is below this setting.
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUM_SALTS = 256


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in the column ``rank``.

    Each task keeps only its local top ``n`` rows per group before the shuffle. When the limit is
    too large for Spark to push down, a first pass over salted groups has the same effect.
    """

    def limit_per_group(input_df: DataFrame, *salt: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, *salt).orderBy(*order_by)
        )
        return input_df.withColumn(rank, row_number).filter(f"{rank} <= {n}")

    if n >= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        df = limit_per_group(df, pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
    return limit_per_group(df)


def mark_best(trials: DataFrame, error_col: str, *tiebreak_cols: str) -> DataFrame:
    """Add ``is_best``, which is true only for the row with the lowest non-null ``error_col``."""
    trials = materialize(trials, "trials")
    sort_key = struct(error_col, *tiebreak_cols)
    best_key = trials.filter(col(error_col).isNotNull()).agg(F.min(sort_key)).scalar()
    return trials.withColumn("is_best", sort_key.eqNullSafe(best_key))


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add an inclusive cumulative sum for each of ``amounts``, named after its keyword.

    Sums restart for each group in ``group_cols``. ``order_by`` must not have ties. The table is
    range-partitioned and materialized to keep the partition boundaries stable. Each partition is
    summed independently, then its first group is offset by that group's total in the preceding
    partitions. The offsets have at most one row per partition and are broadcast.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_piece", struct("_range", *group_cols)
    )
    preceding_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy("_range", *group_cols)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            struct("_range", *group_cols).alias("_piece"),
            count("*").over(preceding_window).alias("_n_before"),
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
            ).alias("_carry"),
        )
        .filter("_n_before > 0")
    )
    running_window = Window.partitionBy("_range", *group_cols).orderBy(*order_by)
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        name: F.sum(amount).over(running_window) + zeroifnull(col("_carry")[name])
        for name, amount in amounts.items()
    }
    offsets = broadcast(materialize(offsets, "carries"))
    with_totals = partitioned.join(offsets, "_piece", "left").withColumns(
        running_totals
    )
    return with_totals.drop("_range", "_piece", "_n_before", "_carry")


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a contiguous, zero-based row index. Ties in ``order_by`` are broken arbitrarily.

    The table is range-partitioned, sorted and numbered within each partition, then materialized.
    Only each partition's first id and row count are collected to compute the offsets.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_range": spark_partition_id(), index_col: monotonically_increasing_id()}
    partitioned = materialize(partitioned.withColumns(id_cols), "ranges")
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(index_col), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = {
        partition_id: start - first_id
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    global_index = col(index_col) + expr(f"array({offsets_sql})[_range]")
    return partitioned.withColumn(index_col, global_index).drop("_range")
