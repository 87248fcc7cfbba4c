"""Partitioning for stages whose cost Spark cannot estimate from their input size."""

import math

from pyspark.sql import DataFrame, SparkSession

# Maximum tasks per core in a stage, unless the session is configured with more shuffle partitions.
_MAX_TASKS_PER_CORE = 32


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def partition_count(spark: SparkSession, total_size: float, target_size: int) -> int:
    """Return the partition count for ``target_size``, rounded up to a multiple of the cores."""
    cores = core_count(spark)
    return max(math.ceil(total_size / target_size / cores), 1) * cores


def task_count(spark: SparkSession, n_partitions: int) -> int:
    """Return the number of tasks: one per partition, capped at what a shuffle can handle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        n_partitions, max(shuffle_partitions, _MAX_TASKS_PER_CORE * core_count(spark))
    )


def repartition_by_tile(df: DataFrame, n_tiles: int) -> DataFrame:
    """Repartition by ``tile`` id (0 to ``n_tiles`` - 1), more evenly than hash partitioning."""
    return df.repartitionById(task_count(df.sparkSession, n_tiles), "tile")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a fan-out step, even if the input is small.

    Uses the session's shuffle partition count if it exceeds the number of cores.
    """
    shuffle_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions", "1")
    )
    return df.repartition(max(core_count(df.sparkSession), shuffle_partitions), *keys)
