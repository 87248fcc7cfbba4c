"""Intermediate results persisted to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tastekin.settings import overridden
from tastekin.sources.filesystem import Folder

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_roots_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastekin-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_roots_lock:
        if cache_key not in _scratch_roots:
            root = Folder(spark, checkpoint_dir).child(f"tastekin-{uuid.uuid4().hex}")
            root.create_temporary()
            _scratch_roots[cache_key] = root.path
    return f"{_scratch_roots[cache_key]}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike a checkpoint, a Parquet table allows downstream column pruning and gives Spark accurate
    size statistics for choosing a join strategy.
    """
    return write_table(df, scratch_path(df.sparkSession, label))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each action instead of at garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


class IterationScratchTable:
    """A scratch table replaced on each iteration to free the previous iteration's storage."""

    def __init__(self, label: str):
        self._label = label
        self._folder: Folder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """:func:`materialize` ``df``, then delete the previous table, which ``df`` may read."""
        new_dir = Folder(df.sparkSession, scratch_path(df.sparkSession, self._label))
        new_dir.create_temporary()
        materialized_df = write_table(df, f"{new_dir.path}/rows")
        previous_dir, self._folder = self._folder, new_dir
        if previous_dir:
            previous_dir.discard()
        return materialized_df
