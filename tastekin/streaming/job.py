"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastekin.settings import STATE_PARTITIONS
from tastekin.sources.tables import create_empty_df

# Late events are never dropped, so there are no watermarks and state is unbounded. RocksDB
# keeps state on disk instead of on the heap, and uploads only each micro-batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist and materialize a DataFrame, then unpersist it on exit."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to ``spark``, since a stream's own session does not optimize skewed joins."""
    empty_df = create_empty_df(spark, rows.schema.toDDL())
    return empty_df.union(rows)


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under ``path``.

    Spark replays an interrupted micro-batch with the same batch ID, and table writes are
    idempotent per batch ID. Restarting on the same path therefore neither loses nor duplicates data.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`transform` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all micro-batches stored so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query with trigger interval ``every``, such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops.

        The first run permanently fixes the number of state partitions: the session's shuffle
        partition count if set, otherwise ``STATE_PARTITIONS``.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        partition_settings = {
            "spark.sql.shuffle.partitions": str(STATE_PARTITIONS.of(self.spark))
        }
        with _apply_default_settings(self.spark, STATE_SETTINGS | partition_settings):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._take_batch)
                .option("checkpointLocation", f"{self.path}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _take_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Materialize so state is updated exactly once, even if the tables skip a replayed batch.
        with computed_once(_rebind_to_session(self.spark, rows)) as cached_df:
            self.store(cached_df, batch_id)
