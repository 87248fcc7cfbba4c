"""Streaming ingestion of raw rating lines."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.operators.audits import parse_delivered_lines
from tastekin.stores.imports import ImportedRatings
from tastekin.streaming.job import StreamJob, computed_once


class LineIngestion(StreamJob):
    """Deduplicate lines, parse them using the ``files`` manifest, and quarantine invalid ones."""

    def __init__(self, spark: SparkSession, path: str, files: DataFrame):
        super().__init__(spark, path)
        self._files = files
        self.imported = ImportedRatings(spark, path)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(list(ImportedRatings.KEYS))

    def store(self, rows: DataFrame, batch_id: int) -> None:
        with computed_once(parse_delivered_lines(rows, self._files)) as parsed:
            self.imported.write(batch_id, parsed)

    def result(self) -> DataFrame:
        return self.imported.tally()
