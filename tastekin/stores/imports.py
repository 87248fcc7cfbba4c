"""Typed and quarantine tables for text lines ingested from external sites and personal sheets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tastekin.sources.batches import AppendTable, partition_by_key


class ImportedRatings:
    """Parsed rating lines: valid ones partitioned by file role, the rest quarantined as text."""

    KEYS = ("file_id", "line_no")

    def __init__(self, spark: SparkSession, path: str):
        key_schema = "file_id bigint, line_no bigint"
        self.accepted = AppendTable(
            spark,
            f"{path}/accepted",
            f"{key_schema}, user_id bigint, item_id bigint, rating double, rated_at timestamp, "
            "file_role string",
            partition_by=["file_role"],
            locality=partition_by_key("file_id"),
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", f"{key_schema}, status string, raw_line string"
        )
        self._routes = (
            (self.accepted, "status = 'ok'"),
            (self.quarantine, "status != 'ok'"),
        )

    def add_missing(self, parsed: DataFrame) -> None:
        """Append the lines that are not stored yet. ``parsed`` must already be deduplicated."""
        for table, condition in self._routes:
            table.add_missing(parsed.filter(condition), self.KEYS)

    def write(self, batch_id: int, parsed: DataFrame) -> None:
        """Write the lines as the given batch. The caller must ensure that they are new."""
        for table, condition in self._routes:
            table.write(batch_id, parsed.filter(condition))

    def tally(self) -> DataFrame:
        """Count stored lines and sum accepted ratings per file and status."""
        accepted = self.accepted.read().selectExpr(
            "file_id", "'ok' AS status", "rating"
        )
        quarantined = self.quarantine.read().select("file_id", "status")
        return (
            accepted.unionByName(quarantined, allowMissingColumns=True)
            .groupBy("file_id", "status")
            .agg(count("*").alias("n_lines"), F.sum("rating").alias("rating_sum"))
        )


class ImportedSheets:
    """Parsed personal sheet lines, split into ratings, unrated candidates and quarantined text."""

    KEYS = ("user_id", "line_no")

    def __init__(self, spark: SparkSession, path: str):
        key_schema = "user_id bigint, line_no bigint"
        movie_schema = "item_id bigint, title string"
        make_table = partial(AppendTable, spark, locality=partition_by_key("user_id"))
        self.ratings = make_table(
            f"{path}/ratings", f"{key_schema}, {movie_schema}, rating double"
        )
        self.candidates = make_table(
            f"{path}/candidates", f"{key_schema}, {movie_schema}"
        )
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", f"{key_schema}, raw_line string"
        )

    def add_missing(self, parsed: DataFrame) -> None:
        """Append the lines that are not stored yet. ``parsed`` must already be deduplicated."""
        routes = {
            "rated": self.ratings,
            "unrated": self.candidates,
            "rejected": self.quarantine,
        }
        for status, table in routes.items():
            table.add_missing(parsed.filter(col("status") == status), self.KEYS)
