"""Streaming jobs that maintain current ratings and their averages from rate and retract events."""

from pyspark.sql import DataFrame, SparkSession

from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.operators.events import winning_events
from tastekin.sources.batches import KeyedTable, TotalsTable, partition_by_key
from tastekin.stores.ratings import CURRENT_RATINGS, RatingStore, rating_differences
from tastekin.streaming.job import StreamJob


class CurrentRatings(StreamJob):
    """Maintain a table of current ratings, starting from an empty table.

    Streaming state holds the latest event for each user-item pair, including retractions. Each
    micro-batch writes only the affected pairs and never reads the table.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/current", CURRENT_RATINGS, USER_ITEM_KEY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return winning_events(stream)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, rows.selectExpr("*", "rating IS NULL AS is_deleted"))

    def result(self) -> DataFrame:
        return self.table.read()


class RunningAverages(StreamJob):
    """Maintain global, per-user and per-movie averages of current ratings, seeded from history."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        self.ratings = RatingStore(spark, path)
        self.means = TotalsTable(
            spark,
            f"{path}/means",
            "side string, key_id bigint, n_ratings bigint, rating_sum double, avg_rating double",
            ["side", "key_id"],
            derived={"avg_rating": "try_divide(rating_sum, n_ratings)"},
            empty_when="n_ratings = 0",
            locality=partition_by_key("key_id"),
        )
        self.ratings.load_history(history)
        self._follow_ratings(0)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, rows: DataFrame, batch_id: int) -> None:
        table_batch_id = batch_id + 1  # Batch 0 is reserved for the historical load.
        self.ratings.apply(rows, table_batch_id)
        self._follow_ratings(table_batch_id)

    def _follow_ratings(self, batch_id: int) -> None:
        unpivot_expr = (
            "stack(3, 'user', user_id, 'item', item_id, 'global', 0L) AS (side, key_id)"
        )
        deltas = rating_differences(self.ratings.changes(batch_id))
        self.means.add(batch_id, deltas.selectExpr("*", unpivot_expr))

    def result(self) -> DataFrame:
        return self.means.read().drop("rating_sum")
