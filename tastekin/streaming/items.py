"""Streaming jobs that compute per-movie rating statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from tastekin.functions.periods import MICROS_PER_HOUR, utc_day
from tastekin.operators.cleaning import USER_ITEM_KEY, get_rated_pairs
from tastekin.operators.events import counted_ratings
from tastekin.operators.ranking import top_per_group
from tastekin.sources.batches import (
    AppendTable,
    KeyedTable,
    TotalsTable,
    partition_by_day,
)
from tastekin.sources.tables import SCHEMAS
from tastekin.streaming.job import StreamJob


class DailyItemRatings(StreamJob):
    """Aggregate the rating count and average per movie and UTC day.

    Events that arrive more than ``late_hours`` late are counted and stored separately.
    """

    def __init__(self, spark: SparkSession, path: str, late_hours: int = 168):
        super().__init__(spark, path)
        delay_expr = "unix_micros(received_at) - unix_micros(rated_at)"
        self._is_late = f"({delay_expr} > {late_hours * MICROS_PER_HOUR})"
        self.late_events = AppendTable(
            spark, f"{path}/late_events", SCHEMAS["rating_events"]
        )
        self.days = TotalsTable(
            spark,
            f"{path}/days",
            "item_id bigint, rating_day date, n_ratings bigint, rating_sum double, "
            "avg_rating double, n_late bigint",
            ["item_id", "rating_day"],
            derived={"avg_rating": "try_divide(rating_sum, n_ratings)"},
            locality=partition_by_day("rating_day"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return counted_ratings(stream).withColumn("rating_day", utc_day("rated_at"))

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.late_events.write(batch_id, rows.filter(self._is_late))
        deltas = rows.selectExpr(
            "item_id",
            "rating_day",
            f"bigint(NOT {self._is_late}) AS n_ratings",
            f"if({self._is_late}, 0, rating) AS rating_sum",
            f"bigint({self._is_late}) AS n_late",
        )
        self.days.add(batch_id, deltas)

    def result(self) -> DataFrame:
        return self.days.read().drop("rating_sum")


class TrendingItems(StreamJob):
    """Rank each day's top ``n`` movies by distinct raters over a trailing window of ``days`` days.

    The job logs the days on which each user rated each movie, so a rater counts once per window.
    Window counts only increase, so only movies in the current micro-batch can enter the top ``n``.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = 7, n: int = 10):
        super().__init__(spark, path)
        self._days, self._n = days, n
        metrics_schema = (
            "item_id bigint, n_raters bigint, n_ratings bigint, avg_rating double"
        )
        self._log = AppendTable(
            spark,
            f"{path}/log",
            "user_id bigint, item_id bigint, day date",
            locality=partition_by_day("day"),
        )
        self.windows = TotalsTable(
            spark,
            f"{path}/windows",
            f"last_day date, {metrics_schema}, rating_sum double",
            ["last_day", "item_id"],
            derived={"avg_rating": "rating_sum / n_ratings"},
            locality=partition_by_day("last_day"),
        )
        self.charts = KeyedTable(
            spark,
            f"{path}/charts",
            f"last_day date, rank int, {metrics_schema}",
            ["last_day", "rank"],
            locality=partition_by_day("last_day"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return counted_ratings(stream).select(
            *USER_ITEM_KEY, "rating", utc_day("rated_at").alias("day")
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self._log.write(batch_id, rows)
        max_offset = self._days - 1
        nearby_days = rows.selectExpr(
            f"explode(sequence(day - {max_offset}, day + {max_offset})) AS day"
        )
        self.windows.add(
            batch_id,
            self._additions(rows, self._log.read(batch_id - 1, near=nearby_days)),
        )
        changes = self.windows.changes(batch_id)
        unchanged_top_items = (
            self.charts.read(batch_id - 1, near=changes)
            .join(changes.select("last_day").distinct(), "last_day", "left_semi")
            .join(changes, ["last_day", "item_id"], "left_anti")
        )
        candidates = unchanged_top_items.unionByName(
            changes, allowMissingColumns=True
        ).drop("is_deleted")
        order_by = [desc("n_raters"), "item_id"]
        self.charts.write(
            batch_id, top_per_group(candidates, ["last_day"], order_by, self._n)
        )

    def _additions(self, rows: DataFrame, prior_ratings: DataFrame) -> DataFrame:
        """Compute this micro-batch's metric deltas per user, movie and window."""
        group_keys = [*USER_ITEM_KEY, "last_day"]
        window_end_expr = f"explode(sequence(day, day + {self._days - 1})) AS last_day"
        seen_raters = prior_ratings.join(
            get_rated_pairs(rows), USER_ITEM_KEY, "left_semi"
        )
        seen_raters = seen_raters.selectExpr(
            *USER_ITEM_KEY, window_end_expr, "0L AS n_raters"
        ).distinct()
        return (
            rows.selectExpr("*", window_end_expr)
            .groupBy(group_keys)
            .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
            .join(seen_raters, group_keys, "left")
            .fillna(1, ["n_raters"])
        )

    def result(self) -> DataFrame:
        return self.charts.read()
