"""Streaming jobs that track per-user rating activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_if, expr, lag, unix_micros

from tastekin.functions.periods import MICROS_PER_MINUTE, time_slot
from tastekin.operators.cleaning import (
    USER_ITEM_KEY,
    get_rated_pairs,
    filter_valid_ratings,
)
from tastekin.operators.events import counted_ratings
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.ranking import top_per_group
from tastekin.operators.sheets import REQUIRED_RATINGS
from tastekin.sources.batches import AppendTable, KeyedTable, partition_by_key
from tastekin.streaming.job import StreamJob

_BY_USER = partition_by_key("user_id")


def _read_for_users(rows: DataFrame, table: KeyedTable, as_of: int) -> DataFrame:
    users = rows.select("user_id").distinct()
    return skew_safe_join(table.read(as_of, near=rows), users, "user_id", "left_semi")


class RatingSessions(StreamJob):
    """Sessionize each user's ratings, splitting on inactivity gaps longer than ``gap_minutes``.

    State holds one aggregate per user and time slot. Slots are as wide as the gap, so ratings in
    the same slot always share a session. Each micro-batch rebuilds its users' sessions from their
    slots, so a late rating can merge two sessions. The number of slots per user is bounded by
    the time span, regardless of how many ratings they send.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30):
        super().__init__(spark, path)
        self._gap = gap_minutes * MICROS_PER_MINUTE
        self.slots = KeyedTable(
            spark,
            f"{path}/slots",
            "user_id bigint, slot bigint, first_at timestamp, last_at timestamp, n_ratings bigint, "
            "rating_sum double, lowest double, highest double",
            ["user_id", "slot"],
            locality=_BY_USER,
        )
        self.sittings = KeyedTable(
            spark,
            f"{path}/sittings",
            "user_id bigint, started_at timestamp, ended_at timestamp, n_ratings bigint, "
            "avg_rating double, is_uniform boolean",
            ["user_id", "started_at"],
            locality=_BY_USER,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            counted_ratings(stream)
            .groupBy("user_id", time_slot("rated_at", self._gap).alias("slot"))
            .agg(
                F.min("rated_at").alias("first_at"),
                F.max("rated_at").alias("last_at"),
                count("*").alias("n_ratings"),
                F.sum("rating").alias("rating_sum"),
                F.min("rating").alias("lowest"),
                F.max("rating").alias("highest"),
            )
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.slots.write(batch_id, rows)
        sessions = self._joined_up(_read_for_users(rows, self.slots, batch_id))
        self.sittings.write_difference(
            batch_id, _read_for_users(rows, self.sittings, batch_id - 1), sessions
        )

    def result(self) -> DataFrame:
        return self.sittings.read()

    def _joined_up(self, slots: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("slot")
        idle_micros = unix_micros("first_at") - lag(unix_micros("last_at")).over(
            user_window
        )
        return (
            slots.withColumn(
                "sitting", count_if(idle_micros > self._gap).over(user_window)
            )
            .groupBy("user_id", "sitting")
            .agg(
                F.min("first_at").alias("started_at"),
                F.max("last_at").alias("ended_at"),
                F.sum("n_ratings").alias("n_ratings"),
                expr("sum(rating_sum) / sum(n_ratings) AS avg_rating"),
                expr("min(lowest) = max(highest) AS is_uniform"),
            )
            .drop("sitting")
        )


class ReadyUsers(StreamJob):
    """Record when users with fewer than ``required`` rated movies in the history reach that count."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        history: DataFrame,
        required: int = REQUIRED_RATINGS,
    ):
        super().__init__(spark, path)
        self._required = required
        self.known = AppendTable(
            spark,
            f"{path}/known",
            "user_id bigint, known_items array<bigint>",
            locality=_BY_USER,
        )
        self.gained = KeyedTable(
            spark,
            f"{path}/gained",
            "user_id bigint, item_id bigint, n_known bigint, gained_at timestamp",
            USER_ITEM_KEY,
            locality=_BY_USER,
        )
        self.ready = KeyedTable(
            spark,
            f"{path}/ready",
            "user_id bigint, n_known bigint, ready_at timestamp, n_items bigint",
            ["user_id"],
        )
        # A user with `required` movies is already ready, so it does not matter which ones are kept.
        known_items = (
            top_per_group(
                get_rated_pairs(filter_valid_ratings(history)),
                ["user_id"],
                ["item_id"],
                required,
            )
            .groupBy("user_id")
            .agg(collect_list("item_id").alias("known_items"))
        )
        self.known.write(0, known_items)

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_ratings = filter_valid_ratings(stream.filter("kind = 'rate'"))
        return valid_ratings.groupBy(USER_ITEM_KEY).agg(
            F.min("received_at").alias("gained_at")
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        new_pairs = (
            skew_safe_join(rows, self.known.read(near=rows), "user_id", "left")
            .withColumn("n_known", expr("bigint(coalesce(array_size(known_items), 0))"))
            .filter(f"n_known < {self._required}")
            .filter("known_items IS NULL OR NOT array_contains(known_items, item_id)")
        )
        self.gained.write(batch_id, new_pairs)
        accumulated_pairs = _read_for_users(
            self.gained.changes(batch_id), self.gained, batch_id
        )
        ready_users = (
            top_per_group(accumulated_pairs, ["user_id"], ["gained_at"], self._required)
            .filter(f"n_known + rank = {self._required}")
            .selectExpr("user_id", "n_known", "gained_at AS ready_at")
        )
        item_counts = accumulated_pairs.groupBy("user_id").agg(
            expr("max(n_known) + count(*) AS n_items")
        )
        self.ready.write(batch_id, ready_users.join(item_counts, "user_id"))

    def result(self) -> DataFrame:
        return self.ready.read()
