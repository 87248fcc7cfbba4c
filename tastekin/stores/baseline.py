"""User means and movie deviations synced with a :class:`~tastekin.stores.ratings.RatingStore`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastekin.functions.ratings import round_score
from tastekin.operators.deviations import with_deviation
from tastekin.sources.batches import TotalsTable, partition_by_key
from tastekin.stores.ratings import RatingStore, rating_differences


class BaselineStore:
    """The baseline model persisted as two tables, each with one batch per ratings batch."""

    def __init__(self, spark: SparkSession, path: str, ratings: RatingStore):
        self._ratings = ratings
        self.users = TotalsTable(
            spark,
            f"{path}/user_means",
            "user_id bigint, n_ratings bigint, rating_sum double, user_mean double",
            ["user_id"],
            derived={"user_mean": "try_divide(rating_sum, n_ratings)"},
            empty_when="n_ratings = 0",
            locality=partition_by_key("user_id"),
        )
        self.items = TotalsTable(
            spark,
            f"{path}/item_deviations",
            "item_id bigint, n_ratings bigint, deviation_sum double, item_deviation double",
            ["item_id"],
            derived={"item_deviation": "try_divide(deviation_sum, n_ratings)"},
            empty_when="n_ratings = 0",
            locality=partition_by_key("item_id"),
        )

    def catch_up(self) -> None:
        """Apply all unprocessed ratings batches. Safe to rerun after an interruption.

        A rating change shifts the user's mean and therefore all of their deviations, so affected
        users' old deviations are subtracted from the movie totals and their new ones are added.
        """
        for batch_id in self._ratings.batches()[self.items.next_batch() :]:
            self.users.add(
                batch_id, rating_differences(self._ratings.changes(batch_id))
            )
            new_means = self.users.changes(batch_id)
            old_means = self.users.read(batch_id - 1, new_means).join(
                new_means, "user_id", "left_semi"
            )
            reversals = self._deviations(batch_id - 1, old_means, sign=-1)
            self.items.add(
                batch_id, reversals.union(self._deviations(batch_id, new_means, sign=1))
            )

    def _deviations(self, batch_id: int, user_means: DataFrame, sign: int) -> DataFrame:
        ratings = self._ratings.current(batch_id, near=user_means)
        deviations = with_deviation(ratings, user_means.select("user_id", "user_mean"))
        return deviations.selectExpr(
            "item_id", f"{sign}L AS n_ratings", f"{sign} * deviation AS deviation_sum"
        )

    def drift_since(self, batch_id: int) -> DataFrame:
        """Return each movie's count and mean deviation as of ``batch_id`` (old) and now (new)."""

        def select_stats(items: DataFrame, prefix: str) -> DataFrame:
            return items.select(
                "item_id",
                col("n_ratings").alias(f"{prefix}_count"),
                round_score("item_deviation").alias(f"{prefix}_deviation"),
            )

        old = select_stats(self.items.read(batch_id), "old")
        new = select_stats(self.items.read(), "new")
        joined = old.join(new, "item_id", "full").fillna(0)
        return joined.select(
            "item_id", "old_count", "new_count", "old_deviation", "new_deviation"
        )
