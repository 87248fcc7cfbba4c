"""Baseline model that predicts a user's mean rating adjusted by the movie's mean deviation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr

from tastekin.functions.ratings import (
    Damping,
    damping,
    deviation,
    predicted_rating,
    round_score,
)
from tastekin.operators.deviations import compute_user_means, with_deviation
from tastekin.operators.joins import skew_safe_join

# Default feature values for users and movies missing from the training data.
COLD_START_DEFAULTS = {
    "user_mean": 0.0,
    "user_count": 0,
    "item_deviation": 0.0,
    "item_count": 0,
}


def global_mean(ratings: DataFrame) -> Column:
    """Return the mean of all ratings as a scalar subquery usable in any DataFrame."""
    return ratings.agg(avg("rating")).scalar()


def _item_aggregates() -> list[Column]:
    return [
        avg("rating").alias("item_mean"),
        avg("deviation").alias("item_deviation"),
        count("*").alias("item_count"),
    ]


@dataclass(frozen=True)
class BaselineModel:
    """The user and movie statistics of a fitted baseline.

    ``users`` has ``user_id, user_mean, user_count`` and ``items`` has ``item_id, item_mean,
    item_deviation, item_count``.
    """

    users: DataFrame
    items: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> "BaselineModel":
        """Fit the model to valid ratings without deduplicating them."""
        users = compute_user_means(ratings)
        return cls(
            users,
            with_deviation(ratings, users).groupBy("item_id").agg(*_item_aggregates()),
        )

    def features(self, pairs: DataFrame) -> DataFrame:
        """Join user and movie features to each row. Only ``item_mean`` can be null."""
        with_user = skew_safe_join(pairs, self.users, "user_id", "left")
        return skew_safe_join(with_user, self.items, "item_id", "left").fillna(
            COLD_START_DEFAULTS
        )

    def predict(
        self, pairs: DataFrame, damping_params: Damping | None = None
    ) -> DataFrame:
        """Add the features and a ``prediction``, optionally damped for movies with few ratings."""
        damping_factor = (
            damping("item_count", *damping_params) if damping_params else None
        )
        prediction = predicted_rating("item_deviation", trust=damping_factor)
        return self.features(pairs).withColumn("prediction", round_score(prediction))


def held_out_features(ratings: DataFrame, model_splits: Column) -> DataFrame:
    """Fit one baseline per value of ``split`` and add out-of-fold features to each rating.

    ``model_splits`` is an expression over ``split``: the array of other splits whose models train
    on a rating. All models are fitted together. One join attaches all of a user's means, so ratings
    are exploded only inside the aggregating task and the exploded rows are never shuffled.
    """
    user_means = (
        ratings.groupBy("user_id", "split")
        .agg(F.sum("rating").alias("total"), count("*").alias("n"))
        .select("user_id", "total", "n", explode(model_splits).alias("model"))
        .groupBy("user_id", "model")
        .agg(expr("sum(total) / sum(n) AS user_mean"))
        .groupBy("user_id")
        .agg(expr("map_from_entries(collect_list(struct(model, user_mean))) AS means"))
    )
    with_means = skew_safe_join(ratings, user_means, "user_id", "left")
    item_stats = (
        with_means.select(
            "item_id", "rating", "means", explode(model_splits).alias("model")
        )
        .withColumn("deviation", deviation(mean=expr("means[model]")))
        .groupBy("item_id", col("model").alias("split"))
        .agg(*_item_aggregates())
    )
    held_out = with_means.selectExpr(
        "item_id",
        "split",
        "rating",
        "coalesce(means[split], 0D) AS user_mean",
        "means[split] IS NULL AS is_cold_user",
    )
    features = skew_safe_join(held_out, item_stats, ["item_id", "split"], "left")
    return features.fillna(0, ["item_deviation", "item_count"])
