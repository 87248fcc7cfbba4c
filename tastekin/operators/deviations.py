"""Rating deviations from each user's mean, and the user vectors built from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from tastekin.functions.ratings import deviation
from tastekin.operators.cleaning import (
    RECENCY_COLUMNS,
    USER_ITEM_KEY,
    get_latest_ratings,
)
from tastekin.operators.grouping import AttachAggregates, apply_with_group_aggregates
from tastekin.operators.joins import skew_safe_join
from tastekin.sources.scratch import materialize

# A user is balanced if their deviations sum to less than this in absolute value.
BALANCE_TOLERANCE = 0.000001

L2_NORM_SQL = "sqrt(sum(deviation * deviation))"


def compute_user_means(ratings: DataFrame) -> DataFrame:
    """Return each user's mean rating and rating count as ``user_id, user_mean, user_count``."""
    return ratings.groupBy("user_id").agg(
        avg("rating").alias("user_mean"), count("*").alias("user_count")
    )


def with_deviation(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Join the columns of ``users``, including ``user_mean``, and add each rating's ``deviation``."""
    return skew_safe_join(ratings, users, "user_id").withColumn(
        "deviation", deviation()
    )


def compute_unit_deviations(
    ratings: DataFrame,
    recency: Sequence[str] = RECENCY_COLUMNS,
    mute_balanced: bool = False,
) -> DataFrame:
    """Keep the latest of the valid ratings and add ``user_mean, set_size, deviation, unit_deviation``.

    Unit deviations are L2-normalized per user, so cosine similarity reduces to a dot product. The
    vector is zero for a user who always gives the same rating and, with ``mute_balanced``, for one
    whose deviations sum to zero. Such users have zero similarity to every other user.
    """
    has_signal = (
        f"abs(total) >= {BALANCE_TOLERANCE}" if mute_balanced else "squares > 0"
    )

    def normalize(df: DataFrame, attach: AttachAggregates) -> DataFrame:
        user_stats = {"user_mean": avg("rating"), "set_size": count("*")}
        deviation_sums = {
            "total": F.sum("deviation"),
            "squares": expr("sum(deviation * deviation)"),
        }
        df = attach(get_latest_ratings(df, recency), user_stats).withColumn(
            "deviation", deviation()
        )
        return attach(df, deviation_sums).selectExpr(
            *df.columns,
            f"if({has_signal}, deviation / sqrt(squares), 0D) AS unit_deviation",
        )

    return apply_with_group_aggregates(
        ratings.select(*USER_ITEM_KEY, "rating", *recency), "user_id", normalize
    )


def build_user_vectors(
    ratings: DataFrame,
    recency: Sequence[str] = RECENCY_COLUMNS,
    mute_balanced: bool = False,
) -> DataFrame:
    """Materialize :func:`compute_unit_deviations` for reuse by the neighbourhood operators."""
    return materialize(
        compute_unit_deviations(ratings, recency, mute_balanced), "vectors"
    )


def get_vector_means(vectors: DataFrame) -> DataFrame:
    """Return ``user_id, user_mean`` for every user with a vector."""
    return vectors.groupBy("user_id").agg(F.max("user_mean").alias("user_mean"))
