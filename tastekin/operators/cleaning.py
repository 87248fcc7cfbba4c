"""Validation, deduplication and holdout splitting of ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from tastekin.functions.hashing import uniform
from tastekin.functions.ratings import is_valid_rating

USER_ITEM_KEY = ["user_id", "item_id"]
RECENCY_COLUMNS = ("rated_at",)


def has_ids() -> Column:
    return expr("user_id IS NOT NULL AND item_id IS NOT NULL")


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Return rows with non-null ids and a rating on the star scale, keeping duplicates."""
    return df.filter(has_ids() & is_valid_rating())


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, item_id`` pairs."""
    return ratings.select(USER_ITEM_KEY).distinct()


def get_latest_ratings(
    ratings: DataFrame, recency: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the latest ``rating`` per user and movie by ``recency``, taking the highest on ties."""
    latest = F.max(struct(*recency, "rating")).alias("winner")
    return (
        ratings.groupBy(USER_ITEM_KEY)
        .agg(latest)
        .select(*USER_ITEM_KEY, "winner.rating")
    )


def exclude_rated(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop rows whose user has already rated the movie."""
    return df.join(ratings.select(USER_ITEM_KEY), USER_ITEM_KEY, "left_anti")


def split_holdout(
    ratings: DataFrame, holdout_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Split deterministically into ``(train, holdout)``, keeping each user-movie pair's rows together."""
    is_held_out = uniform("hold-out", *USER_ITEM_KEY) < holdout_fraction
    return ratings.filter(~is_held_out), ratings.filter(is_held_out)
