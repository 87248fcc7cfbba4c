"""Split a rating history into training and test sets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.operators.events import winning_history
from tastekin.operators.ranking import top_per_group


def hold_out_latest(
    ratings: DataFrame, n_test: int = 10, min_ratings: int = 20
) -> DataFrame:
    """Return deduplicated ratings as ``user_id, item_id, rating, rated_at, file_role``.

    For users with at least ``min_ratings`` ratings, the latest ``n_test`` are labelled ``test``.
    All other rows are ``train``, so a model is evaluated on later ratings and never on unseen users.
    """
    deduplicated = winning_history(ratings).drop("event_id")
    held_out = (
        top_per_group(
            deduplicated, ["user_id"], [desc("rated_at"), "item_id"], min_ratings
        )
        .withColumn("n_ratings", expr("count(*) OVER (PARTITION BY user_id)"))
        .filter(f"rank <= {n_test} AND n_ratings = {min_ratings}")
        .selectExpr(*USER_ITEM_KEY, "'test' AS file_role")
    )
    return deduplicated.join(held_out, USER_ITEM_KEY, "left").fillna(
        {"file_role": "train"}
    )
