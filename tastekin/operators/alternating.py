"""Iterative algorithms that alternate between updating user and movie estimates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from tastekin.operators.joins import skew_safe_join
from tastekin.operators.statistics import SIDES, explode_by_side
from tastekin.sources.scratch import IterationScratchTable, materialize

# Number of passes chained in one Spark plan before the result is materialized.
_PASSES_PER_PLAN = 2

Step = Callable[[Column], Column]


def _run_alternating_updates(
    ratings: DataFrame,
    initial_value: float,
    item_step: Step,
    user_step: Step,
    passes: int,
) -> DataFrame:
    """Alternate movie and user aggregations and return ``side, key_id, n_ratings, value``.

    Each step takes the other side's value column and returns an aggregate over a key's rows.
    Users start at ``initial_value`` and movies are updated first. Each pass reads ``ratings`` twice.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    n_users, n_items = ratings.agg(
        count_distinct("user_id"), count_distinct("item_id")
    ).first()

    def update(df: DataFrame, key: str, step: Step) -> DataFrame:
        value = step(col("value")).alias("value")
        return df.groupBy(key).agg(count("*").alias("n_ratings"), value)

    joined = ratings.withColumn("value", lit(initial_value))
    items_table = IterationScratchTable("items")
    for remaining in reversed(range(passes)):
        items = update(joined, "item_id", item_step)
        if remaining % _PASSES_PER_PLAN == 0:
            items = items_table.replace(items)
        users = update(
            skew_safe_join(ratings, items, "item_id", table_rows=n_items),
            "user_id",
            user_step,
        )
        joined = skew_safe_join(ratings, users, "user_id", table_rows=n_users)
    combined = users.selectExpr("'user'", "*").union(items.selectExpr("'item'", "*"))
    return combined.toDF("side", "key_id", "n_ratings", "value")


def fit_biases(
    ratings: DataFrame, passes: int = 10, shrinkage: float = 5.0
) -> DataFrame:
    """Fit user and movie offsets from the global mean, as ``side, key_id, n_ratings, bias``.

    ``shrinkage`` is a pseudo-count that regularizes the bias of keys with few ratings towards 0.
    """
    global_mean = ratings.agg(avg("rating")).first()[0]

    def bias_step(other_bias: Column) -> Column:
        return F.sum(col("rating") - global_mean - other_bias) / (
            count("*") + shrinkage
        )

    return _run_alternating_updates(
        ratings, 0.0, bias_step, bias_step, passes
    ).withColumnRenamed("value", "bias")


def compute_reputations(
    ratings: DataFrame, passes: int = 10, smoothing: float = 0.5
) -> DataFrame:
    """Compute weighted movie means and user weights, as ``side, key_id, n_ratings, score``.

    A user's weight is ``1 / (smoothing + MSE)``, where MSE is the mean squared error between their
    ratings and the movie scores.
    """

    def score_step(weight: Column) -> Column:
        return F.sum(weight * col("rating")) / F.sum(weight)

    def weight_step(item_score: Column) -> Column:
        residual = col("rating") - item_score
        return 1.0 / (smoothing + avg(residual * residual))

    values = _run_alternating_updates(
        materialize(ratings, "ratings"), 1.0, score_step, weight_step, passes
    )
    return values.withColumnRenamed("value", "score")


def find_dense_core(
    pairs: DataFrame, min_items: int = 20, min_raters: int = 10
) -> DataFrame:
    """Return ``side, key_id, n_in_core`` for the largest subgraph meeting both minimum degrees.

    Users and movies with too few ratings are pruned repeatedly until convergence.
    """
    core = pairs
    core_table = IterationScratchTable("core")
    degrees_table = IterationScratchTable("degrees")
    meets_min_degree = f"n_in_core >= if(side = 'user', {min_items}, {min_raters})"
    while True:
        core = core_table.replace(core)
        degrees = (
            explode_by_side(core)
            .groupBy("side", "key_id")
            .agg(count("*").alias("n_in_core"))
        )
        degrees = degrees_table.replace(degrees)
        if degrees.filter(f"NOT {meets_min_degree}").isEmpty():
            return degrees
        for side in SIDES:
            eligible = degrees.filter(f"side = '{side}' AND {meets_min_degree}")
            core = skew_safe_join(
                core,
                eligible.selectExpr(f"key_id AS {side}_id"),
                f"{side}_id",
                "left_semi",
            )
