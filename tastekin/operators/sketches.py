"""Approximate statistics from fixed-size mergeable sketches. All functions expect valid ratings."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tastekin.functions.periods import utc_period_start
from tastekin.operators.statistics import explode_by_side

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Large sketches are partially merged in this many buckets before the final single-task merge.
_MERGE_BUCKETS = 512


def find_hot_keys(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find users and movies with at least ``min_share`` of all rows, in one pass with no key shuffle.

    A frequent-items sketch with 20 / ``min_share`` counters has an error below ``min_share`` / 5.
    A threshold of 0.75 * ``min_share`` therefore misses no hot key and reports none below half of
    ``min_share``.
    """
    report_threshold = 0.75 * min_share
    n_counters = math.ceil(20 / min_share)
    max_keys = math.ceil(2 / min_share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {max_keys})"
    )
    return (
        explode_by_side(ratings)
        .withColumn("merger", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("side", "merger")
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k_accumulate(key_id, {n_counters}) sketch"),
        )
        .groupBy("side")
        .agg(expr("sum(n) AS n_total"), expr(f"{top_k_sql} AS top"))
        .selectExpr("side", "inline(top) AS (key_id, est_rows)", "n_total")
        .filter(f"est_rows >= n_total * {report_threshold}D")
    )


def estimate_monthly_reach(ratings: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct users, movies and users to date per UTC month (HyperLogLog, ~1% error)."""
    monthly_sketches = ratings.groupBy(
        utc_period_start("rated_at", "month").alias("month_start")
    ).agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", log2_buckets).alias("users"),
        hll_sketch_agg("item_id", log2_buckets).alias("items"),
    )
    # An unpartitioned window is safe: there is one small sketch per month, regardless of input size.
    cumulative_window = Window.orderBy("month_start")
    return monthly_sketches.select(
        "month_start",
        "n_ratings",
        hll_sketch_estimate("users").alias("est_users"),
        hll_sketch_estimate("items").alias("est_items"),
        hll_sketch_estimate(hll_union_agg("users").over(cumulative_window)).alias(
            "est_users_to_date"
        ),
    )


def profile_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles of user and movie means and counts, within 1 / ``accuracy`` in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        explode_by_side(ratings, "rating")
        .groupBy("side", "key_id")
        .agg(avg("rating").alias("mean"), count("*").alias("n"))
        .selectExpr(
            "side", "stack(2, 'mean', mean, 'count', double(n)) AS (metric, value)"
        )
        .groupBy("side", "metric")
        .agg(
            count("*").alias("n_keys"),
            percentile_approx("value", fractions, accuracy).alias("estimates"),
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .withColumn("pct", get(lit(list(percentiles)), col("place")))
        .select("side", "metric", "pct", "n_keys", "estimate")
    )
