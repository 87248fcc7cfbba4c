"""Estimate expensive metrics from a user sample that grows until it meets an error tolerance."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tastekin.functions.hashing import uniform
from tastekin.functions.ratings import absolute_error
from tastekin.operators.deviations import get_vector_means
from tastekin.operators.histogram import BYTES_PER_SIMILARITY
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.overlap import Overlap
from tastekin.operators.prediction import predict_with_neighbours
from tastekin.operators.strips import Strip
from tastekin.sources.scratch import materialize

# An estimate is accepted when this many standard errors fit within the tolerance.
_STANDARD_ERRORS = 4
_SAMPLE_GROWTH_FACTOR = 4


class RatioEstimate(NamedTuple):
    """An estimate of ``sum(value) / sum(size)``, and the total ``size`` of the sample used."""

    ratio: float
    measured_size: int


def estimate_ratio(
    users: DataFrame,
    measure: Callable[[DataFrame], DataFrame],
    tolerance: Callable[[float], float],
    sample_size: int,
) -> RatioEstimate:
    """Estimate a ratio by sampling ``users`` with probability proportional to ``size``.

    ``measure`` maps a sample to ``user_id, value``. Users with a large enough ``size`` are always
    included. The sample grows, up to all users, until the error is within ``tolerance(ratio)``.
    """
    total_size = users.agg(F.sum("size")).first()[0]
    while total_size:
        probability = expr(f"least(size * {sample_size / total_size}D, 1D)")
        sample = users.withColumn("chance", probability).filter(
            uniform("sample", "user_id") < probability
        )
        variance_weight = "(1 - chance) / (chance * chance)"
        sums = (
            sample.join(measure(sample), "user_id")
            .selectExpr(
                "sum(size) AS measured",
                "sum(size / chance) AS size",
                "sum(value / chance) AS value",
                f"sum({variance_weight} * size * size) AS size_size",
                f"sum({variance_weight} * size * value) AS size_value",
                f"sum({variance_weight} * value * value) AS value_value",
            )
            .first()
        )
        if sums.measured:
            ratio = sums.value / sums.size
            variance = (
                sums.value_value
                - 2 * ratio * sums.size_value
                + ratio**2 * sums.size_size
            )
            if _STANDARD_ERRORS * math.sqrt(
                max(variance, 0.0)
            ) / sums.size <= tolerance(ratio):
                return RatioEstimate(ratio, sums.measured)
        sample_size *= _SAMPLE_GROWTH_FACTOR
    return RatioEstimate(0.0, 0)


def estimate_neighbour_error(
    vectors: DataFrame,
    test: DataFrame,
    k: int,
    tolerance: float = 0.02,
    sample_size: int = 4000,
) -> DataFrame:
    """Estimate the k-NN MAE from sampled users, as one row of ``k, n_test, n_scored, est_mae``.

    The error of predicting each user's mean is cheap, so it is computed over all rows. Only the
    k-NN error's difference from it is sampled, as that has far lower variance than the error itself.
    """
    with_means = skew_safe_join(
        test, get_vector_means(vectors), "user_id", "left"
    ).fillna(0.0, ["user_mean"])
    users = with_means.groupBy("user_id").agg(
        count("*").alias("size"),
        F.sum(absolute_error("user_mean")).alias("error_of_mean"),
    )
    users = materialize(users, "test-users")

    def compute_error_delta(sample: DataFrame) -> DataFrame:
        sampled_test = skew_safe_join(
            test, sample.select("user_id", "error_of_mean"), "user_id"
        )
        error_delta = F.sum(absolute_error()) - F.max("error_of_mean")
        predictions = predict_with_neighbours(
            vectors, materialize(sampled_test, "sampled-rows"), k
        )
        return predictions.groupBy("user_id").agg(error_delta.alias("value"))

    delta_estimate = estimate_ratio(
        users, compute_error_delta, lambda ratio: tolerance, sample_size
    )
    return users.selectExpr(
        f"{k} AS k",
        "coalesce(sum(size), 0) AS n_test",
        f"{delta_estimate.measured_size}L AS n_scored",
        f"sum(error_of_mean) / sum(size) + {delta_estimate.ratio}D AS est_mae",
    )


def _count_partners(strip: Strip) -> list[np.ndarray]:
    row_starts = np.flatnonzero(np.diff(strip.row, prepend=-1))
    return [
        strip.of_subject("subject", row_starts),
        np.diff(row_starts, append=len(strip.row)),
    ]


def estimate_similarity_workload(
    pairs: DataFrame, tolerance: float = 0.05, sample_size: int = 4000
) -> DataFrame:
    """Return one row counting users, products and estimated ordered user pairs sharing a movie.

    Each user's product count is exact; the sample estimates how many distinct partners they yield.
    ``tolerance`` is relative.
    """
    pairs = materialize(pairs, "pairs")
    co_rater_counts = pairs.groupBy("item_id").agg(expr("count(*) - 1 AS n_others"))
    users = (
        skew_safe_join(pairs, co_rater_counts, "item_id")
        .groupBy("user_id")
        .agg(F.sum("n_others").alias("size"))
    )
    users = materialize(users, "user-products")

    def count_partners(sample: DataFrame) -> DataFrame:
        sampled_pairs = skew_safe_join(
            pairs, sample.select("user_id"), "user_id", "left_semi"
        )
        overlap = Overlap(
            sampled_pairs.toDF("subject", "link"),
            pairs.toDF("partner", "link"),
            np.not_equal,
        )
        counts = overlap.reduce(_count_partners, "user_id bigint, n bigint")
        return counts.groupBy("user_id").agg(F.sum("n").alias("value"))

    partner_estimate = estimate_ratio(
        users, count_partners, lambda ratio: tolerance * ratio, sample_size
    )
    return (
        users.selectExpr("count(*) AS n_users", "coalesce(sum(size), 0) AS n_products")
        .selectExpr(
            "*", f"bigint(round(n_products * {partner_estimate.ratio}D)) AS est_pairs"
        )
        .selectExpr("*", f"{BYTES_PER_SIMILARITY} * est_pairs AS est_bytes")
    )
