"""Column expressions for star rating arithmetic.

Each rating is normalised to a *deviation* in [-1, 1]: its offset from the user's mean, divided by
the distance from that mean to the upper or lower bound of the scale. Every predictor estimates a
deviation and converts it back to a rating.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, least, lit, when

# Bounds of the rating scale, and the minimum rating for a movie to count as liked.
MIN_RATING = 1.0
MAX_RATING = 5.0
SCALE = (MIN_RATING, MAX_RATING)
LIKE_THRESHOLD = 4.0

# Fallback prediction when there is no training data.
MID_RATING = (MIN_RATING + MAX_RATING) / 2

# Popularity damping: slope of the logistic curve, and the rating count at which it equals 0.5.
DAMPING_SLOPE = 0.023
DAMPING_MIDPOINT = 300

# A mean is close to the global mean if it differs by less than this many stars.
CLOSE_TOLERANCE = 0.5

# Compare scores at this precision so that floating-point summation order cannot break ties.
DECIMALS = 9

# Deviations that match to this many decimals differ only due to floating-point summation order.
LEVEL_DECIMALS = 14

# Tolerance for treating a rating as equal to a mean: avg(3.3, 3.3, 3.3) is not exactly 3.3.
SUMMATION_TOLERANCE = 1e-12


class Damping(NamedTuple):
    """Parameters for :func:`damping`."""

    slope: float = DAMPING_SLOPE
    midpoint: int = DAMPING_MIDPOINT


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_valid_rating(rating: Column | str = "rating") -> Column:
    """Return true for in-range ratings, false for NaN or out-of-range ones, and null for null."""
    return _to_column(rating).between(MIN_RATING, MAX_RATING)


def clip_rating(rating: Column) -> Column:
    """Clip a rating to the bounds of the scale."""
    return least(greatest(rating, lit(MIN_RATING)), lit(MAX_RATING))


def round_score(value: Column | str) -> Column:
    """Round a value to the precision used for comparing scores."""
    return F.round(value, DECIMALS)


def headroom(
    offset: Column, mean: Column, scale: tuple[float, float] = SCALE
) -> Column:
    """Return the distance from ``mean`` to the scale bound in the direction of ``offset``.

    Returns 1 if ``offset`` is 0.
    """
    min_rating, max_rating = scale
    return (
        when(offset > 0, max_rating - mean)
        .when(offset < 0, mean - min_rating)
        .otherwise(1.0)
    )


def deviation(
    rating: Column | str = "rating",
    mean: Column | str = "user_mean",
    scale: tuple[float, float] = SCALE,
) -> Column:
    """Return a rating's offset from the user's mean, normalised by :func:`headroom`."""
    offset = _to_column(rating) - _to_column(mean)
    normalised = offset / headroom(offset, _to_column(mean), scale)
    return when(F.abs(offset) > SUMMATION_TOLERANCE, normalised).otherwise(0.0)


def predicted_rating(
    estimate: Column | str,
    mean: Column | str = "user_mean",
    trust: Column | None = None,
    scale: tuple[float, float] = SCALE,
) -> Column:
    """Convert an estimated deviation to a rating, weighting the offset by ``trust`` if given."""
    estimate = _to_column(estimate)
    mean = _to_column(mean)
    offset = estimate * headroom(estimate, mean, scale)
    return mean + (offset if trust is None else offset * trust)


def damping(
    count: Column | str,
    slope: Column | float = DAMPING_SLOPE,
    midpoint: Column | float = DAMPING_MIDPOINT,
) -> Column:
    """Return the logistic weight for a movie's mean deviation.

    The weight is near 0 for movies with few ratings and near 1 for movies with many.
    """
    return 1.0 / (1.0 + exp(-slope * (_to_column(count) - midpoint)))


def is_close(
    mean: Column | str, global_mean: Column, tolerance: float = CLOSE_TOLERANCE
) -> Column:
    """Return true if ``mean`` is strictly within ``tolerance`` stars of the global mean."""
    return F.abs(_to_column(mean) - global_mean) < tolerance


def absolute_error(prediction: Column | str = "prediction") -> Column:
    """Return the absolute difference between the ``rating`` column and a prediction."""
    return F.abs(col("rating") - _to_column(prediction))


def mean_absolute_error(prediction: Column | str = "prediction") -> Column:
    """Return the mean of :func:`absolute_error`, or null for empty input."""
    return avg(absolute_error(prediction))
