"""Statistics for planning a user neighbour search, computed in one pass."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastekin.concurrency import run_concurrently
from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.operators.deviations import build_user_vectors
from tastekin.operators.hubs import find_hubs
from tastekin.operators.tiling import WORKLOAD_AGGREGATES, Workload
from tastekin.settings import HOT_KEY_ROWS, TILE_PRODUCTS

# A movie dominates a search if pairing its raters exceeds both this workload share and tile count.
_HIT_SHARE, _HIT_TILES = 2 / 3, 32


class Census(NamedTuple):
    """User counts and workload statistics for a neighbour search.

    ``n_users`` counts users with a vector, ``n_asked`` those with both a vector and a query, and
    ``n_unseen`` those with only a query. ``hits`` lists the movies that are hot keys or dominate
    ``work``, the workload of comparing all users.
    """

    n_users: int
    n_asked: int
    n_unseen: int
    hits: tuple[int, ...]
    work: Workload

    @classmethod
    def of(cls, vectors: DataFrame, queries: DataFrame | None = None) -> "Census":
        pairs = vectors.selectExpr(*USER_ITEM_KEY, "1 AS rated")
        if queries is not None:
            pairs = pairs.union(queries.selectExpr(*USER_ITEM_KEY, "0"))
        *user_counts, max_raters, workload = (
            pairs.selectExpr(
                "stack(2, true, user_id, false, item_id) AS (is_user, key)", "rated"
            )
            .groupBy("is_user", "key")
            .agg(expr("count(*) AS n_subjects"), expr("sum(rated) AS length"))
            .selectExpr(
                "count_if(is_user AND length > 0)",
                "count_if(is_user AND length > 0 AND n_subjects > length)",
                "count_if(is_user AND length = 0)",
                "coalesce(max(length) FILTER (WHERE NOT is_user), 0)",
                f"struct({', '.join(f'{agg} FILTER (WHERE NOT is_user)' for agg in WORKLOAD_AGGREGATES)})",
            )
            .first()
        )
        spark = vectors.sparkSession
        workload = Workload.of(workload)
        dominance_threshold = max(
            _HIT_SHARE * workload.n_products, _HIT_TILES * TILE_PRODUCTS.of(spark)
        )
        n_dominant = int(max_raters**2 > dominance_threshold)
        has_hubs = n_dominant or max_raters > HOT_KEY_ROWS.of(spark)
        return cls(
            *user_counts,
            find_hubs(vectors, "item_id", n_dominant) if has_hubs else (),
            workload,
        )


def compute_vectors_and_stats(
    ratings: DataFrame, queries: DataFrame | None = None, **options
) -> tuple[DataFrame, Census]:
    """Run :func:`build_user_vectors` on valid ratings and compute search statistics concurrently.

    The statistics include duplicate ratings, which can only overestimate the workload.
    """
    jobs = lambda: build_user_vectors(ratings, **options), lambda: Census.of(
        ratings, queries
    )
    return tuple(run_concurrently(ratings.sparkSession, *jobs))
