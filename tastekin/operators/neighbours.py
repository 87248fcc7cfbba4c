"""Find each user's k nearest neighbours by signed adjusted cosine similarity.

All other users are candidates, including those with similarity 0, so a user with negative
similarity ranks below every user with no overlap. Neighbours with similarity 0 do not affect
predictions; they count towards k but are omitted from the output.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tastekin.operators.census import Census
from tastekin.operators.hubs import top_partners_with_hubs
from tastekin.operators.overlap import Overlap
from tastekin.operators.ranking import top_per_group
from tastekin.operators.similarity import cosine
from tastekin.operators.strips import Strip, top_indexes_per_group, rank_within_groups
from tastekin.sources.scratch import materialize

# Neighbourhood sizes: the default, and a larger one for large data sets.
DEFAULT_K = 30
LARGE_K = 200

NEIGHBOURS_SCHEMA = "user_id bigint, neighbour_id bigint, rank int, similarity double"


def count_users(df: DataFrame) -> int:
    return df.select("user_id").distinct().count()


def neighbour_sort_order() -> list[Column | str]:
    return [desc("similarity"), "neighbour_id"]


def rank_strip_neighbours(
    strip: Strip, similarity: np.ndarray, k: int, n_rivals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and ranks of a strip's neighbours. Candidates with no overlap score 0."""
    n_partners = np.bincount(strip.row)
    if n_rivals - n_partners.max(initial=0) >= k:
        # There are enough non-overlapping users to keep negative similarities out of every top k.
        return top_indexes_per_group(strip.row, similarity, k, similarity > 0)
    rank = rank_within_groups(strip.row, similarity) + np.where(
        similarity < 0, n_rivals - n_partners[strip.row], 0
    )
    top_indexes = np.flatnonzero((rank <= k) & (similarity != 0))
    return top_indexes, rank[top_indexes]


def _reduce_top_neighbours(strip: Strip, k: int, n_rivals: int) -> list[np.ndarray]:
    similarity = cosine(strip)
    top_indexes, rank = rank_strip_neighbours(strip, similarity, k, n_rivals)
    return [*strip.ids(top_indexes), rank, similarity[top_indexes]]


def _reduce_slice_top_neighbours(strip: Strip, k: int) -> list[np.ndarray]:
    """Return each user's top ``k`` in a slice, with their partner count on the top-ranked row."""
    similarity = cosine(strip)
    top_indexes, rank = top_indexes_per_group(strip.row, similarity, k)
    n_partners = np.where(rank == 1, np.bincount(strip.row)[strip.row[top_indexes]], 0)
    return [*strip.ids(top_indexes), similarity[top_indexes], n_partners]


def rank_sliced_partners(overlap: Overlap, k: int, n_rivals: int) -> DataFrame:
    """Compute :func:`rank_partners` for the users whose partners are split across slices."""
    candidates = overlap.reduce_sliced(
        partial(_reduce_slice_top_neighbours, k=k),
        "user_id bigint, neighbour_id bigint, similarity double, n_met bigint",
        unread=["deviation"],
    )
    candidates = materialize(candidates, "finalists")
    unmatched_counts = candidates.groupBy("user_id").agg(
        (n_rivals - F.sum("n_met")).alias("n_strangers")
    )
    return (
        top_per_group(candidates, ["user_id"], neighbour_sort_order(), k, rank="place")
        .join(unmatched_counts, "user_id")
        .withColumn("rank", expr("place + if(similarity < 0, n_strangers, 0)"))
        .filter(f"rank <= {k} AND similarity != 0")
        .selectExpr("user_id", "neighbour_id", "int(rank) AS rank", "similarity")
    )


def rank_partners(overlap: Overlap, k: int, n_rivals: int) -> DataFrame:
    """Build the neighbour table from a user overlap, with ``n_rivals`` candidates per user."""
    reducer = partial(_reduce_top_neighbours, k=k, n_rivals=n_rivals)
    unsliced = overlap.reduce_whole(reducer, NEIGHBOURS_SCHEMA)
    if not overlap.has_slices:
        return unsliced
    return unsliced.unionByName(rank_sliced_partners(overlap, k, n_rivals))


def _build_join_sides(users: DataFrame, candidates: DataFrame) -> list[DataFrame]:
    columns = ("item_id AS link", "unit_deviation AS weight")
    return [
        vectors.filter("unit_deviation != 0").selectExpr(f"user_id AS {side}", *columns)
        for side, vectors in (("subject", users), ("partner", candidates))
    ]


def build_vector_overlap(users: DataFrame, candidates: DataFrame) -> Overlap:
    """Build the overlap between two sets of user vectors, excluding self-pairs."""
    return Overlap(*_build_join_sides(users, candidates), np.not_equal)


def search(
    users: DataFrame,
    candidates: DataFrame,
    k: int,
    census: Census,
    n_rivals: int | None = None,
) -> DataFrame:
    """Find the neighbours of ``users`` among ``candidates`` and any non-overlapping users.

    Both inputs are vectors covered by ``census``. All other users in the census count towards the
    ranking unless ``n_rivals`` is given. The result is exact, even though the raters of hot items
    are not all compared with each other.
    """
    n_rivals = census.n_users - 1 if n_rivals is None else n_rivals
    sides = _build_join_sides(users, candidates)
    if not census.hits:
        return rank_partners(Overlap(*sides, np.not_equal, census.work), k, n_rivals)

    def rank(overlap: Overlap) -> DataFrame:
        return rank_partners(overlap, k, n_rivals).toDF(
            "subject", "partner", "rank", "similarity"
        )

    neighbours = top_partners_with_hubs(*sides, census.hits, rank, k)
    return neighbours.toDF("user_id", "neighbour_id", "rank", "similarity")


def find_nearest_neighbours(
    vectors: DataFrame, k: int, census: Census | None = None
) -> DataFrame:
    """Return every user's ``k`` nearest neighbours: ``user_id, neighbour_id, rank, similarity``."""
    return search(vectors, vectors, k, census or Census.of(vectors))
