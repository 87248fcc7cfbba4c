"""Neighbour votes: the rating deviations of a user's neighbours for a queried movie.

``queries`` are distinct rows of ``user_id, item_id``. A vote is a query joined with a row of the
neighbour table and that neighbour's ``deviation`` for the movie.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastekin.operators.census import Census
from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.operators.hubs import attach_hub_weights, get_hot_item_weights
from tastekin.operators.joins import skew_safe_join, prefilter_by_keys
from tastekin.operators.neighbours import (
    rank_sliced_partners,
    search,
    rank_strip_neighbours,
)
from tastekin.operators.overlap import Overlap
from tastekin.operators.similarity import cosine
from tastekin.operators.strips import QueryMatches, Strip
from tastekin.sources.scratch import materialize

VOTES_SCHEMA = (
    "user_id bigint, item_id bigint, neighbour_id bigint, deviation double, similarity double, "
    "rank int"
)

# Users without a query are filtered out before a search, unless at least this fraction has one.
_FULL_OVERLAP_THRESHOLD = 0.8


def get_neighbour_deviations(vectors: DataFrame) -> DataFrame:
    """Return each user's deviations as ``neighbour_id, item_id, deviation``."""
    return vectors.selectExpr("user_id AS neighbour_id", "item_id", "deviation")


def _filter_to_query_users(
    vectors: DataFrame, queries: DataFrame, census: Census
) -> DataFrame:
    if census.n_asked >= _FULL_OVERLAP_THRESHOLD * census.n_users:
        return vectors
    query_users = queries.select("user_id").distinct()
    n_query_users = census.n_asked + census.n_unseen
    return skew_safe_join(vectors, query_users, "user_id", "left_semi", n_query_users)


def _build_join_sides(
    users: DataFrame, raters: DataFrame, queries: DataFrame, user_cols: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Build subjects (user entries and queries) and partners (rater entries) with ``user_cols``."""
    user_entries = users.selectExpr(
        *USER_ITEM_KEY, "unit_deviation", "false", *user_cols
    )
    query_exprs = (name if name in queries.columns else "0" for name in user_cols)
    subjects = user_entries.union(
        queries.selectExpr(*USER_ITEM_KEY, "0D", "true", *query_exprs)
    )
    partners = raters.select(*USER_ITEM_KEY, "unit_deviation", "deviation", *user_cols)
    return (
        subjects.toDF("subject", "link", "weight", "asked", *user_cols),
        partners.toDF("partner", "link", "weight", "deviation", *user_cols),
    )


def build_full_overlap(
    vectors: DataFrame, queries: DataFrame, census: Census, *user_cols: str
) -> Overlap:
    """Build the all-pairs user overlap, also matching each query to its movie's raters."""
    return Overlap(
        *_build_join_sides(vectors, vectors, queries, user_cols),
        np.not_equal,
        census.work
    )


def build_query_overlap(
    vectors: DataFrame, queries: DataFrame, census: Census, *user_cols: str
) -> Overlap:
    """Build the overlap between query users and the raters of their queried movies.

    Hot item weights are attached as columns, so rating a hot item does not pair a user with all
    of its raters.
    """
    if not census.hits:
        users = _filter_to_query_users(vectors, queries, census)
        return Overlap(
            *_build_join_sides(users, vectors, queries, user_cols),
            np.not_equal,
            census.work
        )
    weights = get_hot_item_weights(vectors, census.hits)
    raters = materialize(attach_hub_weights(vectors, weights), "raters")
    users = _filter_to_query_users(raters, queries, census).filter(
        ~col("item_id").isin(*census.hits)
    )
    queries = skew_safe_join(
        queries, vectors.select("user_id", *user_cols).distinct(), "user_id"
    )
    columns = (*user_cols, *weights.columns[1:])
    return Overlap(
        *_build_join_sides(
            users, raters, attach_hub_weights(queries, weights), columns
        ),
        np.not_equal
    )


def join_neighbour_votes(
    neighbours: DataFrame, vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    """Compute votes by joining queries to an existing neighbour table, then to the deviations."""
    query_neighbours = skew_safe_join(
        queries.select(USER_ITEM_KEY), neighbours, "user_id"
    )
    return skew_safe_join(
        query_neighbours, get_neighbour_deviations(vectors), ["neighbour_id", "item_id"]
    )


def _join_votes_by_smaller_side(
    neighbours: DataFrame, vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    """Compute the same votes as :func:`join_neighbour_votes`, limiting the join fan-out.

    Each user-neighbour pair is expanded by the user's queries or the neighbour's ratings,
    whichever are fewer.
    """
    neighbours = materialize(neighbours, "neighbours")
    queries = prefilter_by_keys(queries, neighbours.select("user_id"))
    vectors = prefilter_by_keys(
        vectors, neighbours.selectExpr("neighbour_id AS user_id")
    )
    query_counts = queries.groupBy("user_id").count().toDF("user_id", "n_asked")
    rating_counts = vectors.groupBy("user_id").count().toDF("neighbour_id", "n_rated")
    pairs = skew_safe_join(
        skew_safe_join(neighbours, query_counts, "user_id"),
        rating_counts,
        "neighbour_id",
    )
    pairs = materialize(pairs, "neighbours")
    via_queries = join_neighbour_votes(
        pairs.filter("n_asked <= n_rated"), vectors, queries
    )
    via_ratings = skew_safe_join(
        get_neighbour_deviations(vectors),
        pairs.filter("n_asked > n_rated"),
        "neighbour_id",
    )
    return via_queries.unionByName(
        via_ratings.join(queries, USER_ITEM_KEY, "left_semi")
    ).drop("n_asked", "n_rated")


def _reduce_votes(strip: Strip, k: int, n_rivals: int) -> list[np.ndarray]:
    matches = QueryMatches(strip)
    similarity = cosine(strip)
    pair_ranks = np.zeros(len(similarity), np.int32)
    np.put(pair_ranks, *rank_strip_neighbours(strip, similarity, k, n_rivals))
    match_ranks = matches.of_pair(pair_ranks)
    vote_idx = np.flatnonzero(match_ranks)
    return [
        *matches.asked(matches.question[vote_idx]),
        matches.of_partner("partner", vote_idx),
        matches.of_partner("deviation", vote_idx),
        matches.of_pair(similarity)[vote_idx],
        match_ranks[vote_idx],
    ]


def compute_neighbour_votes(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    include_all_users: bool = False,
    census: Census | None = None,
) -> DataFrame:
    """Compute the votes of each query user's ``k`` nearest neighbours.

    Candidate neighbours are all other users with a vector. With ``include_all_users``, query users
    without a vector and the user themself are also candidates, with similarity 0. A user's ranking
    and votes are normally computed in the same task, which avoids building a neighbour table.
    """
    census = census or Census.of(vectors, queries)
    n_candidates = census.n_users + (census.n_unseen if include_all_users else -1)
    if census.hits:
        users = _filter_to_query_users(vectors, queries, census)
        neighbours = search(users, vectors, k, census, n_candidates)
        return _join_votes_by_smaller_side(neighbours, vectors, queries)
    overlap = build_query_overlap(vectors, queries, census)
    votes = overlap.reduce_whole(
        partial(_reduce_votes, k=k, n_rivals=n_candidates), VOTES_SCHEMA
    )
    if not overlap.has_slices:
        return votes
    neighbours = rank_sliced_partners(overlap, k, n_candidates)
    return votes.unionByName(_join_votes_by_smaller_side(neighbours, vectors, queries))
