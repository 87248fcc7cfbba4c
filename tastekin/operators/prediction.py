"""Neighbourhood-based rating predictors.

Each takes user vectors and a DataFrame with ``user_id, item_id``, and returns its rows, including
duplicates, with a ``prediction``. The estimated deviation is a similarity-weighted mean of known
deviations. It defaults to 0, so the prediction falls back to the user's mean (0 for unseen users).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit

from tastekin.functions.ratings import predicted_rating, round_score
from tastekin.operators.census import Census
from tastekin.operators.cleaning import USER_ITEM_KEY, get_rated_pairs
from tastekin.operators.deviations import get_vector_means
from tastekin.operators.histogram import (
    PAIR_STATS_SCHEMA,
    build_histogram,
    compute_overlap_histogram,
    tally_by_overlap,
)
from tastekin.operators.hit_questions import HotItemMatches, HotItemQueries
from tastekin.operators.hubs import has_hub_columns, hub_dot_products_and_overlap
from tastekin.operators.joins import skew_safe_join, union_all
from tastekin.operators.neighbours import (
    neighbour_sort_order,
    find_nearest_neighbours,
    search,
)
from tastekin.operators.packed_votes import packed_votes
from tastekin.operators.ranking import top_per_group
from tastekin.operators.similarity import cosine, jaccard
from tastekin.operators.strips import (
    QueryMatches,
    Strip,
    top_indexes_per_group,
    round_scores,
)
from tastekin.operators.votes import (
    VOTES_SCHEMA,
    build_full_overlap,
    compute_neighbour_votes,
    build_query_overlap,
)

SIMILARITY_MEASURES = {"cosine": cosine, "jaccard": jaccard}

QueryMatcher = Callable[[Strip], QueryMatches | HotItemMatches]


def _weighted_deviation_sql(condition: str = "true") -> str:
    """Return a SQL aggregate for the weighted mean deviation of votes matching ``condition``."""
    return f"""try_divide(
        sum(similarity * deviation) FILTER (WHERE {condition}),
        sum(abs(similarity)) FILTER (WHERE {condition}))"""


def _deviation_to_rating(estimate_col: str = "estimate") -> Column:
    return round_score(predicted_rating(coalesce(estimate_col, lit(0.0))))


def _join_means_and_estimates(
    df: DataFrame, estimates: DataFrame, means: DataFrame
) -> DataFrame:
    with_means = skew_safe_join(df, means, "user_id", "left").fillna(0.0, ["user_mean"])
    return with_means.join(estimates, USER_ITEM_KEY, "left")


def predict_from_votes(df: DataFrame, votes: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``n_support`` and ``prediction`` from votes with a ``similarity`` and a ``deviation``."""
    estimates = votes.groupBy(USER_ITEM_KEY).agg(
        expr(f"{_weighted_deviation_sql()} AS estimate"), count("*").alias("n_support")
    )
    return _join_means_and_estimates(df, estimates, means).select(
        *df.columns,
        expr("coalesce(n_support, 0) AS n_support"),
        _deviation_to_rating().alias("prediction"),
    )


def predict_with_neighbours(
    vectors: DataFrame, df: DataFrame, k: int, census: Census | None = None
) -> DataFrame:
    """Predict from the user's ``k`` nearest neighbours; ``n_support`` of them rated the movie."""
    census = census or Census.of(vectors, df)
    votes = compute_neighbour_votes(vectors, get_rated_pairs(df), k, census=census)
    return predict_from_votes(df, votes, get_vector_means(vectors))


def predict_for_each_k(
    vectors: DataFrame,
    df: DataFrame,
    k_values: Sequence[int],
    sparse_rules: bool = False,
    census: Census | None = None,
) -> DataFrame:
    """Predict each row once per neighbourhood size, using a single search for the largest size.

    Adds ``k``, ``prediction``, ``n_support`` and ``has_negative``, which is true if a contributing
    neighbour has negative similarity. ``sparse_rules`` applies sparse-matrix semantics, where a
    deviation of 0 is treated as a missing rating and every user has a row: neighbours with zero
    deviation do not vote, and the users in ``df``, including the target user, are neighbour
    candidates with similarity 0.
    """
    k_values, census = sorted(set(k_values)), census or Census.of(vectors, df)
    votes = compute_neighbour_votes(
        vectors, get_rated_pairs(df), k_values[-1], sparse_rules, census
    )
    if sparse_rules:
        votes = votes.filter("deviation != 0")
    estimates = votes.groupBy(USER_ITEM_KEY).agg(
        expr("min(rank) FILTER (WHERE similarity < 0) AS first_negative"),
        *(
            expr(f"{_weighted_deviation_sql(f'rank <= {k}')} AS estimate_{k}")
            for k in k_values
        ),
        *(expr(f"count_if(rank <= {k}) AS n_support_{k}") for k in k_values),
    )
    stack_args = ", ".join(
        f"{k}, estimate_{k}, coalesce(n_support_{k}, 0)" for k in k_values
    )
    return (
        _join_means_and_estimates(df, estimates, get_vector_means(vectors))
        .selectExpr(
            "*", f"stack({len(k_values)}, {stack_args}) AS (k, estimate, n_support)"
        )
        .select(
            *df.columns,
            "k",
            "n_support",
            expr("coalesce(first_negative <= k, false) AS has_negative"),
            _deviation_to_rating().alias("prediction"),
        )
    )


def _rater_similarity(strip: Strip, matches: QueryMatches, measure: str) -> np.ndarray:
    """Return the similarity between each query's user and each rater of the queried movie."""
    if not has_hub_columns(strip):
        return matches.of_pair(SIMILARITY_MEASURES[measure](strip))
    products, n_common = hub_dot_products_and_overlap(matches)
    if measure == "cosine":
        return round_scores(products + matches.of_pair(strip.total()))
    n_common = n_common + matches.of_pair(strip.n_common)
    return n_common / (
        matches.of_subject("set_size") + matches.of_partner("set_size") - n_common
    )


def _reduce_weighted_sums(
    strip: Strip, measures: Sequence[str], answering: QueryMatcher
) -> list[np.ndarray]:
    matches = answering(strip)
    deviation = matches.of_partner("deviation")
    columns = list(matches.asked())
    for name in measures:
        similarity = _rater_similarity(strip, matches, name)
        columns += [
            matches.total(similarity * deviation),
            matches.total(np.abs(similarity)),
        ]
    return columns


def _build_weighted_sum_reducer(
    measures: Sequence[str], answering: QueryMatcher = QueryMatches
) -> tuple[partial, str]:
    """Return a reducer that sums the weighted deviations of all raters, and its output schema."""
    sum_fields = ", ".join(
        f"{name}_sum double, {name}_weight double" for name in measures
    )
    reducer = partial(_reduce_weighted_sums, measures=measures, answering=answering)
    return reducer, f"user_id bigint, item_id bigint, {sum_fields}"


def _predict_from_sums(
    vectors: DataFrame, df: DataFrame, sums: DataFrame, measures: Sequence[str]
) -> DataFrame:
    estimates = sums.groupBy(USER_ITEM_KEY).agg(
        *(
            expr(f"try_divide(sum({name}_sum), sum({name}_weight)) AS {name}")
            for name in measures
        )
    )
    return _join_means_and_estimates(df, estimates, get_vector_means(vectors)).select(
        *df.columns, *(_deviation_to_rating(name).alias(name) for name in measures)
    )


def predict_with_all_raters(
    vectors: DataFrame, df: DataFrame, *measures: str, census: Census | None = None
) -> DataFrame:
    """Predict from all other raters of the movie, weighted by ``cosine`` or ``jaccard``.

    Each prediction column is named after its measure. Both are computed in a single pass.
    """
    user_cols = ["set_size"] if "jaccard" in measures else []
    if "cosine" not in measures:
        # Only cosine uses the weights, so zero them out to compress well in the shuffle.
        vectors = vectors.withColumn("unit_deviation", lit(0.0))
    census = census or Census.of(vectors, df)
    queries = get_rated_pairs(df)
    sums = []
    if census.hits:
        hot_queries = HotItemQueries(vectors, queries, census.hits, *user_cols)
        queries = hot_queries.others
        matcher = partial(HotItemMatches, hits=census.hits)
        sums.append(
            hot_queries.overlap.reduce(*_build_weighted_sum_reducer(measures, matcher))
        )
    sums.append(
        build_query_overlap(vectors, queries, census, *user_cols).reduce(
            *_build_weighted_sum_reducer(measures)
        )
    )
    return _predict_from_sums(vectors, df, union_all(sums), measures)


def compute_predictions_and_histogram(
    vectors: DataFrame, df: DataFrame, census: Census
) -> tuple[DataFrame, DataFrame]:
    """Return the all-rater predictions for both measures, and the overlap histogram.

    The two share a single pass unless there are hot items, which each handles differently.
    """
    measures = tuple(SIMILARITY_MEASURES)
    if census.hits:
        predictions = predict_with_all_raters(vectors, df, *measures, census=census)
        return predictions, compute_overlap_histogram(vectors, census)
    overlap = build_full_overlap(vectors, get_rated_pairs(df), census, "set_size")
    sums, pair_stats = overlap.reduce_together(
        _build_weighted_sum_reducer(measures), (tally_by_overlap, PAIR_STATS_SCHEMA)
    )
    histogram = build_histogram(pair_stats, census.n_users, times_met=2)
    return _predict_from_sums(vectors, df, sums, measures), histogram


def _reduce_nearest_raters(
    strip: Strip, n: int, answering: QueryMatcher = QueryMatches
) -> list[np.ndarray]:
    matches = answering(strip)
    similarity = _rater_similarity(strip, matches, "cosine")
    top_indexes, rank = top_indexes_per_group(matches.question, similarity, n)
    rater = matches.of_partner("partner", top_indexes)
    deviation = matches.of_partner("deviation", top_indexes)
    return [
        *matches.asked(matches.question[top_indexes]),
        rater,
        deviation,
        similarity[top_indexes],
        rank,
    ]


def _count_matched_raters(strip: Strip, answering: QueryMatcher) -> list[np.ndarray]:
    matches = answering(strip)
    return [*matches.asked(), np.bincount(matches.question)]


def _hot_item_candidate_votes(
    vectors: DataFrame, hot_queries: HotItemQueries, hits: Sequence[int], n: int
) -> DataFrame:
    """Return the nearest matched raters' votes, plus up to ``n`` zero votes for unmatched raters."""
    matcher = partial(HotItemMatches, hits=hits)
    votes, partial_counts = hot_queries.overlap.reduce_together(
        (partial(_reduce_nearest_raters, n=n, answering=matcher), VOTES_SCHEMA),
        (
            partial(_count_matched_raters, answering=matcher),
            "asker bigint, hit bigint, n_met bigint",
        ),
    )
    match_counts = (
        partial_counts.groupBy("asker", "hit")
        .sum("n_met")
        .toDF(*USER_ITEM_KEY, "n_met")
    )
    rater_counts = vectors.filter(col("item_id").isin(*hits)).groupBy("item_id").count()
    placeholder_votes = (
        hot_queries.answered.join(broadcast(rater_counts), "item_id")
        .join(match_counts, USER_ITEM_KEY, "left")
        .selectExpr(
            *USER_ITEM_KEY, f"int(least(count - zeroifnull(n_met), {n})) AS n_strangers"
        )
        .selectExpr(
            *USER_ITEM_KEY,
            "0D AS deviation",
            "explode(array_repeat(0D, n_strangers)) similarity",
        )
    )
    return votes.unionByName(placeholder_votes, allowMissingColumns=True)


def predict_with_nearest_raters(
    vectors: DataFrame, df: DataFrame, n: int = 10
) -> DataFrame:
    """Predict from the ``n`` most similar users among those who rated the movie."""

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return top_per_group(candidates, USER_ITEM_KEY, neighbour_sort_order(), n)

    census = Census.of(vectors, df)
    queries = get_rated_pairs(df)
    votes = []
    if census.hits:
        hot_queries = HotItemQueries(vectors, queries, census.hits)
        queries = hot_queries.others
        votes.append(
            select_nearest(
                _hot_item_candidate_votes(vectors, hot_queries, census.hits, n)
            )
        )
    overlap = build_query_overlap(vectors, queries, census)
    votes.append(
        overlap.reduce(
            partial(_reduce_nearest_raters, n=n), VOTES_SCHEMA, merge=select_nearest
        )
    )
    return predict_from_votes(df, union_all(votes), get_vector_means(vectors))


def predict_with_similar_items(
    vectors: DataFrame, df: DataFrame, similar_items: DataFrame
) -> DataFrame:
    """Predict from the user's own ratings of the movie's neighbours in ``similar_items``."""
    similarities = similar_items.select("item_id", "similar_id", "similarity")
    user_deviations = vectors.selectExpr(
        "user_id", "item_id AS similar_id", "deviation"
    )
    votes = skew_safe_join(
        skew_safe_join(get_rated_pairs(df), similarities, "item_id"),
        user_deviations,
        ["user_id", "similar_id"],
    )
    return predict_from_votes(df, votes, get_vector_means(vectors))


@dataclass(frozen=True)
class NeighbourModel:
    """Precomputed vectors, neighbours and means for scoring new rows without another search."""

    vectors: DataFrame
    neighbours: DataFrame
    means: DataFrame

    @classmethod
    def fit(cls, vectors: DataFrame, k: int) -> "NeighbourModel":
        return cls(
            vectors, find_nearest_neighbours(vectors, k), get_vector_means(vectors)
        )

    @classmethod
    def fit_sparse(
        cls, vectors: DataFrame, queries: DataFrame, k: int
    ) -> "NeighbourModel":
        """Fit a model for ``queries`` using the ``sparse_rules`` of :func:`predict_for_each_k`."""
        census = Census.of(vectors, queries)
        neighbours = search(
            vectors, vectors, k, census, census.n_users + census.n_unseen
        )
        return cls(
            vectors.filter("deviation != 0"), neighbours, get_vector_means(vectors)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return the same result as :func:`predict_with_neighbours`, using only joins."""
        votes = packed_votes(self.neighbours, self.vectors, get_rated_pairs(df))
        return predict_from_votes(df, votes, self.means)
