"""Predict which movies a user will rate next from implicit feedback, ignoring rating values."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tastekin.functions.ratings import round_score
from tastekin.operators.catalogue_recommendations import prolific_neighbours
from tastekin.operators.cleaning import USER_ITEM_KEY, get_rated_pairs, exclude_rated
from tastekin.operators.grouping import AttachAggregates, apply_with_group_aggregates
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.neighbours import DEFAULT_K, find_nearest_neighbours
from tastekin.operators.overlap import Overlap
from tastekin.operators.shortlists import (
    DEFAULT_TOP_N,
    RankedLists,
    TopNSelector,
    top_items_selector,
)
from tastekin.operators.strips import Strip, top_indexes_per_group, round_scores
from tastekin.sources.scratch import materialize


def _build_idf_vectors(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Build an L2-normalised vector of each user's rated movies, weighting rare movies higher."""

    def l2_normalise(df: DataFrame, attach_aggregates: AttachAggregates) -> DataFrame:
        df = attach_aggregates(df, {"squares": expr("sum(rarity * rarity)")})
        return df.selectExpr(*USER_ITEM_KEY, "rarity / sqrt(squares) AS unit_deviation")

    weighted = skew_safe_join(pairs, item_counts, "item_id").selectExpr(
        *USER_ITEM_KEY, "1 / log2(1 + count) AS rarity"
    )
    return materialize(
        apply_with_group_aggregates(weighted, "user_id", l2_normalise), "vectors"
    )


def _top_items_in_strip(strip: Strip, n: int) -> list[np.ndarray]:
    scores = round_scores(strip.total())
    top_idx, rank = top_indexes_per_group(strip.row, scores, n, ~np.isnan(scores))
    return [*strip.ids(top_idx), scores[top_idx], rank]


def _top_items_by_tile(
    neighbours: DataFrame, pairs: DataFrame, selector: TopNSelector
) -> DataFrame:
    # A NaN-weighted self-edge makes the scores of a user's rated movies NaN, which excludes them.
    self_edges = neighbours.selectExpr(
        "user_id", "user_id AS own_id", "double('NaN')"
    ).distinct()
    return Overlap(
        neighbours.union(self_edges).toDF("subject", "link", "weight"),
        pairs.selectExpr("item_id AS partner", "user_id AS link", "1Y AS weight"),
    ).reduce(
        partial(_top_items_in_strip, n=selector.n),
        "user_id bigint, item_id bigint, prediction double, rank int",
        merge=selector.select,
    )


def _top_items_from_neighbours(
    neighbours: DataFrame, pairs: DataFrame, selector: TopNSelector
) -> DataFrame:
    """Return each user's exact top-N unrated movies among those their neighbours rated.

    A prolific neighbour's movies are not all scored for every user linked to it. A movie rated only
    by prolific neighbours can score at most the summed similarity of the user's prolific
    neighbours, so their movies are scanned by ascending id while that bound could make the top N.
    """
    neighbour_items = pairs.toDF("neighbour_id", "item_id")
    prolific = prolific_neighbours(neighbours, neighbour_items)
    if prolific is None:
        return materialize(_top_items_by_tile(neighbours, pairs, selector), "top-lists")

    def get_votes(candidates: DataFrame, edges: DataFrame) -> DataFrame:
        candidate_votes = skew_safe_join(get_rated_pairs(candidates), edges, "user_id")
        return skew_safe_join(
            candidate_votes, neighbour_items, neighbour_items.columns, "left_semi"
        )

    def score_unrated(votes: DataFrame) -> DataFrame:
        scores = votes.groupBy(USER_ITEM_KEY).agg(
            round_score(F.sum("similarity")).alias("prediction")
        )
        return exclude_rated(scores, pairs)

    prolific_edges = materialize(
        skew_safe_join(neighbours, prolific, "neighbour_id", "left_semi"), "follows"
    )
    regular_edges = skew_safe_join(neighbours, prolific, "neighbour_id", "left_anti")
    votes = skew_safe_join(
        regular_edges.join(prolific_edges, "user_id", "left_semi"),
        neighbour_items,
        "neighbour_id",
    )
    top_items = selector.merge(
        _top_items_by_tile(
            neighbours.join(prolific_edges, "user_id", "left_anti"), pairs, selector
        ),
        score_unrated(votes.unionByName(get_votes(votes, prolific_edges))),
    )
    prolific_items = skew_safe_join(
        neighbour_items, prolific, "neighbour_id", "left_semi"
    ).withColumn("level", lit(1.0))
    upper_bound = "sum(similarity) OVER (PARTITION BY user_id) AS reach"
    return RankedLists(prolific_items, ["neighbour_id"], selector).read_best(
        prolific_edges.selectExpr(
            "user_id", "neighbour_id", upper_bound, f"{4 * selector.n} AS stride"
        ),
        lambda level: round_score(level * col("reach")),
        lambda candidates: score_unrated(get_votes(candidates, neighbours)),
        materialize(top_items, "top-lists"),
    )


def predict_next_items(
    ratings: DataFrame, k: int = DEFAULT_K, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top ``n`` movies per user as ``user_id, rank, item_id, score``.

    A movie's score is the summed similarity of those among the user's ``k`` nearest neighbours who
    rated it. Short lists are backfilled with popular movies, which get negative scores.
    ``ratings`` must contain only valid ratings.
    """
    selector = top_items_selector(n)
    pairs = materialize(get_rated_pairs(ratings), "pairs")
    users = pairs.select("user_id").distinct()
    item_counts = pairs.groupBy("item_id").count()
    neighbours = find_nearest_neighbours(
        _build_idf_vectors(pairs, item_counts), k
    ).drop("rank")
    popular_items = item_counts.selectExpr(
        "0 AS list", "item_id", "-1 / count AS level"
    )
    top_items = RankedLists(popular_items, ["list"], selector).read_best(
        users.selectExpr("user_id", "0 AS list", f"{4 * n} AS stride"),
        lambda level: level,
        lambda candidates: exclude_rated(candidates, pairs).selectExpr(
            *USER_ITEM_KEY, "level AS prediction"
        ),
        _top_items_from_neighbours(
            materialize(neighbours, "neighbours"), pairs, selector
        ),
    )
    return top_items.selectExpr("user_id", "rank", "item_id", "prediction AS score")
