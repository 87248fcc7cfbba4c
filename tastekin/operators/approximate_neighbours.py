"""Approximate nearest neighbour search, tuned to a target recall.

Each movie's raters are compared only with the users who have its largest positive and negative unit
deviations. The top candidates by these partial dot products are rescored exactly and reranked. The
number of raters and candidates needed is tuned on a sample of users with known exact neighbours.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, map_from_arrays

from tastekin.functions.hashing import uniform
from tastekin.functions.ratings import round_score
from tastekin.operators.census import Census
from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.operators.joins import skew_safe_join, prefilter_by_keys
from tastekin.operators.neighbours import (
    neighbour_sort_order,
    search,
    build_vector_overlap,
)
from tastekin.operators.ranking import add_running_totals, top_per_group
from tastekin.operators.strips import Strip, top_indexes_per_group
from tastekin.sources.scratch import materialize

_EDGE_KEY = ["user_id", "neighbour_id"]

# The sample recall must exceed the target by this many standard errors.
_STANDARD_ERRORS = 4

# A user's entries for movies with truncated rater lists are packed into one row, up to this limit.
_MAX_ARRAY_ENTRIES = 256


class Width(NamedTuple):
    """Search limits: raters per movie and deviation sign (``voices``), and candidates per user."""

    voices: int
    candidates: int

    def widened(self) -> "Width":
        return Width(2 * self.voices, math.ceil(1.5 * self.candidates))


def rank_by_magnitude(vectors: DataFrame) -> DataFrame:
    """Return non-zero entries with ``place``, their rank by magnitude within each movie and sign."""
    nonzero = vectors.filter("unit_deviation != 0")
    nonzero = nonzero.selectExpr(
        *USER_ITEM_KEY, "unit_deviation", "unit_deviation > 0 AS is_for"
    )
    sort_order = [F.abs("unit_deviation").desc(), "user_id"]
    ranked = add_running_totals(
        nonzero, sort_order, ["item_id", "is_for"], place=lit(1)
    )
    return materialize(ranked.drop("is_for"), "entries")


def _top_candidates_in_strip(strip: Strip, n: int) -> list[np.ndarray]:
    partial_sum = strip.total()
    top_indexes, _ = top_indexes_per_group(strip.row, partial_sum, n)
    return [*strip.ids(top_indexes), partial_sum[top_indexes]]


def _generate_candidates(
    queries: DataFrame, entries: DataFrame, width: Width
) -> DataFrame:
    n = width.candidates
    return build_vector_overlap(
        queries, entries.filter(f"place <= {width.voices}")
    ).reduce(
        partial(_top_candidates_in_strip, n=n),
        "user_id bigint, neighbour_id bigint, similarity double",
        merge=lambda df: top_per_group(df, ["user_id"], neighbour_sort_order(), n).drop(
            "rank"
        ),
    )


def tune_search_width(
    entries: DataFrame, k: int, min_recall: float = 0.8, sample_size: int = 1000
) -> Width:
    """Widen the search over :func:`rank_by_magnitude` entries until it reaches ``min_recall``.

    A true neighbour among the candidates always survives reranking, so recall can be measured from
    the candidates alone. In the worst case the search widens until it is exact.
    """
    stats = Census.of(entries)
    sample_rate = min(sample_size / max(stats.n_users, 1), 1)
    sample = entries.filter(uniform("recall", "user_id") < sample_rate)
    corpus = prefilter_by_keys(entries, sample.select("item_id"))
    ground_truth = materialize(
        search(sample, corpus, k, stats).filter("similarity > 0"), "neighbours"
    )
    width = Width(2 * k + 4, 2 * k)
    while True:
        candidates = _generate_candidates(sample, corpus, width).selectExpr(
            *_EDGE_KEY, "true AS is_found"
        )
        surplus, variance = (
            ground_truth.join(candidates, _EDGE_KEY, "left")
            .groupBy("user_id")
            .agg(expr(f"count(is_found) - {min_recall}D * count(*) AS surplus"))
            .selectExpr(
                "zeroifnull(sum(surplus))", "zeroifnull(var_samp(surplus) * count(*))"
            )
            .first()
        )
        if surplus >= _STANDARD_ERRORS * math.sqrt(variance * (1 - sample_rate)):
            return width
        width = width.widened()


def _rescore_with_arrays(
    pairs: DataFrame, user_entries: DataFrame, pruned: DataFrame
) -> DataFrame:
    """Add the dot product of ``user_entries`` and the neighbour's ``pruned`` entries to each pair."""
    items = collect_list("item_id")
    weights = collect_list("unit_deviation")
    neighbours = pruned.groupBy("neighbour_id").agg(
        items.alias("items"), weights.alias("weights")
    )
    users = user_entries.groupBy("user_id").agg(
        map_from_arrays(items, weights).alias("own")
    )
    products = (
        "zip_with(items, weights, (item, weight) -> weight * zeroifnull(own[item]))"
    )
    correction = f"zeroifnull(aggregate({products}, 0D, (total, term) -> total + term))"
    joined = skew_safe_join(
        skew_safe_join(pairs, neighbours, "neighbour_id", "left"),
        users,
        "user_id",
        "left",
    )
    return joined.selectExpr(*_EDGE_KEY, f"similarity + {correction} AS similarity")


def _completed_in_rows(
    pairs: DataFrame, user_entries: DataFrame, pruned: DataFrame
) -> DataFrame:
    """Rescore pairs with any number of entries, at the cost of one row per pair and user entry."""
    pruned = pruned.withColumnRenamed("unit_deviation", "quiet_weight")
    probes = skew_safe_join(user_entries, pairs.select(_EDGE_KEY), "user_id")
    corrections = skew_safe_join(probes, pruned, ["neighbour_id", "item_id"])
    corrections = corrections.selectExpr(
        *_EDGE_KEY, "unit_deviation * quiet_weight AS similarity"
    )
    return (
        pairs.unionByName(corrections)
        .groupBy(_EDGE_KEY)
        .agg(F.sum("similarity").alias("similarity"))
    )


def rescore_candidates(
    candidates: DataFrame, entries: DataFrame, voices: int
) -> DataFrame:
    """Make each ``similarity`` exact by adding the products pruned by the ``voices`` rank cutoff."""
    truncated = entries.filter(f"place > {voices}").select("item_id").distinct()
    affected = skew_safe_join(
        prefilter_by_keys(entries, truncated), truncated, "item_id", "left_semi"
    )
    affected = affected.selectExpr(
        *USER_ITEM_KEY, "unit_deviation", f"place > {voices} AS is_quiet"
    )
    affected = materialize(affected, "entries")
    heavy_users = (
        affected.groupBy("user_id").count().filter(f"count > {_MAX_ARRAY_ENTRIES}")
    )
    heavy_users = materialize(
        heavy_users.selectExpr("user_id", "true AS is_busy"), "busy-users"
    )
    n_heavy = heavy_users.count()

    def build_join_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        pruned = df.filter("is_quiet").withColumnRenamed("user_id", "neighbour_id")
        return df.drop("is_quiet"), pruned.drop("is_quiet")

    for key in _EDGE_KEY:
        candidates = skew_safe_join(
            candidates, heavy_users.toDF(key, f"busy_{key}"), key, "left", n_heavy
        )
    is_heavy = expr("coalesce(busy_user_id, busy_neighbour_id, false)")
    heavy_pairs, light_pairs = (
        candidates.filter(x).select(*_EDGE_KEY, "similarity")
        for x in (is_heavy, ~is_heavy)
    )
    light_entries = skew_safe_join(
        affected, heavy_users.select("user_id"), "user_id", "left_anti", n_heavy
    )
    rescored = _rescore_with_arrays(light_pairs, *build_join_sides(light_entries))
    return (
        rescored.union(_completed_in_rows(heavy_pairs, *build_join_sides(affected)))
        if n_heavy
        else rescored
    )


def search_neighbours(entries: DataFrame, k: int, width: Width) -> DataFrame:
    """Return each user's top ``k`` neighbours found at ``width``, with exact, positive similarity."""
    candidates = materialize(
        _generate_candidates(entries, entries, width), "candidates"
    )
    rescored = rescore_candidates(candidates, entries, width.voices)
    rescored = rescored.withColumn("similarity", round_score(col("similarity"))).filter(
        "similarity > 0"
    )
    ranked = top_per_group(rescored, ["user_id"], neighbour_sort_order(), k)
    return ranked.select(*_EDGE_KEY, "rank", "similarity")


def approximate_neighbours(
    vectors: DataFrame, k: int, min_recall: float = 0.8
) -> DataFrame:
    """Find the ``k`` nearest neighbours with positive similarity, reaching ``min_recall`` overall."""
    entries = rank_by_magnitude(vectors)
    return search_neighbours(entries, k, tune_search_width(entries, k, min_recall))
