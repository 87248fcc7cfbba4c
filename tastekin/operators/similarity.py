"""User-user and item-item similarity, using the vectors from :mod:`tastekin.operators.deviations`."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from tastekin.concurrency import run_concurrently
from tastekin.operators.cleaning import USER_ITEM_KEY
from tastekin.operators.deviations import L2_NORM_SQL
from tastekin.operators.grouping import AttachAggregates, apply_with_group_aggregates
from tastekin.operators.hubs import (
    top_partners_with_hubs,
    has_hub_columns,
    find_hubs,
    dot_products_and_overlap,
    dot_products,
)
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.overlap import Overlap
from tastekin.operators.ranking import top_per_group
from tastekin.operators.strips import Strip, top_indexes_per_group, round_scores
from tastekin.operators.tiling import WORKLOAD_AGGREGATES, Workload
from tastekin.sources.scratch import materialize


def cosine(strip: Strip) -> np.ndarray:
    """Return the cosine similarity of each pair. Weights must form unit vectors."""
    return round_scores(
        dot_products(strip) if has_hub_columns(strip) else strip.total()
    )


def jaccard(strip: Strip) -> np.ndarray:
    """Return the Jaccard similarity of each pair. Entries must have a ``set_size``."""
    return strip.n_common / _union_size(strip)


def _union_size(strip: Strip) -> np.ndarray:
    return strip.of_subject("set_size") + strip.of_partner("set_size") - strip.n_common


def rated_sets(ratings: DataFrame) -> DataFrame:
    """Return distinct ``user_id, item_id`` pairs, with the user's movie count in ``set_size``."""

    def deduplicate_and_count(
        df: DataFrame, attach_aggregates: AttachAggregates
    ) -> DataFrame:
        return attach_aggregates(df.distinct(), {"set_size": count("*")})

    return materialize(
        apply_with_group_aggregates(
            ratings.select(USER_ITEM_KEY), "user_id", deduplicate_and_count
        ),
        "sets",
    )


def build_user_overlap(
    entries: DataFrame,
    *columns: str,
    pair_rule: np.ufunc = np.not_equal,
    work: Workload | None = None,
) -> Overlap:
    """Build the user-user overlap on shared movies, including the SQL expressions in ``columns``."""
    subjects = entries.selectExpr("user_id AS subject", "item_id AS link", *columns)
    return Overlap(
        subjects, subjects.withColumnRenamed("subject", "partner"), pair_rule, work
    )


def pairing_work(ratings: DataFrame) -> Workload:
    """Estimate the workload of pairing each movie's raters. Duplicate ratings only inflate it."""
    rating_counts = ratings.groupBy("item_id").agg(count("*").alias("length"))
    return Workload.of(
        rating_counts.selectExpr("*", "length AS n_subjects")
        .selectExpr(*WORKLOAD_AGGREGATES)
        .first()
    )


def cosine_pairs(vectors: DataFrame, work: Workload | None = None) -> DataFrame:
    """Compute adjusted cosine similarity for all ``user_a < user_b`` who rated a common movie."""
    return build_user_overlap(
        vectors, "unit_deviation AS weight", pair_rule=np.less, work=work
    ).reduce(
        lambda strip: [*strip.ids(), strip.n_common, cosine(strip)],
        "user_a bigint, user_b bigint, n_common bigint, similarity double",
    )


def jaccard_pairs(ratings: DataFrame) -> DataFrame:
    """Compute Jaccard similarity for all ``user_a < user_b`` who rated a common movie."""
    tasks = partial(rated_sets, ratings), partial(pairing_work, ratings)
    item_sets, workload = run_concurrently(ratings.sparkSession, *tasks)
    overlaps = build_user_overlap(
        item_sets, "set_size", pair_rule=np.less, work=workload
    ).reduce(
        lambda strip: [*strip.ids(), strip.n_common, _union_size(strip)],
        "user_a bigint, user_b bigint, n_common bigint, n_union bigint",
    )
    return overlaps.selectExpr("*", "n_common / n_union AS similarity")


def _reduce_similar_items(strip: Strip, n: int, min_common: int) -> list[np.ndarray]:
    products, n_common = dot_products_and_overlap(strip)
    similarity = round_scores(products)
    is_eligible = (similarity > 0) & (n_common >= min_common)
    top_indexes, rank = top_indexes_per_group(strip.row, similarity, n, is_eligible)
    item_ids, similar_ids = strip.ids(top_indexes)
    return [item_ids, rank, similar_ids, n_common[top_indexes], similarity[top_indexes]]


def find_similar_items(
    vectors: DataFrame, n: int = 30, min_common: int = 3
) -> DataFrame:
    """Find each movie's top ``n`` by positive cosine, with at least ``min_common`` shared raters.

    A user who rated most of the catalogue would link nearly all pairs of movies, so such users
    are treated as :mod:`~tastekin.operators.hubs`. The ``min_common`` - 1 most active users are
    always treated as hubs, as no pair can qualify through them alone. The result is exact.
    """
    norms = (
        vectors.groupBy("item_id")
        .agg(expr(f"{L2_NORM_SQL} AS norm"))
        .filter("norm > 0")
    )
    item_vectors = skew_safe_join(vectors, norms, "item_id").selectExpr(
        "item_id AS subject", "user_id AS link", "deviation / norm AS weight"
    )
    item_vectors = materialize(item_vectors, "item-vectors")
    join_sides = item_vectors, item_vectors.withColumnRenamed("subject", "partner")

    def rank_similar_items(overlap: Overlap) -> DataFrame:
        order_by = [desc("similarity"), "partner"]
        return overlap.reduce(
            partial(_reduce_similar_items, n=n, min_common=min_common),
            "subject bigint, rank int, partner bigint, n_common bigint, similarity double",
            merge=lambda df: top_per_group(df, ["subject"], order_by, n),
        )

    if hub_users := find_hubs(item_vectors, "link", at_least=min_common - 1):
        similar_items = top_partners_with_hubs(
            *join_sides, hub_users, rank_similar_items, n, min_common, floor=0.0
        )
    else:
        similar_items = rank_similar_items(Overlap(*join_sides, np.not_equal))
    return similar_items.withColumnsRenamed(
        {"subject": "item_id", "partner": "similar_id"}
    )
