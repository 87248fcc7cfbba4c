"""Skew handling for *hubs*: links that are hot keys, such as hot items and very active users.

Joining on a hub would produce the cross product of its members. Instead, hub weights are attached
to every entry as columns ``hub_0, hub_1, ...`` (NaN if missing), so any pair matched on another
link gets its exact dot product. For pairs that share only hubs, the dot product is that of their
short hub vectors, and the top pairs are found through :mod:`~tastekin.operators.cells`.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit, when

from tastekin.operators.cells import WIDENING_FACTOR, CellIndex
from tastekin.operators.joins import skew_safe_join, prefilter_by_keys
from tastekin.operators.overlap import Overlap
from tastekin.operators.strips import QueryMatches, Strip
from tastekin.settings import HOT_KEY_ROWS, MAX_HUBS
from tastekin.sources.scratch import IterationScratchTable, materialize

_HUB_PREFIX = "hub_"
_MIN_ID = -(2**63)

# Scoring a pair in a tile costs far more than computing a cell's bound, so prefer small cells.
_GRID_RESOLUTION = 4


def find_hubs(entries: DataFrame, link: str, at_least: int = 0) -> tuple[int, ...]:
    """Return the values of ``link`` that are hot keys or among the ``at_least`` most frequent."""
    spark = entries.sparkSession
    counts = (
        entries.groupBy(link)
        .count()
        .orderBy(desc("count"), link)
        .take(MAX_HUBS.of(spark))
    )
    threshold = HOT_KEY_ROWS.of(spark)
    return tuple(
        key
        for i, (key, count) in enumerate(counts)
        if count > threshold or i < at_least
    )


def hub_weights(entries: DataFrame, hubs: Sequence[int]) -> DataFrame:
    """Pivot ``<key>, link, weight`` entries into hub columns, for keys with at least one hub."""
    weights = (
        F.max(when(col("link") == hub, col("weight"))).alias(f"{_HUB_PREFIX}{i}")
        for i, hub in enumerate(hubs)
    )
    pivoted = (
        entries.filter(col("link").isin(*hubs))
        .groupBy(entries.columns[0])
        .agg(*weights)
    )
    return materialize(pivoted, "hub-weights")


def get_hot_item_weights(
    vectors: DataFrame, hits: Sequence[int], column: str = "unit_deviation"
) -> DataFrame:
    """Return :func:`hub_weights` for users who rated a hot item, using ``column`` as the weight."""
    return hub_weights(
        vectors.selectExpr("user_id", "item_id AS link", f"{column} AS weight"), hits
    )


def attach_hub_weights(entries: DataFrame, weights: DataFrame) -> DataFrame:
    """Left-join the hub columns to the entries by key, filling missing weights with NaN."""
    key, *columns = weights.columns
    return skew_safe_join(entries, weights, key, "left").fillna(math.nan, columns)


def has_hub_columns(strip: Strip) -> bool:
    return f"{_HUB_PREFIX}0" in strip.tile.left


def get_hub_columns(columns: Iterable[str]) -> list[str]:
    return [name for name in columns if name.startswith(_HUB_PREFIX)]


def iter_hub_products(pairs: Strip | QueryMatches) -> Iterator[np.ndarray]:
    """Yield the weight products of all pairs for each hub, with NaN if either weight is missing."""
    return (
        pairs.of_subject(name) * pairs.of_partner(name)
        for name in get_hub_columns(pairs.tile.left)
    )


def hub_dot_products_and_overlap(
    pairs: Strip | QueryMatches,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's dot product over hub weights and its number of shared hubs."""
    total, n_shared = 0.0, 0
    for product in iter_hub_products(pairs):
        is_shared = ~np.isnan(product)
        total = total + np.where(is_shared, product, 0.0)
        n_shared = n_shared + is_shared
    return total, n_shared


def dot_products_and_overlap(strip: Strip) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's full dot product and number of shared links, including hubs."""
    total, n_shared = hub_dot_products_and_overlap(strip)
    total = total + strip.total(_product_or_zero)
    return total, n_shared + strip.total(
        lambda own, other: ~np.isnan(own * other)
    ).astype(int)


def dot_products(strip: Strip) -> np.ndarray:
    """Return each pair's full dot product, including hubs."""
    return hub_dot_products_and_overlap(strip)[0] + strip.total(_product_or_zero)


def _product_or_zero(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    product = own * other
    return np.where(np.isnan(product), 0.0, product)


def _build_hub_vectors(weights: DataFrame, min_common: int) -> DataFrame:
    """Return ``id, bias, vector`` for the keys that could qualify through their hubs alone."""
    key, *columns = weights.columns
    return (
        weights.selectExpr(
            f"{key} AS id", "0D AS bias", f"array({', '.join(columns)}) AS vector"
        )
        .filter(
            f"size(array_compact(vector)) >= {min_common} AND exists(vector, x -> x != 0)"
        )
        .withColumn("vector", expr("transform(vector, x -> coalesce(x, 0D))"))
    )


def add_cell_links(
    entries: DataFrame, cell_assignments: DataFrame, weights: DataFrame
) -> DataFrame:
    """Add a synthetic link per (key, cell) row. Its NaN weight creates pairs but adds no score."""
    key = weights.columns[0]
    links = cell_assignments.toDF(key, "cell").selectExpr(
        key, "xxhash64(cell)", "double('NaN')"
    )
    return attach_hub_weights(entries.union(links), weights)


def top_partners_with_hubs(
    subjects: DataFrame,
    partners: DataFrame,
    hubs: Sequence[int],
    rank: Callable[[Overlap], DataFrame],
    n: int,
    min_common: int = 1,
    floor: float = -math.inf,
) -> DataFrame:
    """Find the exact top ``n`` partners of each subject, without pairing all members of a hub.

    ``subjects`` has ``subject, link, weight`` and ``partners`` has ``partner, link, weight``.
    ``rank`` reduces an overlap to ``subject, partner, rank, similarity`` rows, for partners with
    at least ``min_common`` shared links and a similarity above ``floor``.

    Each subject is first compared with the partners in a few cells. The search then widens until
    no unvisited cell could change that subject's results.
    """
    subject_weights = hub_weights(subjects, hubs)
    partner_weights = hub_weights(partners, hubs)
    subjects, partners = (
        side.filter(~col("link").isin(*hubs)) for side in (subjects, partners)
    )
    partner_vectors = _build_hub_vectors(partner_weights, min_common)
    if partner_vectors.isEmpty():
        return rank(
            Overlap(
                attach_hub_weights(subjects, subject_weights),
                attach_hub_weights(partners, partner_weights),
                np.not_equal,
            )
        )

    cell_index = CellIndex(partner_vectors, _GRID_RESOLUTION)
    partners = add_cell_links(
        partners, cell_index.members.select("id", "cell"), partner_weights
    )
    partners = materialize(partners, "partners")
    plan_table = IterationScratchTable("visits")
    entry_table = IterationScratchTable("subjects")
    result_table = IterationScratchTable("top-lists")

    def plan_search(queries: DataFrame, cell_limit: int) -> DataFrame:
        queries = queries.withColumn("last", coalesce("last", lit(_MIN_ID)))
        planned = queries.fillna({"bar": floor}).withColumn(
            "cells", cell_index.promising(cell_limit)
        )
        return plan_table.replace(planned.select("subject", "vector", "cells"))

    def search(subject_entries: DataFrame, queries: DataFrame) -> DataFrame:
        linked = add_cell_links(
            subject_entries,
            queries.select("subject", explode("cells")),
            subject_weights,
        )
        linked = entry_table.replace(linked)
        return rank(
            Overlap(
                linked, prefilter_by_keys(partners, linked.select("link")), np.not_equal
            )
        )

    cell_limit = WIDENING_FACTOR * math.ceil(n / cell_index.size)
    initial_columns = (
        "id AS subject",
        "vector",
        "double(null) AS bar",
        "bigint(null) AS last",
    )
    queries = plan_search(
        _build_hub_vectors(subject_weights, min_common).selectExpr(*initial_columns),
        cell_limit,
    )
    top_partners = result_table.replace(search(subjects, queries))
    while True:
        cutoffs = top_partners.filter(f"rank = {n} AND similarity > 0")
        cutoffs = cutoffs.selectExpr("subject", "similarity AS bar", "partner AS last")
        queries = plan_search(
            queries.join(cutoffs, "subject", "left"), WIDENING_FACTOR * cell_limit
        )
        queries, cell_limit = (
            queries.filter(f"size(cells) > {cell_limit}"),
            WIDENING_FACTOR * cell_limit,
        )
        if queries.isEmpty():
            return top_partners
        updates = search(
            skew_safe_join(subjects, queries.select("subject"), "subject", "left_semi"),
            queries,
        )
        top_partners = result_table.replace(
            top_partners.join(queries, "subject", "left_anti").unionByName(updates)
        )
