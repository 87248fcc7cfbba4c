"""Partition an :class:`~tastekin.operators.overlap.Overlap` into tiles of bounded size.

A tile is a block of subjects and, for each link (join key) they use, that link's partners packed
in arrays.

* A subject's *load* is the number of products it takes part in. Blocks are balanced by load and
  follow communities (:mod:`~tastekin.operators.locality`), so arrays are replicated to few tiles.
* For a high-load subject, such as an account that rated everything or any rater of a movie that
  everyone rated, the partners are split into several *slices*, each in a separate tile.
* Subjects that share few links get smaller blocks, so that a tile's arrays fit in a task's memory.
* A *skewed* link is salted (the ``route`` column), so no task aggregates or shuffles all of it.

If no link is skewed, all entries fit in one tile and all products fit in one tile per core,
subjects are simply hash-partitioned into blocks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    col,
    count,
    expr,
    least,
    lit,
    when,
)

from tastekin.functions.hashing import hash_bucket, uniform
from tastekin.operators.joins import skew_safe_join, prefilter_by_keys
from tastekin.operators.locality import assign_communities, add_load_offsets
from tastekin.operators.partitioning import (
    core_count,
    repartition_by_tile,
    partition_count,
    task_count,
)
from tastekin.settings import TILE_ENTRIES, TILE_PRODUCTS
from tastekin.sources.scratch import materialize

# A tile's capacity is divided into this many parts. No subject's slice exceeds one part.
_PARTS_PER_TILE = 16

# Minimum number of rows that justifies a separate task.
_MIN_TASK_ROWS = 8192

# Approximate number of links sampled to estimate the entry count of a full tile.
_SAMPLED_LINKS = 256

# Entries with more columns than this, such as those with hub weights, count as multiple entries.
_ENTRY_COLUMNS = 5

# A link is skewed if its products exceed a tile, or either side's entries exceed one part.
_LINK_LOAD = f"greatest(1D * n_subjects * length, {_PARTS_PER_TILE} * greatest(n_subjects, length))"

# The ``Workload`` fields, aggregated from each link's ``n_subjects`` and partner count ``length``.
WORKLOAD_AGGREGATES = (
    "sum(n_subjects + length)",
    "sum(double(n_subjects) * length)",
    f"max({_LINK_LOAD})",
)


class Workload(NamedTuple):
    """Upper bounds on the entry count of both sides, the product count and the load per link."""

    n_rows: int
    n_products: float
    link_load: float

    @classmethod
    def of(cls, totals: Sequence) -> "Workload":
        return cls(*(total or 0 for total in totals))


@dataclass(frozen=True)
class _Layer:
    """Subjects with their ``block`` and partners with their ``slice``, to be joined on ``keys``."""

    subjects: DataFrame
    partners: DataFrame
    n_blocks: int
    n_slices: int
    keys: tuple[str, ...] = ("link",)


def partition_into_tiles(
    subjects: DataFrame,
    partners: DataFrame,
    same_kind: bool,
    work: Workload | None = None,
) -> list[DataFrame]:
    """Return the tiles of unsliced subjects, followed by one DataFrame per slice count in use.

    Each row has a ``tile``, a ``link``, and the other columns of the link's subjects and partners
    in that tile as parallel arrays, named ``left_...`` and ``right_...``. If ``same_kind`` is set,
    rows that would only produce self-pairs are dropped. The workload is computed from the data
    unless ``work`` is provided.
    """
    spark = subjects.sparkSession
    tile_load = TILE_PRODUCTS.of(spark)
    is_symmetric = subjects.select("link").sameSemantics(partners.select("link"))
    links = None if work else _compute_link_sizes(subjects, partners, is_symmetric)
    n_rows, n_products, link_load = work or Workload.of(
        links.selectExpr(*WORKLOAD_AGGREGATES).first()
    )
    n_partitions = min(
        partition_count(spark, n_rows, _load_per_part(tile_load)),
        n_rows // _MIN_TASK_ROWS + 1,
    )
    is_small_workload = (
        max(n_rows, link_load, n_products / core_count(spark)) <= tile_load
    )
    if is_small_workload and n_rows <= 2 * _tile_capacity(subjects, partners):
        n_blocks = max(n_partitions, math.ceil(n_products / tile_load))
        bucketed = subjects.withColumn("block", hash_bucket("subject", n_blocks))
        layers = [_Layer(bucketed, _sliced(partners, 1), n_blocks, 1)]
    else:
        subjects = materialize(subjects, "subjects")
        links = (
            _compute_link_sizes(subjects, partners, is_symmetric)
            if links is None
            else links
        )
        layers = _plan_layers_by_load(subjects, partners, links, tile_load)
    return [
        _build_layer_tiles(layer, task_count(spark, n_partitions), same_kind)
        for layer in layers
    ]


def _load_per_part(tile_load: int) -> int:
    return math.ceil(tile_load / _PARTS_PER_TILE)


def _tile_capacity(subjects: DataFrame, partners: DataFrame) -> int:
    """Return the number of entries that fit in a tile, adjusted for column count."""
    width = max(len(subjects.columns), len(partners.columns), _ENTRY_COLUMNS)
    return math.ceil(TILE_ENTRIES.of(subjects.sparkSession) * _ENTRY_COLUMNS / width)


def _sliced(partners: DataFrame, n_slices: int) -> DataFrame:
    return partners.withColumn("slice", hash_bucket("partner", n_slices))


def _plan_layers_by_load(
    subjects: DataFrame, partners: DataFrame, links: DataFrame, tile_load: int
) -> list[_Layer]:
    loads = _compute_subject_loads(subjects, links, _load_per_part(tile_load))
    skewed_links = links.filter(f"{_LINK_LOAD} > {tile_load}")
    n_skewed = skewed_links.count()
    layer_stats = (
        loads.groupBy("n_slices")
        .agg(count("*"), F.sum("load"), F.max("longest"))
        .collect()
    )
    layer_sizes = {1: (0, 0, 0)} | {n_slices: size for n_slices, *size in layer_stats}

    layers = []
    for n_slices, (n_subjects, load, max_link_length) in layer_sizes.items():
        n_blocks = math.ceil(
            partition_count(subjects.sparkSession, load, tile_load) / n_slices
        )
        layer_loads = loads.filter(f"n_slices = {n_slices}")
        capacity = _tile_capacity(subjects, partners) * n_slices
        # In the worst case, every product needs a separate entry on each side.
        max_blocks = math.ceil(2 * load / capacity)
        while n_blocks < min(max_blocks, n_subjects):
            max_entries = _estimate_max_block_entries(
                subjects,
                links,
                _assign_blocks(layer_loads, load, n_blocks),
                n_slices,
                capacity,
            )
            if max_entries <= capacity:
                break
            n_blocks = min(n_blocks * math.ceil(max_entries / capacity), max_blocks)
        layer_subjects = skew_safe_join(
            subjects,
            _assign_blocks(layer_loads, load, n_blocks),
            "subject",
            table_rows=n_subjects,
        )
        # Few subjects are sliced, so prefilter to their links to avoid re-aggregating the rest.
        layer_partners = (
            partners
            if n_slices == 1
            else prefilter_by_keys(partners, layer_subjects.select("link"))
        )
        layer = _Layer(
            layer_subjects, _sliced(layer_partners, n_slices), n_blocks, n_slices
        )
        if n_skewed:
            layer = _salt_skewed_links(
                layer, skewed_links, n_skewed, max_link_length, tile_load
            )
        layers.append(layer)
    return layers


def _assign_blocks(
    subject_loads: DataFrame, total_load: int, n_blocks: int
) -> DataFrame:
    """Range-partition subjects into blocks of about equal load, returning ``subject, block``."""
    load_per_block = max(-(-total_load // n_blocks), 1)
    return subject_loads.selectExpr(
        "subject", f"int(load_before div {load_per_block}) AS block"
    )


def _estimate_max_block_entries(
    subjects: DataFrame,
    links: DataFrame,
    blocks: DataFrame,
    n_slices: int,
    capacity: int,
) -> float:
    """Estimate the largest block's entry count (both sides) from a size-weighted link sample."""

    def count_entries(subject_count_col: str) -> Column:
        return expr(f"length + {subject_count_col} * least(length, {n_slices})")

    probability = least(
        count_entries("n_subjects") / (capacity / _SAMPLED_LINKS), lit(1.0)
    )
    sample = links.select("link", "length", probability.alias("chance"))
    sample = sample.filter(uniform("entries", "link") < col("chance"))
    link_usage = prefilter_by_keys(
        subjects.select("subject", "link"), sample.select("link")
    )
    link_usage = (
        skew_safe_join(link_usage, blocks, "subject").groupBy("block", "link").count()
    )
    sizes = skew_safe_join(link_usage, sample, "link").groupBy("block")
    sizes = sizes.agg(F.sum(count_entries("count") / col("chance")).alias("n_entries"))
    return sizes.agg(F.max("n_entries")).first()[0] or 0


def _compute_link_sizes(
    subjects: DataFrame, partners: DataFrame, is_symmetric: bool
) -> DataFrame:
    """Count subjects and partners (``length``) per link, scanning only one side if symmetric."""
    if is_symmetric:
        sizes = subjects.groupBy("link").agg(count("*").alias("n_subjects"))
        return materialize(sizes.withColumn("length", col("n_subjects")), "links")
    entries = subjects.selectExpr("link", "1 AS n_subjects", "0 AS length")
    entries = entries.union(partners.selectExpr("link", "0", "1"))
    sizes = entries.groupBy("link").sum("n_subjects", "length").toDF(*entries.columns)
    return materialize(sizes, "links")


def _compute_subject_loads(
    subjects: DataFrame, links: DataFrame, slice_load: int
) -> DataFrame:
    """Compute each subject's load, slice count (a power of 4) and load offset within its layer."""
    exponent = f"greatest(ceil(log(4, load / {slice_load})), 0)"
    loads = assign_communities(subjects, links.filter("length > 0"))
    return add_load_offsets(
        loads.selectExpr("*", f"int(pow(4, {exponent})) AS n_slices"), "n_slices"
    )


def _salt_skewed_links(
    layer: _Layer,
    skewed_links: DataFrame,
    n_skewed: int,
    max_link_length: int,
    tile_load: int,
) -> _Layer:
    """Salt both sides with a ``route``, so each pair on a link matches on exactly one route.

    A non-skewed link has a single route. A skewed link has ``copies`` replicas of each slice, each
    serving a subset of the blocks. Skewed links longer than any the layer uses are dropped.
    """
    shuffle_size = f"length / {layer.n_slices} * least(n_subjects, {layer.n_blocks})"
    copies = f"greatest({shuffle_size} / {tile_load}, n_subjects / {_load_per_part(tile_load)}, 1)"
    skewed_links = skewed_links.selectExpr(
        "link", "length", f"ceil({copies}) AS copies"
    )

    def add_salt(entries: DataFrame, salts_expr: str) -> DataFrame:
        return (
            skew_safe_join(entries, skewed_links, "link", "left", n_skewed)
            .filter(f"length IS NULL OR length <= {max_link_length}")
            .selectExpr(
                *entries.columns, f"explode(coalesce({salts_expr}, array(0L))) AS route"
            )
        )

    subject_salts = f"sequence(block % copies, {layer.n_slices} * copies - 1, copies)"
    partner_salts = "sequence(slice * copies, (slice + 1) * copies - 1)"
    return replace(
        layer,
        subjects=add_salt(layer.subjects, subject_salts),
        partners=add_salt(layer.partners, partner_salts),
        keys=("link", "route"),
    )


def _build_layer_tiles(layer: _Layer, n_tasks: int, same_kind: bool) -> DataFrame:
    """Aggregate and join both sides with a single shuffle each, then repartition by tile."""

    def collect_arrays(entries: DataFrame, group_col: str, prefix: str) -> DataFrame:
        value_cols = [
            name for name in entries.columns if name not in (*layer.keys, group_col)
        ]
        return (
            entries.repartition(n_tasks, *layer.keys)
            .groupBy(*layer.keys, group_col)
            .agg(
                *(
                    expr(f"collect_list({name}) AS {prefix}{name}")
                    for name in value_cols
                )
            )
        )

    joined = collect_arrays(layer.subjects, "block", "left_").join(
        collect_arrays(layer.partners, "slice", "right_").hint("merge"),
        list(layer.keys),
    )
    if same_kind:
        # A subject appears twice under a link for which it has both an entry and a query.
        has_non_self_pair = "array_distinct(left_subject) != right_partner"
        joined = joined.filter(f"size(right_partner) > 1 OR {has_non_self_pair}")
    if "left_asked" in joined.columns:
        joined = _zero_unused_values(joined)
    joined = joined.selectExpr(f"block * {layer.n_slices} + slice AS tile", "*")
    return repartition_by_tile(
        joined.drop("block", "slice", "route"), layer.n_blocks * layer.n_slices
    )


def _zero_unused_values(df: DataFrame) -> DataFrame:
    """Zero out values that no subject in the tile reads, so they compress well in the shuffle."""
    read_by_queries = {"right_deviation": True, "right_weight": False}
    zeros = array_repeat(lit(0.0), F.size("right_partner"))
    return df.withColumns(
        {
            name: when(array_contains("left_asked", is_query), col(name)).otherwise(
                zeros
            )
            for name, is_query in read_by_queries.items()
            if name in df.columns
        }
    )
