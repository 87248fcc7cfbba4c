"""Test that a tile fits in task memory even when its subjects share few links."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tastekin.operators.strips import Tile
from tastekin.operators.tiling import partition_into_tiles


def test_tile_size_is_bounded_for_subjects_with_disjoint_links(spark, configure):
    configure({"spark.tastekin.tileEntries": 2000})
    subjects_df = spark.range(800).selectExpr("id AS subject", "id AS link")
    partners_df = spark.range(40_000).selectExpr("id AS partner", "id % 800 AS link")
    (tiles_df,) = partition_into_tiles(subjects_df, partners_df, same_kind=False)
    sizes = (
        tiles_df.selectExpr("tile", "size(right_partner) AS n")
        .groupBy("tile")
        .sum("n")
        .collect()
    )
    assert sum(size for _, size in sizes) == 40_000
    assert max(size for _, size in sizes) <= 2000


def test_tile_size_is_bounded_for_many_subjects_with_few_partners(spark, configure):
    configure({"spark.tastekin.tileEntries": 2000})
    subjects_df = spark.range(40_000).selectExpr(
        "id div 20 AS subject", "id % 100 AS link"
    )
    partners_df = spark.range(100).selectExpr("id AS partner", "id AS link")
    (tiles_df,) = partition_into_tiles(subjects_df, partners_df, same_kind=False)
    sizes = (
        tiles_df.selectExpr("tile", "size(left_subject) AS n")
        .groupBy("tile")
        .sum("n")
        .collect()
    )
    assert sum(size for _, size in sizes) == 40_000
    assert max(size for _, size in sizes) <= 2000


def test_wide_rows_produce_smaller_tiles(spark, configure):
    configure({"spark.tastekin.tileEntries": 8000})
    extra_columns = [f"0D AS hub_{i}" for i in range(18)]
    subjects_df = spark.range(800).selectExpr(
        "id AS subject", "id AS link", *extra_columns
    )
    partners_df = spark.range(40_000).selectExpr(
        "id AS partner", "id % 800 AS link", *extra_columns
    )
    (tiles_df,) = partition_into_tiles(subjects_df, partners_df, same_kind=False)
    sizes = (
        tiles_df.selectExpr("tile", "size(right_partner) AS n")
        .groupBy("tile")
        .sum("n")
        .collect()
    )
    assert sum(size for _, size in sizes) == 40_000
    assert max(size for _, size in sizes) <= 2000


def test_unpacking_tile_does_not_double_peak_memory():
    n_batches = 40
    n_links = 250
    partners_per_link = 50
    arrow_bytes = []

    def generate_batches():
        for batch_index in range(n_batches):
            arrow_bytes.append(pa.total_allocated_bytes())
            yield pa.record_batch(
                {
                    "link": np.arange(n_links) + batch_index * n_links,
                    "left_subject": [[-1 - batch_index]] * n_links,
                    "right_partner": [list(range(partners_per_link))] * n_links,
                    "right_weight": [[0.5] * partners_per_link] * n_links,
                }
            )

    tracemalloc.start()
    try:
        tile = Tile(generate_batches(), np.not_equal)
        peak_bytes = (
            tracemalloc.get_traced_memory()[1] + max(arrow_bytes) - arrow_bytes[0]
        )
    finally:
        tracemalloc.stop()
    n_entries = n_batches * n_links * partners_per_link
    assert sum(strip.n_common.sum() for strip in tile.strips()) == n_entries
    # The partner, weight and column arrays each use eight bytes per entry.
    assert peak_bytes < 28 * n_entries
