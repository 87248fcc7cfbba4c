"""Test that tiling shuffles only the entries each tile needs."""

from tastekin.operators import tiling
from tastekin.operators.tiling import partition_into_tiles
from tastekin.settings import TILE_PRODUCTS
from tastekin.sources.scratch import materialize
from tests.shuffles import count_shuffled_rows


def test_single_sliced_subject_does_not_reshuffle_all_partners(spark, configure):
    configure({TILE_PRODUCTS.key: 8000})
    heavy_subject_df = spark.range(20).selectExpr("-1L AS subject", "id AS link")
    subjects_df = heavy_subject_df.union(
        spark.range(800).selectExpr("id", "id AS link")
    )
    partners_df = spark.range(40_000).selectExpr("id AS partner", "id % 800 AS link")
    _, sliced_df = partition_into_tiles(subjects_df, partners_df, same_kind=False)
    assert count_shuffled_rows(sliced_df) < 10_000
    assert sum(len(row.right_partner) for row in sliced_df.collect()) == 20 * 50


def test_self_join_input_is_counted_once(spark, monkeypatch):
    recorded_counts = []

    def materialize_spy(sizes_df, label):
        recorded_counts.append(
            (
                count_shuffled_rows(sizes_df),
                {tuple(row)[1:] for row in sizes_df.collect()},
            )
        )
        return materialize(sizes_df, label)

    monkeypatch.setattr(tiling, "materialize", materialize_spy)
    subjects_df = spark.range(0, 4000, 1, 4).selectExpr(
        "id AS subject", "id % 1000 AS link"
    )
    partners_df = subjects_df.toDF("partner", "link")
    partition_into_tiles(subjects_df, partners_df, same_kind=True)
    partition_into_tiles(
        subjects_df, partners_df.filter("partner < 1000"), same_kind=True
    )
    assert recorded_counts == [(4000, {(4, 4)}), (5000, {(4, 1)})]
