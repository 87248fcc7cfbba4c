"""Test that self-matches do not inflate the tile of a user who rated nearly every item."""

from tastekin.operators.tiling import partition_into_tiles


def test_queried_links_unique_to_one_subject_are_excluded_from_tiles(spark):
    heavy_subject_df = spark.range(3000).selectExpr(
        "7L AS subject", "id AS link", "false AS asked"
    )
    subjects_df = heavy_subject_df.union(
        heavy_subject_df.selectExpr("subject", "link", "true")
    )
    other_partners_df = spark.range(10).selectExpr("100 + id AS partner", "id AS link")
    (tiles_df,) = partition_into_tiles(
        subjects_df,
        other_partners_df.union(heavy_subject_df.drop("asked")),
        same_kind=True,
    )
    matches = sorted(
        (row.link, row.left_subject, sorted(row.right_partner))
        for row in tiles_df.collect()
    )
    assert matches == [(link, [7, 7], [7, 100 + link]) for link in range(10)]
