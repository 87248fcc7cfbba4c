"""Check that users who rate the same items are co-located, limiting replication across tiles."""

from tastekin.operators.joins import prefilter_by_keys
from tastekin.operators.tiling import partition_into_tiles
from tastekin.settings import TILE_PRODUCTS


def test_user_clusters_stay_colocated_despite_popular_items(spark, configure):
    configure({TILE_PRODUCTS.key: 100_000})
    clustered_df = spark.range(1200 * 30).selectExpr(
        "id div 30 AS subject", "id div 30 % 40 * 30 + id % 30 AS link"
    )
    popular_df = spark.range(1200).selectExpr("id", "-1 - id div 60")
    entries = clustered_df.filter("pmod(xxhash64(subject, link), 4) > 0").union(
        popular_df
    )
    (tiles,) = partition_into_tiles(
        entries, entries.toDF("partner", "link"), same_kind=False
    )
    n_tiles, n_shuffled, n_products = tiles.selectExpr(
        "count(DISTINCT tile)",
        "sum(size(right_partner))",
        "sum(size(right_partner) * size(left_subject))",
    ).first()
    assert (
        n_products
        == entries.groupBy("link").count().selectExpr("sum(count * count)").first()[0]
    )
    assert n_tiles >= 7 and n_shuffled < 2 * entries.count()


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(50_000), spark.range(0, 900, 3)
        ).collect()
    }
    assert retained_ids >= set(range(0, 900, 3)) and len(retained_ids) < 600
