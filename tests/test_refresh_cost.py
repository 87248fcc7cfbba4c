"""Test that a refresh costs one search, regardless of prior refreshes or a new hot item's size."""

from tastekin.operators.census import Census
from tastekin.settings import TILE_PRODUCTS


def test_item_dominating_workload_is_flagged_below_hot_key_threshold(spark, configure):
    configure({TILE_PRODUCTS.key: 4096})
    uniform_df = spark.range(5000).selectExpr(
        "id % 1000 AS user_id", "1 + id div 10 AS item_id"
    )
    assert Census.of(uniform_df).hits == ()
    assert Census.of(
        uniform_df.union(spark.range(1000).selectExpr("id", "0L"))
    ).hits == (0,)
