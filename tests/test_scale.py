"""Test that hot keys are split and query plans avoid operations that do not scale."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, lit, spark_partition_id

from tastekin.operators.cleaning import filter_valid_ratings
from tastekin.operators.deviations import compute_user_means
from tastekin.operators.grouping import apply_with_group_aggregates
from tastekin.operators.indexes import paginate_ids
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.overlap import Overlap
from tastekin.operators.ranking import add_running_totals, top_per_group
from tastekin.operators.shortlists import RankedLists, top_items_selector
from tastekin.operators.strips import rank_within_groups, stable_argsort
from tastekin.settings import HOT_KEY_ROWS, TILE_PRODUCTS
from tastekin.sources.tables import read_table
from tests.folders import create_df, collect_sorted_rows


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return 60,000 ratings, a third of them from user 7."""
    return spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 7, id div 20 + 10) AS user_id",
        "id AS item_id",
        "1D + id % 5 AS rating",
    )


def test_joins_split_hot_key_between_other_operations_on_same_key(
    skewed, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    min_ratings_df = skewed.groupBy("user_id").agg(F.min("rating").alias("lowest"))
    joined_df = skew_safe_join(
        skew_safe_join(skewed, compute_user_means(skewed), "user_id"),
        min_ratings_df,
        "user_id",
    )
    aggregated_df = joined_df.groupBy("user_id").agg(
        expr("sum(item_id * (user_mean - lowest))")
    )
    final_plan = get_executed_plan(aggregated_df, capsys).partition(
        "== Initial Plan =="
    )[0]
    assert final_plan.count("skew=true") == 2


@pytest.mark.parametrize(
    "table_rows, hinted", [(1000, True), (10**9, False), (None, False)]
)
def test_join_adds_broadcast_hint_only_within_size_limit(
    skewed, capsys, table_rows, hinted
):
    skew_safe_join(
        skewed, compute_user_means(skewed), "user_id", table_rows=table_rows
    ).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_group_aggregates_keep_hot_key_spread_across_partitions(skewed, configure):
    configure({HOT_KEY_ROWS.key: 1000})
    counts_df = apply_with_group_aggregates(
        skewed, "user_id", lambda df, attach: attach(df, {"n": count("*")})
    )
    counts_pdf = (
        counts_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert len(counts_pdf) == 60_000
    assert (counts_pdf.n == counts_pdf.groupby("user_id").n.transform("size")).all()
    assert counts_pdf[counts_pdf.user_id == 7].groupby("task").size().max() < 2000


def test_tile_size_is_bounded_with_hot_item_and_hot_user(spark, configure):
    configure({TILE_PRODUCTS.key: 4096})
    rng = random.Random(3)
    pairs = {(user, 0) for user in range(300)} | {(0, item) for item in range(1500)}
    pairs |= {(user, rng.randrange(1500)) for user in range(300) for _ in range(4)}
    entries_df = create_df(spark, sorted(pairs), "subject bigint, link bigint")

    def measure_workload(strip):
        tile = strip.tile
        return [
            [strip.n_common.sum()],
            [len(tile.left["subject"])],
            [len(tile.right["partner"])],
        ]

    overlap = Overlap(entries_df, entries_df.toDF("partner", "link"), np.not_equal)
    product_counts, left_sizes, right_sizes = zip(
        *overlap.reduce(measure_workload, "a long, b long, c long").collect()
    )
    rater_counts = np.bincount([item for _, item in pairs])
    assert sum(product_counts) == (rater_counts * (rater_counts - 1)).sum()
    assert max(product_counts) < 2 * 4096
    assert max(left_sizes + right_sizes) < len(pairs) / 2


@pytest.mark.parametrize("n", [3, 1000])
def test_top_per_group_prunes_rows_before_final_shuffle(skewed, capsys, n):
    top_df = top_per_group(skewed, ["user_id"], [desc("item_id")], n).where(
        "user_id = 7"
    )
    plan = get_executed_plan(top_df, capsys)
    assert "Partial" in plan or "xxhash64" in plan
    assert collect_sorted_rows(top_df.select("rank", "item_id")) == [
        (r, 60_000 - 3 * r) for r in range(1, n + 1)
    ]


def test_small_input_with_high_fanout_is_split_into_bounded_tiles(spark, configure):
    configure({TILE_PRODUCTS.key: 4096})
    entries_df = spark.range(400).selectExpr("id AS subject", "0L AS link")

    def measure_workload(strip):
        tile = strip.tile
        return [[strip.n_common.sum()], [len(set(tile.row)) * len(set(tile.column))]]

    overlap = Overlap(entries_df, entries_df.toDF("partner", "link"))
    product_counts, tile_sizes = zip(
        *overlap.reduce(measure_workload, "a long, b long").collect()
    )
    assert sum(product_counts) == 400**2 and max(tile_sizes) < 2 * 4096


def test_many_hot_keys_stay_spread_across_partitions(spark, configure):
    configure({HOT_KEY_ROWS.key: 3})
    input_df = spark.range(0, 48_000, 1, 4).selectExpr("id % 12000 AS user_id")
    counts_df = apply_with_group_aggregates(
        input_df, "user_id", lambda df, attach: attach(df, {"n": count("*")})
    )
    counts_pdf = (
        counts_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    assert (counts_pdf.n == 4).all() and len(counts_pdf.drop_duplicates()) == 48_000


def test_running_totals_reset_for_each_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_df = spark.range(400).selectExpr("id", "if(id < 350, null, id % 5) AS kind")
    totals_df = add_running_totals(input_df, ["id"], ["kind"], place=lit(1)).drop(
        "kind"
    )
    assert collect_sorted_rows(totals_df) == [
        (n, n + 1 if n < 350 else n // 5 - 69) for n in range(400)
    ]


def test_hot_key_ids_are_paginated_in_order(skewed):
    pages = collect_sorted_rows(
        paginate_ids(skewed, "user_id", "item_id", page_size=6000).where("user_id = 7")
    )
    assert [(page, len(ids)) for _, page, ids in pages] == list(
        enumerate([6000] * 3 + [2000])
    )
    assert [item for *_, ids in pages for item in ids] == list(range(0, 60_000, 3))


def test_running_totals_accumulate_across_range_partitions(spark, configure, capsys):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals_df = add_running_totals(
        spark.range(500), [desc("id")], place=lit(1), total=col("id")
    )
    assert "SinglePartition" not in get_executed_plan(totals_df, capsys)
    assert collect_sorted_rows(totals_df) == [
        (n, 500 - n, sum(range(n, 500))) for n in range(500)
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    ratings_df = filter_valid_ratings(read_table(spark, small_data, "ratings"))
    plan = get_executed_plan(compute_user_means(ratings_df), capsys)
    assert "GreaterThanOrEqual(rating,1.0)" in plan
    assert "rated_at" not in plan


def test_ranked_list_scan_stops_once_ties_are_resolved(spark):
    # Rounding makes the top fifty levels tie, and the smallest ids among them are read last.
    entries_df = spark.range(5000).selectExpr(
        "0 AS list", "id AS item_id", "double(id) AS level"
    )
    users_df = spark.range(1).selectExpr("id AS user_id", "0 AS list", "4 AS stride")
    read_counts = []

    def upper_bound(level):
        return floor(level / 50)

    def score(candidates_df):
        read_counts.append(candidates_df.count())
        return candidates_df.select(
            "user_id", "item_id", upper_bound(col("level")).alias("prediction")
        )

    top_df = RankedLists(entries_df, ["list"], top_items_selector(2)).read_best(
        users_df, upper_bound, score
    )
    assert collect_sorted_rows(top_df.select("rank", "item_id")) == [
        (1, 4950),
        (2, 4951),
    ]
    assert sum(read_counts) < 100


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 3)))
def test_stable_argsort_matches_builtin_sort(keys):
    expected = sorted(range(len(keys)), key=keys.__getitem__)
    assert stable_argsort(np.array(keys, np.int64)).tolist() == expected


@given(st.lists(st.tuples(st.integers(0, 4), st.integers(-3, 3))))
def test_rank_within_groups_breaks_ties_by_input_order(rows):
    rows.sort(key=lambda row: row[0])
    expected = [
        1 + sum(g == group and (-s, j) < (-score, i) for j, (g, s) in enumerate(rows))
        for i, (group, score) in enumerate(rows)
    ]
    groups, scores = np.array(rows, np.int64).reshape(-1, 2).T
    assert rank_within_groups(groups, scores * 1e-9).tolist() == expected
