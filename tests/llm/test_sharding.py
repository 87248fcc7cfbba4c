"""Tests for row distribution across shards and rebalancing when the shard tree changes."""

from collections import Counter

import pytest

from tastekin.llm import queries
from tastekin.llm.sharding import (
    Leaf,
    assign_shards,
    assign_slots,
    build_regular_tree,
    write_shards,
)
from tests.folders import create_df, collect_sorted_rows
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    assert_clashing_columns_kept,
    to_pandas,
    get_query_plan,
    with_clashing_columns,
)

N_ROWS = 40_000


def get_shard_assignments(spark, tree):
    documents = spark.range(N_ROWS).toDF("doc_id")
    return to_pandas(assign_shards(documents, tree)).set_index("doc_id").sort_index()


def assert_shard_proportions(shards, weights: dict):
    counts = Counter(shards)
    assert set(counts) == set(weights)
    for shard, weight in weights.items():
        expected = N_ROWS * weight / sum(weights.values())
        assert counts[shard] == pytest.approx(expected, abs=4.5 * expected**0.5)


@pytest.mark.parametrize("n_shards", [1, 6, 16, 40])
def test_adding_shard_rebalances_rows_only_to_new_shard(spark, n_shards):
    before, after = (
        get_shard_assignments(spark, build_regular_tree(n)).shard
        for n in (n_shards, n_shards + 1)
    )
    assert_shard_proportions(before, dict.fromkeys(range(n_shards), 1))
    assert_shard_proportions(after, dict.fromkeys(range(n_shards + 1), 1))
    assert set(after[after != before]) == {n_shards}


def test_increasing_shard_weight_moves_rows_only_to_subtrees_that_grew(spark):
    def build_tree(weight):
        return [
            [[Leaf(0, weight), Leaf(1)], [Leaf(2), Leaf(3, 2)]],
            [[Leaf(4, 3), Leaf(None, 5)]],
            [[Leaf(5)], [Leaf(6, 0.5)]],
        ]

    before = get_shard_assignments(spark, build_tree(1))
    after = get_shard_assignments(spark, build_tree(4))
    assert_shard_proportions(after.shard, {0: 4, 1: 1, 2: 1, 3: 2, 4: 3, 5: 1, 6: 0.5})
    moved = before.shard != after.shard
    assert set(after.region[moved]) == {0}
    assert set(after.rack[moved & (before.region == 0)]) == {0}
    assert set(after.shard[moved & (before.shard <= 1)]) == {0}


@pytest.mark.parametrize(
    "tree",
    [
        build_regular_tree(0),
        [[[Leaf(1), Leaf(1)]]],
        [[[Leaf(1)], []]],
        [[[Leaf(1, 0)]]],
    ],
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1).toDF("doc_id"), tree)


def test_shards_round_trip_with_contiguous_slots(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n, f"text {n}") for n in range(300)] + [
        (None, "no id"),
        (7, None),
        *[(8, "")] * 100,
    ]
    documents = with_clashing_columns(create_df(spark, rows, TEXTS_SCHEMA)).selectExpr(
        "*", "'old' AS shard"
    )
    write_shards(
        assign_slots(assign_shards(documents, build_regular_tree(3))),
        f"{tmp_path}/shards",
    )
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(collect_sorted_rows(stored.select("doc_id", "text"))) == Counter(
        rows
    )
    assert_clashing_columns_kept(stored)
    for _, slots in to_pandas(stored).groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_document_shards_query_runs_in_jvm_and_is_deterministic(
    spark, small_data, capsys
):
    shards = queries.document_shards(spark, small_data)
    plan = get_query_plan(shards, capsys) + get_query_plan(
        assign_shards(shards, build_regular_tree(5)), capsys
    )
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "SinglePartition")
    )
    assert collect_sorted_rows(shards) == collect_sorted_rows(
        queries.document_shards(spark, small_data)
    )
    assert shards.where("shard > 39 OR grown_shard NOT IN (shard, 40)").isEmpty()
