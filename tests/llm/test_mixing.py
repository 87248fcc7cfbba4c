"""Tests for source mixing against an iterative reference allocation of the word budget."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from tastekin.llm import queries
from tastekin.llm.mixing import assign_round_robin_weights, mix_sources, explode_copies
from tests.folders import create_df, collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    to_pandas,
    get_query_plan,
    read_pandas_table,
    with_clashing_columns,
)

DOCUMENT_METRICS_SCHEMA = "doc_id bigint, source string, words bigint, grade double"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_source_allocation(sizes: dict, weights: dict, total_share: float) -> dict:
    capped = set()
    while True:
        remaining = total_share * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = (
            sum(weights[source] for source in sizes if source not in capped) or 1
        )
        targets = {
            s: 2 * sizes[s] if s in capped else remaining * weights[s] / uncapped_weight
            for s in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 2 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def run_mix_sources(documents, weights, total_share):
    weights = create_df(documents.sparkSession, weights.items(), WEIGHTS_SCHEMA)
    return mix_sources(documents, weights, col("words"), col("grade"), total_share)


@pytest.mark.parametrize("total_share", [0.4, 1.5, 3.0])
def test_sources_meet_targets_using_full_epochs_first(spark, configure, total_share):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    weights = {
        "hot": 1.0,
        "small": 3.0,
        "mid": 2.5,
        None: 2.0,
        "blank": 3.0,
        "unwanted": 0.0,
    }
    sources = (
        ["hot"] * 600 + ["small"] * 20 + ["mid"] * 250 + [None] * 90 + ["unwanted"] * 9
    )
    grades = [1.0, 1.0, 0.5, 0.0, -1.0, None, math.nan]
    rows = [
        (doc_id, s, rng.randint(1, 50), rng.choice(grades))
        for doc_id, s in enumerate(sources)
    ]
    rows += [
        (2000, "blank", 0, 1.0),
        (None, "blank", None, 1.0),
        *[(2001, "hot", 5, 1.0)] * 2,
    ]
    sizes = {s: sum(row[2] or 0 for row in rows if row[1] == s) for s in weights}
    result = run_mix_sources(
        create_df(spark, rows, DOCUMENT_METRICS_SCHEMA), weights, total_share
    ).collect()
    assert len(result) == len(rows)
    for source, target in reference_source_allocation(
        sizes, weights, total_share
    ).items():
        source_rows = [row for row in result if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row["size"] * row.copies for row in source_rows) - target) <= 25
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(min(copies) + 1, 2)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark, capsys):
    documents = spark.range(20_000).selectExpr(
        "id AS doc_id", "'web' AS source", "1 AS words", "if(id % 2 = 0, 3, 1) AS grade"
    )
    sampled = run_mix_sources(documents, {"web": 1.0}, 0.05).where("copies = 1")
    assert not any(
        node in get_query_plan(sampled, capsys)
        for node in ("Python", "Arrow", "Pandas")
    )
    rows = collect_sorted_rows(sampled)
    assert len(rows) == 1000
    assert sum(row[3] == 3 for row in rows) == pytest.approx(745, abs=45)
    assert (
        collect_sorted_rows(
            run_mix_sources(documents.repartition(9), {"web": 1.0}, 0.05).where(
                "copies = 1"
            )
        )
        == rows
    )


def test_explode_copies_repeats_rows_and_preserves_columns(spark):
    documents = with_clashing_columns(
        create_df(spark, [(1, "a", 5, 1.0), (2, "b", 5, 1.0)], DOCUMENT_METRICS_SCHEMA)
    )
    mix = explode_copies(
        run_mix_sources(documents.withColumn("target", lit("old")), {"a": 1.0}, 1.0)
    )
    assert collect_sorted_rows(mix.select("doc_id", "epoch", "target")) == [
        (1, 0, 10.0),
        (1, 1, 10.0),
    ]
    assert_clashing_columns_kept(mix)


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "\uffff", "😀", None]
    result = assign_round_robin_weights(
        create_df(spark, zip(sources[::-1] * 2), "source string"), (3, 1, 2)
    )
    assert dict(collect_sorted_rows(result)) == dict(zip(sources, [3, 1, 2] * 3))


def test_source_mix_query_matches_reference(spark, medium_data):
    documents = read_pandas_table(medium_data, "documents").set_index("doc_id")
    mix = (
        to_pandas(queries.source_mix(spark, medium_data))
        .set_index("doc_id")
        .loc[documents.index]
    )
    assert mix["size"].tolist() == [
        len(text.encode().split()) for text in documents.text
    ]
    sources = mix.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    weights = dict(zip(sorted(sources.index), [3, 1, 2] * len(sources)))
    targets = reference_source_allocation(sources["size"].to_dict(), weights, 1.5)
    assert sources.target.to_dict() == pytest.approx(targets)
    assert (
        (sources.taken - sources.target).abs()
        <= mix.groupby("source")["size"].max() / 2
    ).all()
