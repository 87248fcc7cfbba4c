"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastekin.llm.impact_search import ImpactIndex, top_inner_products
from tests.folders import collect_sorted_rows

MAX_LONG = 2**63 - 1


def create_vector_df(spark, id_column, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.int64()))
    return spark.createDataFrame(pa.table(columns, [id_column, "vector"]))


def reference_top_k(query, candidates, k):
    products = (
        (sum(a * b for a, b in zip(query, vector)), key) for key, vector in candidates
    )
    ranked = sorted(
        (-max(min(score, MAX_LONG), ~MAX_LONG), key) for score, key in products
    )
    return [(key, -score) for score, key in ranked[:k]]


@settings(deadline=None)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.sampled_from([0, 1, 3, 40, 400]),
    width=st.integers(1, 12),
    max_abs=st.sampled_from([0, 1, 70, 130, 10**4, 10**9, MAX_LONG]),
    k=st.integers(1, 12),
)
def test_index_returns_exact_top_k(seed, n_rows, width, max_abs, k):
    rng = np.random.default_rng(seed)
    shape = (n_rows + 1, width)
    values = rng.integers(-max_abs, max_abs, shape, endpoint=True)
    values >>= rng.integers(0, 4, shape)
    vectors = values[1:]
    query = values[0]
    allowed = rng.random(n_rows) < 0.9
    rows, scores = ImpactIndex(vectors).search(query, k, allowed)
    candidates = [(row, vectors[row].tolist()) for row in np.flatnonzero(allowed)]
    assert list(zip(rows, scores)) == reference_top_k(query.tolist(), candidates, k)


def test_search_terminates_early_when_few_impacts_dominate():
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(5000, 32)) * 1000).astype(np.int64)
    query = (4096 / 2 ** np.arange(32) + 1).astype(np.int64)
    rows, n_read = ImpactIndex(vectors).possible_members(query, 10, np.ones(5000, bool))
    assert n_read < 0.4 * vectors.size and len(rows) <= 250


@pytest.mark.parametrize("block_components", [2**20, 100])
def test_merged_blocks_match_reference_with_ties_and_edge_cases(
    spark, block_components
):
    rng = np.random.default_rng(2)
    valid_rows = list(
        enumerate(rng.integers(-500, 500, (120, 5)).tolist() + [[400] * 5] * 60, -20)
    )
    valid_rows += [(500, []), (501, [900]), (502, [0] * 5), (503, [1] * 7)]
    edge_cases = [(None, [999] * 5), (600, None), (601, [999, None]), valid_rows[3]]
    query_rows = valid_rows[::5] + valid_rows[-3:]
    result = top_inner_products(
        create_vector_df(spark, "vec_id", valid_rows + edge_cases).selectExpr(
            "*", "'mine' AS id", "0 AS tile"
        ),
        create_vector_df(spark, "query_id", query_rows + edge_cases[:3]),
        k=4,
        block_components=block_components,
    )
    assert collect_sorted_rows(result) == sorted(
        (query_id, rank, *entry)
        for query_id, query in query_rows
        for rank, entry in enumerate(
            reference_top_k(query, [r for r in valid_rows if r[0] != query_id], 4), 1
        )
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = create_vector_df(spark, "vec_id", [(1, [2]), (2, [-3])])
    result = top_inner_products(
        vectors, create_vector_df(spark, "query_id", [(1, [5])]), 10, False
    )
    assert collect_sorted_rows(result) == [(1, 1, 1, 10), (1, 2, 2, -15)]
