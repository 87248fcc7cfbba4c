"""Test iterative operators on pathological inputs."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tastekin.learning.spectrum import leading_singular_values
from tastekin.operators.alternating import find_dense_core
from tastekin.operators.graph import connected_components
from tastekin.plans.structure import deviation_spectrum
from tests.brute_force import DenseRatings
from tests.folders import create_df, collect_sorted_rows

ENTRIES_SCHEMA = "user_id bigint, item_id bigint, unit_deviation double"


def test_long_chains_are_single_components(spark):
    nodes = random.Random(2).sample(range(-1000, 1000), 700)
    chains = [nodes[:600], nodes[600:698], nodes[698:]]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    labels = dict(
        collect_sorted_rows(
            connected_components(create_df(spark, edges, "a bigint, b bigint"))
        )
    )
    assert [len({labels[node] for node in chain}) for chain in chains] == [1, 1, 1]
    assert len(set(labels.values())) == 3


def test_dense_core_prunes_dangling_path_and_keeps_cycle(spark):
    cycle_edges = [(0, 0), (0, 1), (1, 1), (1, 0)]
    path_edges = [(user, item) for user in range(2, 5) for item in (user - 1, user)]
    core_df = find_dense_core(
        create_df(spark, cycle_edges + path_edges, "user_id bigint, item_id bigint"),
        2,
        2,
    )
    assert collect_sorted_rows(core_df) == [
        ("item", 0, 2),
        ("item", 1, 2),
        ("user", 0, 2),
        ("user", 1, 2),
    ]


@pytest.mark.parametrize("folder", ["awkward_data", "medium_data"])
def test_spectrum_matches_dense_svd(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = np.linalg.svd(DenseRatings.read(data_dir).units, compute_uv=False)[:10]
    ranks, values = zip(*collect_sorted_rows(deviation_spectrum(spark, data_dir)))
    assert ranks == tuple(range(1, 11))
    assert values == pytest.approx(tuple(expected), rel=0.02)


@pytest.mark.parametrize("true", [[3.0, 3.0, 3.0, 0.5, 0.004, 0.0002], [1.0] * 25, []])
def test_repeated_and_tiny_singular_values(spark, true):
    rng = np.random.default_rng(4)
    left, right = (np.linalg.qr(rng.normal(size=(n, len(true))))[0] for n in (30, 70))
    entries = [
        (*index, value) for index, value in np.ndenumerate(left * true @ right.T)
    ]
    actual = leading_singular_values(create_df(spark, entries, ENTRIES_SCHEMA))
    assert actual == pytest.approx(
        [value for value in true if value > 0.001][:10], rel=0.02
    )
