"""Test reports on the five-user worked example against hand-calculated values."""

import math
from datetime import date

import numpy as np
import pytest

from tastekin.jobs import reports
from tastekin.operators.alternating import compute_reputations
from tastekin.plans import baselines, describe, neighbourhoods, structure
from tastekin.plans.inputs import load_history, get_table_paths
from tests.folders import (
    timestamp_at,
    add_timestamps,
    collect_sorted_rows,
    write_tables,
)
from tests.test_worked_example import TEST, TRAIN

TRIPLES = [
    (user, *item_rating) for user in TRAIN for item_rating in TRAIN[user].items()
]
SHEET = [(9, 4, "Four", 3.0), *((9, item, None, None) for item in (1, 2, 3))]


def assert_rows(result_df, *expected):
    assert collect_sorted_rows(result_df) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        ratings=add_timestamps(TRIPLES),
        train_ratings=add_timestamps(TRIPLES),
        test_ratings=add_timestamps([(3, 2, 4)]),
        personal_sheets=SHEET,
    )


def test_rating_statistics(spark, data):
    assert_rows(
        describe.rating_statistics_job(spark, data),
        ("item", 13, 41 / 13, 4, 2, 4, 2.95, 0, False),
        ("user", 13, 41 / 13, 5, 2.5, 4, 19 / 6, 0.6, False),
    )


def test_capacity(spark, data):
    report_df = describe.capacity_report_job(spark, data).filter("k = 10")
    assert_rows(
        report_df, (10, 5, 2.6, 42.6, 11_737_089, 8 * 11_737_089, 1536 * 11_737_089)
    )


def test_server_payback_period_is_relative_to_cheapest_rental(spark, data):
    servers_df = describe.hosting_cost_job(spark, data).filter(
        "k = 10 AND machine LIKE '%server'"
    )
    assert_rows(
        servers_df.select("machine", "rent_per_day", "payback_days"),
        ("bought_server", 20.4, 1716),
        ("rented_server", 20.4, None),
    )


def test_machine_count_depends_on_model_size_and_price_list(spark, data, tmp_path):
    prices_path = tmp_path / "prices.csv"
    prices_path.write_text(
        "machine,ram_gb,cpus,price,cost_per_day\ntiny,1e-7,1,10,0.038\n"
    )
    report_df = reports.report_hosting_costs(
        spark,
        *get_table_paths(data, "ratings"),
        f"{tmp_path}/report",
        [10, 30],
        str(prices_path),
    )
    # The model needs 426 bytes (k=10) or 1,226 bytes (k=30); each machine saves just over 0.05 a day.
    costs_df = report_df.select("k", "n_machines", "purchase", "payback_days")
    assert_rows(costs_df, (10, 5, 50, 200), (30, 13, 130, 200))


def test_report_flags_smallest_k_that_beats_baseline(spark, data, tmp_path):
    input_paths = get_table_paths(data, "train_ratings", "test_ratings")
    report_df = reports.evaluate_neighbourhoods(
        spark, *input_paths, f"{tmp_path}/report", [1, 2, 3]
    )
    assert_rows(
        report_df,
        (1, 1, 2 / 3, False, 40, 333_333_333),
        (2, 0.267949, -0.065384, True, 80, 166_666_666),
        (3, 0.267949, -0.065384, False, 120, 111_111_111),
    )


def test_similarity_workload(spark, data):
    errors = (1 / 3, 0.267949, 0.2, -0.065384, -0.067949)
    workload = (20, 1, 3, 1.9, math.sqrt(0.29), 96)
    assert_rows(
        neighbourhoods.similarity_evaluation_job(spark, data), (*errors, *workload)
    )


def test_similar_items(spark, data):
    cosine = 0.4 / math.sqrt(3.16)
    similar_items_df = neighbourhoods.similar_items(spark, data)
    assert_rows(similar_items_df, (1, 1, 2, 3, cosine), (2, 1, 1, 3, cosine))


def test_ranking_quality(spark, tmp_path):
    # User 4 likes movie 4. The baseline ranks it second, kNN first via a negative-similarity neighbour.
    test_ratings = add_timestamps([(4, 2, 2), (4, 4, 5), (1, 4, 2)])
    data_dir = write_tables(
        tmp_path, train_ratings=add_timestamps(TRIPLES), test_ratings=test_ratings
    )
    assert_rows(
        neighbourhoods.ranking_quality(spark, data_dir),
        ("baseline", 1, 0.2, 1, 1 / math.log2(3)),
        ("knn", 1, 0.2, 1, 1),
    )


def test_backtest(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ratings=add_timestamps(TRIPLES)
        + [(*row, timestamp_at(days=90)) for row in TEST],
    )
    assert_rows(
        baselines.backtest_baseline(spark, data_dir),
        (date(2026, 4, 1), 13, 7, 2, 0.935714),
    )


def test_influence(spark, data):
    # Users 1, 3 and 5 link to each other. Users 2 and 4 are dangling nodes, so they link to all users.
    sim_13 = 0.866025404
    sim_15 = 0.673575314
    sim_35 = 0.5
    adjacency = np.array(
        [
            [0, 0, sim_13, 0, sim_15],
            [1] * 5,
            [sim_13, 0, 0, 0, sim_35],
            [1] * 5,
            [sim_15, 0, sim_35, 0, 0],
        ]
    )
    scores = np.ones(5)
    for _ in range(20):
        scores = 0.15 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    assert scores[1] == pytest.approx(0.15 / 0.66)
    assert_rows(
        structure.neighbour_influence(spark, data), *zip(TRAIN, [2, 0, 2, 0, 2], scores)
    )


def test_reputation(spark, data):
    mean_squared_errors = [3.44 / 3, 0.04 / 2, 1.44 / 3, 11.84 / 2, 2.04 / 3]
    first_iteration_df = compute_reputations(
        load_history(spark, data), passes=1
    ).filter("side = 'user'")
    assert [
        row[-1] for row in collect_sorted_rows(first_iteration_df)
    ] == pytest.approx([1 / (0.5 + mse) for mse in mean_squared_errors])

    rating_matrix = np.array(
        [[TRAIN[user].get(item, np.nan) for item in (1, 2, 3, 4)] for user in TRAIN]
    )
    weights = np.ones(5)
    for _ in range(10):
        scores = (
            weights
            @ np.nan_to_num(rating_matrix)
            / (weights @ ~np.isnan(rating_matrix))
        )
        weights = 1 / (0.5 + np.nanmean((rating_matrix - scores) ** 2, axis=1))
    actual = [
        row[-1] for row in collect_sorted_rows(structure.rater_reputation(spark, data))
    ]
    assert actual == pytest.approx([*scores, *weights])
