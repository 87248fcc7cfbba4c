"""Check that approximate queries stay within their error bounds relative to exact results."""

import math

import numpy as np
import pytest

from tastekin.operators import sampling, sketches
from tastekin.operators.approximate_neighbours import (
    Width,
    rank_by_magnitude,
    search_neighbours,
    tune_search_width,
)
from tastekin.operators.deviations import build_user_vectors
from tastekin.operators.duplicates import find_near_duplicate_users
from tastekin.plans import estimates, inputs
from tastekin.plans.shared_sql import (
    HISTORY,
    TEST,
    TRAIN,
    latest_ratings_sql,
    neighbour_model_ctes,
    neighbour_predictions_sql,
)
from tests.brute_force import DenseRatings
from tests.compare import run_sql
from tests.folders import create_ratings_df, collect_sorted_rows


@pytest.fixture(params=["awkward_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def history(data):
    return run_sql(data, f"FROM {HISTORY}").to_pandas()


def test_hot_keys(spark, data, history):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_hot_keys(spark, data))
    }
    tolerance = 0.0005 * len(history)
    for side in ("user", "item"):
        for key, count in history[f"{side}_id"].value_counts().items():
            if (side, key) in actual:
                assert count >= tolerance
                assert actual[side, key] == (
                    pytest.approx(count, abs=tolerance),
                    len(history),
                )
            else:
                assert count < 2 * tolerance


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    ratings = spark.range(400_000).selectExpr(
        "if(id % 1000 = 0, -1, id) user_id", "id item_id"
    )
    ((side, key, count, total),) = collect_sorted_rows(sketches.find_hot_keys(ratings))
    assert (side, key, count, total) == (
        "user",
        -1,
        pytest.approx(400, abs=200),
        400_000,
    )


def test_monthly_reach(spark, data, history):
    months = history.rated_at.dt.date.map(lambda day: day.replace(day=1))
    actual = collect_sorted_rows(estimates.approx_monthly_reach(spark, data))
    assert [row[0] for row in actual] == sorted(set(months))
    for month, n_ratings, *estimated in actual:
        monthly = history[months == month]
        cumulative = history[months <= month]
        exact = [
            monthly.user_id.nunique(),
            monthly.item_id.nunique(),
            cumulative.user_id.nunique(),
        ]
        assert n_ratings == len(monthly)
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_profile_quantiles(spark, data, history):
    actual = collect_sorted_rows(estimates.approx_profile_quantiles(spark, data))
    assert len(actual) == 2 * 2 * 7
    for side, metric, pct, n_keys, estimate in actual:
        values = history.groupby(f"{side}_id").rating.agg(metric).to_numpy()
        assert n_keys == len(values) and estimate in values
        assert (values < estimate).mean() <= (pct + 0.5) / 100
        assert (values <= estimate).mean() >= (pct - 0.5) / 100


def test_similarity_storage(spark, data):
    overlap = DenseRatings.read(data, HISTORY).common_items()
    np.fill_diagonal(overlap, 0)
    actual = estimates.approx_similarity_storage(spark, data).first()
    assert (actual.n_users, actual.n_products) == (len(overlap), overlap.sum())
    assert actual.est_pairs == pytest.approx(np.count_nonzero(overlap), rel=0.05)
    assert actual.est_bytes == 8 * actual.est_pairs


def exact_neighbour_error(data):
    statement = f"""
        WITH {neighbour_model_ctes(latest_ratings_sql(TRAIN))}
        SELECT count(*), avg(abs(rating - prediction)) FROM {neighbour_predictions_sql(TEST, [200])}"""
    return run_sql(data, statement).to_pylist()[0].values()


def test_neighbour_error(spark, data):
    n_test, mae = exact_neighbour_error(data)
    actual = estimates.approx_knn_mae(spark, data).first()
    assert actual.n_scored <= actual.n_test == n_test
    assert actual.est_mae == pytest.approx(mae, abs=0.02)


def test_undersized_sample_grows_only_until_error_bound_is_met(spark, medium_data):
    vectors = inputs.load_training_vectors(spark, medium_data)
    test_df = inputs.test_set(spark, medium_data)
    actual = sampling.estimate_neighbour_error(
        vectors, test_df, 200, 0.1, sample_size=60
    ).first()
    n_test, mae = exact_neighbour_error(medium_data)
    assert actual.n_scored < n_test / 2
    assert actual.est_mae == pytest.approx(mae, abs=0.1)


def assert_exact_and_ranked(actual, dense):
    neighbours_by_user = {}
    for user, neighbour, rank, similarity in actual:
        assert user != neighbour and similarity > 0
        assert (
            abs(similarity - dense.cosines[dense.row[user], dense.row[neighbour]])
            < 5e-9
        )
        neighbours_by_user.setdefault(user, []).append((-similarity, neighbour, rank))
    for entries in neighbours_by_user.values():
        assert [rank for *_, rank in sorted(entries)] == list(
            range(1, len(entries) + 1)
        )
        assert len(entries) <= 30


def test_approximate_neighbours(spark, data):
    dense = DenseRatings.read(data)
    actual = collect_sorted_rows(estimates.approx_knn_neighbours(spark, data))
    assert_exact_and_ranked(actual, dense)
    expected = {
        (u, neighbour)
        for u in dense.users
        for neighbour, s in dense.neighbours(u, 30)
        if s > 0
    }
    assert len(expected & {row[:2] for row in actual}) >= 0.8 * len(expected)


def test_similarities_stay_exact_when_most_raters_are_pruned(spark, awkward_data):
    entries = rank_by_magnitude(inputs.load_training_vectors(spark, awkward_data))
    actual = search_neighbours(entries, 30, Width(voices=2, candidates=60))
    assert_exact_and_ranked(
        collect_sorted_rows(actual), DenseRatings.read(awkward_data)
    )


def test_tuned_search_width_meets_recall_target_with_popular_items(spark):
    rng = np.random.default_rng(1)
    popularity = 1 / np.arange(20, 1020)
    user_factors = rng.normal(size=(6000, 4))
    item_factors = rng.normal(size=(1000, 4))
    rating_matrix = np.clip(
        np.rint(
            3 + user_factors @ item_factors.T / 2 + rng.normal(0, 0.5, (6000, 1000))
        ),
        1,
        5,
    )
    ratings = [
        (user, item, rating_matrix[user, item])
        for user in range(6000)
        for item in rng.choice(
            1000, 30, replace=False, p=popularity / popularity.sum()
        ).tolist()
    ]
    entries = rank_by_magnitude(build_user_vectors(create_ratings_df(spark, ratings)))
    width = tune_search_width(entries, 30)
    dense = DenseRatings(ratings)
    actual = search_neighbours(entries, 30, width).toArrow()
    np.fill_diagonal(dense.cosines, 0)
    kth_similarity = np.partition(dense.cosines, -30)[:, -30]
    n_true_positives = (
        actual["similarity"].to_numpy() >= kth_similarity[actual["user_id"].to_numpy()]
    ).sum()
    assert n_true_positives >= 0.8 * 30 * 6000

    sign_counts = np.stack(
        [(dense.units > 0).sum(axis=0), (dense.units < 0).sum(axis=0)]
    )
    candidate_cost = (
        sign_counts.sum(axis=0) * np.minimum(sign_counts, width.voices).sum(axis=0)
    ).sum()
    rescoring_cost = (
        sign_counts.sum(axis=0)[sign_counts.max(axis=0) > width.voices].sum()
        * width.candidates
    )
    assert candidate_cost + rescoring_cost < (sign_counts.sum(axis=0) ** 2).sum()


def test_near_duplicate_users(spark, data):
    dense = DenseRatings.read(data, HISTORY)
    overlap = dense.common_items()
    jaccard = overlap / (np.add.outer(overlap.diagonal(), overlap.diagonal()) - overlap)
    expected = {
        (dense.users[a], dense.users[b], overlap[a, b], jaccard[a, b])
        for a, b in np.argwhere(np.triu(jaccard, 1) >= 0.5)
    }
    actual = collect_sorted_rows(estimates.approx_jaccard_pairs(spark, data))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    missed = expected - set(actual)
    assert len(missed) <= math.ceil(len(expected) / 10) and all(
        row[3] < 1 for row in missed
    )


def test_large_duplicate_groups_emit_each_pair_once(spark):
    pairs = spark.range(1300).selectExpr(
        "id AS user_id", "explode(sequence(1L, if(id < 1200, 9L, 8L))) AS item_id"
    )
    actual = find_near_duplicate_users(pairs).selectExpr(
        "count(DISTINCT user_a, user_b)",
        "count_if(user_a < user_b)",
        "count_if(similarity < 1)",
    )
    assert collect_sorted_rows(actual) == [
        (math.comb(1300, 2), math.comb(1300, 2), 1200 * 100)
    ]


@pytest.mark.parametrize(
    "query, expected",
    [
        (estimates.approx_hot_keys, []),
        (estimates.approx_profile_quantiles, []),
        (estimates.approx_jaccard_pairs, []),
        (estimates.approx_similarity_storage, [(0, 0, 0, 0)]),
        (estimates.approx_knn_mae, [(200, 0, 0, None)]),
    ],
)
def test_handles_empty_tables(spark, empty_data, query, expected):
    assert collect_sorted_rows(query(spark, empty_data)) == expected
