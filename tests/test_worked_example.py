"""Test a worked example with five users and four movies, small enough to check by hand.

User 2 always gives the same rating, the deviations of users 1 and 3 sum to zero, and user 1 rates
movie 2 at exactly their mean. User 6 and movie 9 are absent from the training set.
"""

import pytest

from tastekin.functions.ratings import deviation, mean_absolute_error, predicted_rating
from tastekin.operators.baseline import BaselineModel
from tastekin.operators.deviations import build_user_vectors
from tastekin.operators.neighbours import find_nearest_neighbours
from tastekin.operators.prediction import (
    NeighbourModel,
    predict_for_each_k,
    predict_with_all_raters,
    predict_with_neighbours,
)
from tastekin.operators.similarity import cosine_pairs, jaccard_pairs
from tests.folders import create_ratings_df, collect_sorted_rows

TRAIN = {
    1: {1: 5, 2: 3, 3: 1},
    2: {1: 4, 2: 4},
    3: {1: 5, 3: 2, 4: 2},
    4: {1: 1, 3: 4},
    5: {1: 4, 2: 5, 3: 1},
}
TEST = [(1, 4, 2), (2, 3, 4), (3, 2, 4), (4, 2, 3), (5, 9, 3), (6, 1, 4), (6, 3, 2)]


def close_to(*values):
    return pytest.approx(list(values), abs=1e-6)


def column(df, name):
    return [row[df.columns.index(name)] for row in collect_sorted_rows(df)]


@pytest.fixture(scope="module")
def train(spark):
    return create_ratings_df(
        spark,
        [(user, *item_rating) for user in TRAIN for item_rating in TRAIN[user].items()],
    )


@pytest.fixture(scope="module")
def asked(spark):
    return create_ratings_df(spark, TEST)


@pytest.fixture(scope="module")
def vectors(train):
    return build_user_vectors(train)


def test_deviations_round_trip_to_ratings_on_custom_scale(spark):
    ratings_df = spark.range(0, 11, 2).selectExpr(
        "double(id) AS rating", "8D AS user_mean"
    )
    deviation_col = deviation(scale=(0, 10))
    result_df = ratings_df.select(
        predicted_rating(deviation_col, scale=(0, 10)), deviation_col
    )
    assert collect_sorted_rows(result_df) == [
        (0, -1),
        (2, -0.75),
        (4, -0.5),
        (6, -0.25),
        (8, 0),
        (10, 1),
    ]


def test_baseline(train, asked):
    model = BaselineModel.fit(train)
    assert column(model.users, "user_mean") == close_to(3, 4, 3, 2.5, 3.333333)
    assert column(model.items, "item_deviation") == close_to(
        0.28, 0.333333, -0.475, -0.5
    )
    predictions_df = model.predict(asked)
    expected = close_to(2, 2.575, 3.666667, 3.333333, 3.333333, 1.4, 0.475)
    assert column(predictions_df, "prediction") == expected
    assert list(predictions_df.agg(mean_absolute_error()).first()) == close_to(0.935714)


def test_similarities(train, vectors):
    expected_cosine = close_to(
        0, 0.866025, -0.970143, 0.673575, 0, 0, 0, -0.910182, 0.5, -0.583450
    )
    assert column(cosine_pairs(vectors), "similarity") == expected_cosine
    expected_jaccard = close_to(
        2 / 3, 0.5, 2 / 3, 1, 0.25, 1 / 3, 2 / 3, 2 / 3, 0.5, 2 / 3
    )
    assert column(jaccard_pairs(train), "similarity") == expected_jaccard


def test_prediction_from_all_raters(vectors, asked):
    predictions_df = predict_with_all_raters(vectors, asked, "cosine", "jaccard")
    assert column(predictions_df, "cosine") == close_to(
        2, 4, 3.732051, 1.936677, 3.333333, 0, 0
    )
    assert column(predictions_df, "jaccard") == close_to(
        2, 2.030435, 3.8, 3.5, 3.333333, 0, 0
    )


def test_zero_similarity_ranks_above_negative_similarity(vectors):
    ranks_df = (
        find_nearest_neighbours(vectors, 4)
        .filter("user_id = 4")
        .select("rank", "neighbour_id")
    )
    assert collect_sorted_rows(ranks_df) == [(2, 5), (3, 3), (4, 1)]


def test_single_neighbour_predictions_match_for_search_and_fitted_model(vectors, asked):
    expected = close_to(2, 4, 3, 2.5, 3.333333, 0, 0)
    assert column(predict_with_neighbours(vectors, asked, 1), "prediction") == expected
    assert (
        column(NeighbourModel.fit(vectors, 1).predict(asked), "prediction") == expected
    )


def test_sparse_rules_ignore_rating_equal_to_user_mean(vectors, asked):
    predictions_df = predict_for_each_k(vectors, asked, [6], sparse_rules=True)
    assert column(predictions_df, "prediction") == close_to(2, 4, 5, 1, 3.333333, 0, 0)


def test_sparse_rules_count_self_and_test_users_towards_k(vectors, asked):
    predictions_df = predict_for_each_k(vectors, asked, [3, 4], sparse_rules=True)
    assert collect_sorted_rows(
        predictions_df.filter("user_id = 4").select("k", "n_support")
    ) == [(3, 0), (4, 1)]


def test_muted_balanced_users_have_zero_similarity(train):
    nonzero_pairs_df = cosine_pairs(
        build_user_vectors(train, mute_balanced=True)
    ).filter("similarity != 0")
    assert collect_sorted_rows(nonzero_pairs_df.select("user_a", "user_b")) == [(4, 5)]


def test_constant_ratings_yield_zero_vector_despite_rounding_error(spark):
    vectors_df = build_user_vectors(
        create_ratings_df(spark, [(1, item, 3.3) for item in range(7)])
    )
    assert set(column(vectors_df, "unit_deviation")) == {0.0}
