"""Test neighbour search and catalogue-wide lists against a brute-force ranking."""

import random

import numpy as np
import pytest
from tastekin.operators.deviations import build_user_vectors
from tastekin.operators.neighbours import find_nearest_neighbours
from tastekin.operators.prediction import predict_with_neighbours
from tastekin.settings import HOT_KEY_ROWS, TILE_PRODUCTS
from tests.brute_force import DenseRatings
from tests.folders import create_df, create_ratings_df, collect_sorted_rows

CATALOGUE = range(1, 75)
PAIRS_SCHEMA = "user_id bigint, item_id bigint"


@pytest.fixture(scope="module")
def triples():
    rng = random.Random(5)
    rating_counts = [66, 60] + [rng.choice([1, 2, 3, 6, 9]) for _ in range(38)]
    return [
        (user, item, rng.randint(1, 5))
        for user, n_ratings in enumerate(rating_counts)
        for item in rng.sample(range(70), n_ratings)
    ]


@pytest.fixture(scope="module")
def dense(triples):
    return DenseRatings(triples)


@pytest.fixture(scope="module")
def vectors(spark, triples):
    return build_user_vectors(create_ratings_df(spark, triples))


def ranked_neighbours(dense, k):
    return [
        (user, neighbour, rank, similarity)
        for user in dense.users
        for rank, (neighbour, similarity) in enumerate(dense.neighbours(user, k), 1)
        if similarity
    ]


def assert_rows(result_df, expected):
    np.testing.assert_allclose(
        collect_sorted_rows(result_df), sorted(expected), rtol=0, atol=5e-9
    )


@pytest.mark.parametrize("k, tile_products", [(3, 2**24), (36, 2**24), (36, 512)])
def test_zero_similarity_users_rank_between_positive_and_negative_neighbours(
    vectors, dense, configure, k, tile_products
):
    configure({TILE_PRODUCTS.key: tile_products})
    expected = ranked_neighbours(dense, k)
    assert any(row[3] < 0 for row in expected) == (k == 36)
    assert_rows(find_nearest_neighbours(vectors, k), expected)


def test_slice_without_target_item_still_contributes_candidates(
    spark, vectors, dense, configure
):
    configure({TILE_PRODUCTS.key: 128})
    query_pairs = [(user, 7 * user % 70) for user in dense.users]
    predictions_df = predict_with_neighbours(
        vectors, create_df(spark, query_pairs, PAIRS_SCHEMA), k=3
    )
    expected = [(*pair, *dense.predict(*pair, k=3)) for pair in query_pairs]
    assert_rows(
        predictions_df.select("user_id", "item_id", "prediction", "n_support"), expected
    )


@pytest.mark.parametrize("k", [1, 4])
def test_skipping_item_rated_by_all_users_preserves_ranks(spark, configure, k):
    configure({HOT_KEY_ROWS.key: 100})
    rng = random.Random(k)
    triples = [
        (user, item, rng.randint(1, 5))
        for user in range(400)
        for item in [0, *rng.sample(range(1, 150), rng.choice([0, 1, 1, 2, 5]))]
    ]
    neighbours_df = find_nearest_neighbours(
        build_user_vectors(create_ratings_df(spark, triples)), k
    )
    assert_rows(neighbours_df, ranked_neighbours(DenseRatings(triples), k))
