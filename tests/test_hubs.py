"""Check that multiple hot items and users give exact results with far fewer pairwise products."""

import random

import numpy as np
import pytest

from tastekin.operators import histogram, hit_questions, hubs, votes
from tastekin.operators.deviations import build_user_vectors
from tastekin.operators.neighbours import find_nearest_neighbours
from tastekin.operators.overlap import Overlap
from tastekin.operators.prediction import (
    predict_with_all_raters,
    predict_with_nearest_raters,
    predict_with_neighbours,
)
from tastekin.operators.similarity import find_similar_items
from tastekin.settings import HOT_KEY_ROWS, MAX_HUBS
from tests.brute_force import DenseRatings
from tests.folders import create_df, create_ratings_df
from tests.test_neighbours import PAIRS_SCHEMA, assert_rows, ranked_neighbours

HITS = GUESTS = range(3)


def generate_skewed_ratings(n_users):
    """Generate ratings where most users rate three hot items and three users rate most items."""
    rng = random.Random(n_users)
    tail_items = range(3, n_users // 2)
    sizes = [int(0.9 * len(tail_items))] * len(GUESTS) + rng.choices(
        [0, 1, 2, 5], k=n_users - 3
    )
    return [
        (user, item, rng.randint(1, 5))
        for user, size in enumerate(sizes)
        for item in [
            *rng.sample(HITS, rng.choice([2, 3, 3])),
            *rng.sample(tail_items, size),
        ]
    ]


@pytest.fixture(scope="module")
def dense():
    return DenseRatings(generate_skewed_ratings(500))


@pytest.fixture
def vectors(spark, configure):
    configure({HOT_KEY_ROWS.key: 100})
    return build_user_vectors(create_ratings_df(spark, generate_skewed_ratings(500)))


@pytest.fixture
def products(monkeypatch):
    """Record the number of pairwise products in each Overlap built by the hub-aware operators."""
    counts = []

    def overlap_spy(subjects, partners, *args):
        left_counts, right_counts = (
            side.groupBy("link").count() for side in (subjects, partners)
        )
        joined = left_counts.join(right_counts.toDF("link", "length"), "link")
        counts.append(joined.selectExpr("zeroifnull(sum(count * length))").first()[0])
        return Overlap(subjects, partners, *args)

    for module in (histogram, hit_questions, hubs, votes):
        monkeypatch.setattr(module, "Overlap", overlap_spy)
    return counts


@pytest.mark.parametrize("k, max_hubs", [(1, 32), (40, 2), (400, 32)])
def test_neighbours_are_exact(vectors, dense, configure, k, max_hubs):
    configure({MAX_HUBS.key: max_hubs})
    assert_rows(find_nearest_neighbours(vectors, k), ranked_neighbours(dense, k))


def test_product_count_scales_subquadratically_with_users(spark, configure, products):
    configure({HOT_KEY_ROWS.key: 500})
    totals = []
    for n_users in (3000, 6000):
        find_nearest_neighbours(
            build_user_vectors(
                create_ratings_df(spark, generate_skewed_ratings(n_users))
            ),
            5,
        )
        totals.append(sum(products) - sum(totals))
    assert totals[1] < 3.2 * totals[0] and totals[1] < 0.1 * 6000**2


@pytest.mark.parametrize("min_common", [1, 3, 4])
def test_similar_items_are_exact(vectors, dense, min_common):
    norms = np.linalg.norm(dense.deviations, axis=0)
    unit_vectors = dense.deviations / np.where(norms > 0, norms, 1)
    cosines = np.round(unit_vectors.T @ unit_vectors, 9)
    overlap = dense.rated.T.astype(int) @ dense.rated
    np.fill_diagonal(cosines, 0)
    cosines[overlap < min_common] = 0
    expected = [
        (item, rank, dense.items[j], overlap[i, j], cosines[i, j])
        for i, item in enumerate(dense.items)
        for rank, j in enumerate(np.argsort(-cosines[i], kind="stable")[:4], 1)
        if cosines[i, j] > 0
    ]
    assert_rows(find_similar_items(vectors, 4, min_common), expected)


def weighted_prediction(dense, user, item, similarities):
    weights = similarities * dense.rated[:, dense.column[item]]
    weights[user] = 0
    deviation = (
        weights @ dense.deviations[:, dense.column[item]] / (abs(weights).sum() or 1)
    )
    mean = dense.means[user, 0]
    return mean + deviation * (5 - mean if deviation > 0 else mean - 1)


def predict_from_all_raters(dense, pairs):
    overlap = dense.common_items()
    similarities = dense.cosines, overlap / (
        np.add.outer(overlap.diagonal(), overlap.diagonal()) - overlap
    )
    return [
        (
            user,
            item,
            *(
                weighted_prediction(dense, user, item, matrix[user])
                for matrix in similarities
            ),
        )
        for user, item in pairs
    ]


def test_predictions_are_exact_and_join_only_raters_of_requested_items(
    spark, vectors, dense, products
):
    pairs = [(user, dense.items[user % 200]) for user in dense.users]
    pairs_df = create_df(spark, [*pairs, (-1, 0)], PAIRS_SCHEMA)
    expected = predict_from_all_raters(dense, pairs)
    actual = predict_with_all_raters(vectors, pairs_df, "cosine", "jaccard")
    assert_rows(actual, [*expected, (-1, 0, 0, 0)])
    assert sum(products) < 0.05 * (dense.rated.sum(axis=0) ** 2).sum()

    expected_knn = [(*pair, *dense.predict(*pair, k=20)[::-1]) for pair in pairs]
    assert_rows(
        predict_with_neighbours(vectors, pairs_df, 20), [*expected_knn, (-1, 0, 0, 0)]
    )


def generate_ratings_with_popular_items(n_users, hot_item_probs):
    """Generate ratings: users rate each hot item with its probability, plus a few long-tail items."""
    rng = random.Random(n_users)
    tail_items = range(len(hot_item_probs), n_users // 2)
    return [
        (user, item, rng.randint(1, 5))
        for user in range(n_users)
        for item in [
            *(
                hot_item
                for hot_item, prob in enumerate(hot_item_probs)
                if rng.random() < prob
            ),
            *rng.sample(tail_items, rng.choice([1, 2, 5])),
        ]
    ]


def dense_histogram(overlap, cosines):
    overlap, cosines = (
        matrix[np.triu_indices(len(matrix), 1)] for matrix in (overlap, cosines)
    )
    groups = {int(n): cosines[overlap == n] for n in np.unique(overlap)}
    return [
        (n, len(s), (s > 0).sum(), (s < 0).sum(), abs(s).mean())
        for n, s in groups.items()
    ]


@pytest.mark.parametrize("max_hubs", [1, 32])
def test_overlap_histogram_is_exact(vectors, dense, configure, max_hubs):
    configure({MAX_HUBS.key: max_hubs})
    expected = dense_histogram(dense.common_items(), dense.cosines)
    assert_rows(histogram.compute_overlap_histogram(vectors), expected)


def test_hot_item_cosine_rounded_to_zero_is_neither_positive_nor_negative(
    spark, configure
):
    configure({HOT_KEY_ROWS.key: 5})
    weights = [0.5, 1e-5, -0.3, 0.0, -2e-5, 4e-5, 1e-16, -3e-9, 0.01]
    entries = [(user, 0, weight) for user, weight in enumerate(weights)]
    vectors = create_df(spark, entries, f"{PAIRS_SCHEMA}, unit_deviation double")
    expected = dense_histogram(np.ones((9, 9)), np.outer(weights, weights).round(9))
    assert_rows(histogram.compute_overlap_histogram(vectors), expected)


def test_hot_item_predictions_are_exact(spark, configure):
    configure({HOT_KEY_ROWS.key: 25})
    ratings = generate_ratings_with_popular_items(200, [0.4, 0.2])
    n = 30
    ratings += [(200, item, 1 + item % 5) for item in range(2, 100)]
    dense = DenseRatings(ratings)
    vectors = build_user_vectors(create_ratings_df(spark, ratings))
    pairs = [(user, item) for user in dense.users for item in range(3)]
    pairs_df = create_df(spark, [*pairs, (-1, 0)], PAIRS_SCHEMA)
    actual = predict_with_all_raters(vectors, pairs_df, "cosine", "jaccard")
    assert_rows(actual, [*predict_from_all_raters(dense, pairs), (-1, 0, 0, 0)])

    def predict_from_nearest_raters(user, item):
        ranked = np.argsort(-dense.cosines[user], kind="stable")
        raters = [
            other for other in ranked if other != user and dense.rated[other, item]
        ][:n]
        similarities = dense.cosines[user] * np.isin(dense.users, raters)
        return (
            user,
            item,
            len(raters),
            weighted_prediction(dense, user, item, similarities),
        )

    expected = [predict_from_nearest_raters(*pair) for pair in pairs]
    assert_rows(
        predict_with_nearest_raters(vectors, pairs_df, n), [*expected, (-1, 0, n, 0)]
    )


def test_product_count_scales_linearly_with_hot_item_raters(spark, configure, products):
    configure({HOT_KEY_ROWS.key: 500})
    totals = []
    for n_users in (2000, 4000):
        ratings = generate_ratings_with_popular_items(n_users, [0.7])
        non_raters = set(range(n_users)) - {
            user for user, item, _ in ratings if item == 0
        }
        vectors = build_user_vectors(create_ratings_df(spark, ratings))
        histogram.compute_overlap_histogram(vectors)
        pairs_df = create_df(spark, [(user, 0) for user in non_raters], PAIRS_SCHEMA)
        predict_with_all_raters(vectors, pairs_df, "cosine")
        totals.append(sum(products) - sum(totals))
    assert totals[1] < 2.2 * totals[0] and totals[1] < 0.02 * (0.7 * 4000) ** 2
