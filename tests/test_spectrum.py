"""Test the covariance multiplication used for singular values, computed in bands of users."""

import numpy as np
import pytest

from tastekin.learning.spectrum import _ItemCovariance
from tastekin.settings import HOT_KEY_ROWS
from tests.folders import create_df, collect_sorted_rows


def test_banded_product_with_hot_user_matches_dense_using_few_vectors(spark, configure):
    configure({HOT_KEY_ROWS.key: 50})
    rating_mask = np.vstack([np.kron(np.eye(8), np.ones((20, 10))), np.ones(80)])
    matrix = rating_mask * np.random.default_rng(1).normal(size=rating_mask.shape)
    entries = [(*index, value) for index, value in np.ndenumerate(matrix) if value]
    vectors_df = create_df(
        spark, entries, "user_id bigint, item_id bigint, unit_deviation double"
    )
    covariance = _ItemCovariance(vectors_df, 3)
    block_df = covariance.random_block()
    input_block, product = (
        np.array([v for _, v in collect_sorted_rows(df)])
        for df in (block_df, covariance.apply(block_df))
    )
    assert product == pytest.approx(matrix.T @ matrix @ input_block)
    assert covariance._columns.count() < len(entries) / 10
