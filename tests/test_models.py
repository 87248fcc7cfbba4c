"""Tests for trained models: accuracy on held-out ratings and well-formed output on edge cases."""

import numpy as np
import pandas as pd
import pytest

from tastekin.learning import inner_products
from tastekin.learning.inner_products import top_items_by_inner_product
from tastekin.learning.next_items import predict_next_items
from tastekin.plans import inputs
from tastekin.plans.baselines_sql import BASELINE_PREDICTIONS
from tastekin.plans.neighbourhoods_sql import NEIGHBOUR_PREDICTIONS
from tastekin.plans.shared_sql import TEST
from tastekin.settings import NEIGHBOUR_FAN_OUT
from tests.brute_force import DenseRatings
from tests.compare import assert_same_rows, run_sql
from tests.folders import create_df, collect_sorted_rows

JOIN_KEYS = ["user_id", "item_id"]


def table(data_dir, relation) -> pd.DataFrame:
    return run_sql(data_dir, f"FROM {relation}").to_pandas()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def on_test_rows(result, data_dir) -> pd.DataFrame:
    """Join a result to the test set, checking that it has each user-item pair exactly once."""
    scored = table(data_dir, TEST).merge(
        to_pandas(result), "outer", JOIN_KEYS, validate="many_to_one"
    )
    assert not scored.isna().any().any()
    return scored


def mean_absolute_error(scored, prediction) -> float:
    return (scored.rating - prediction).abs().mean()


def assert_ranked(recommendations, score_col):
    for _, entries in recommendations.sort_values("rank").groupby("user_id"):
        assert entries["rank"].tolist() == list(range(1, len(entries) + 1))
        assert entries[score_col].is_monotonic_decreasing and entries.item_id.is_unique


@pytest.mark.parametrize("n_users", [1, 150])
def test_max_inner_product_search_matches_brute_force(spark, n_users):
    rng = np.random.default_rng(6)
    users = rng.normal(size=(n_users, 3))
    items = rng.normal(size=(90, 3))
    biases = rng.normal(size=90)
    rated = rng.random((n_users, 90)) < rng.choice([0, 0.3, 0.97], size=(n_users, 1))
    scores = np.where(rated, -np.inf, users @ items.T + biases)
    expected = [
        (user, rank, item)
        for user, row in enumerate(scores)
        for rank, item in enumerate(np.argsort(-row)[:4], 1)
        if not rated[user, item]
    ]
    top_items = top_items_by_inner_product(
        create_df(
            spark, enumerate(users.tolist()), "user_id bigint, vector array<double>"
        ),
        create_df(
            spark,
            zip(range(90), biases, items.tolist()),
            "item_id bigint, bias double, vector array<double>",
        ),
        create_df(spark, np.argwhere(rated).tolist(), "user_id bigint, item_id bigint"),
        n=4,
    )
    assert (
        collect_sorted_rows(top_items.select("user_id", "rank", "item_id")) == expected
    )


def test_scored_items_per_user_scale_sublinearly_with_catalogue_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    original_visit = inner_products._visit
    scored_counts = {}
    users = rng.normal(size=(100, 8)) / 3

    def visit_spy(probes, cells, *args):
        scored_counts[n_items] = (
            scored_counts.get(n_items, 0) + probes.join(cells.members, "cell").count()
        )
        return original_visit(probes, cells, *args)

    monkeypatch.setattr(inner_products, "_visit", visit_spy)
    for n_items in (4000, 64_000):
        items = rng.normal(size=(n_items, 8)) / 3
        biases = rng.normal(size=n_items) / 3
        top_items = top_items_by_inner_product(
            create_df(
                spark, enumerate(users.tolist()), "user_id bigint, vector array<double>"
            ),
            create_df(
                spark,
                zip(range(n_items), biases, items.tolist()),
                "item_id bigint, bias double, vector array<double>",
            ),
            create_df(spark, [], "user_id bigint, item_id bigint"),
            n=5,
        )
        expected = np.argsort(-(users @ items.T + biases))[:, :5].ravel().tolist()
        assert [
            row[2]
            for row in collect_sorted_rows(
                top_items.select("user_id", "rank", "item_id")
            )
        ] == expected
    assert scored_counts[64_000] < 8 * scored_counts[4000]


@pytest.mark.parametrize(
    "fan_out", [2**28, 500], ids=["scored in full", "prolific neighbours"]
)
def test_next_item_scores_include_all_neighbours(
    spark, awkward_data, configure, fan_out
):
    configure({NEIGHBOUR_FAN_OUT.key: fan_out})
    dense = DenseRatings.read(awkward_data)
    user_vectors = dense.rated / np.log2(1 + dense.rated.sum(axis=0))
    user_vectors /= np.linalg.norm(user_vectors, axis=1, keepdims=True)
    dense.cosines, expected = np.round(user_vectors @ user_vectors.T, 9), []
    for user, rated in zip(dense.users, dense.rated):
        similarity_sums = sum(
            s * dense.rated[dense.row[neighbour]]
            for neighbour, s in dense.neighbours(user, 6)
        )
        scores = np.where(
            similarity_sums > 0,
            np.round(similarity_sums, 9),
            -1 / dense.rated.sum(axis=0),
        )
        ranked_columns = [
            column for column in np.argsort(-scores, kind="stable") if not rated[column]
        ]
        expected += [
            (user, rank, dense.items[column])
            for rank, column in enumerate(ranked_columns[:5], 1)
        ]
    actual = predict_next_items(inputs.load_training_set(spark, awkward_data), k=6)
    assert collect_sorted_rows(actual.drop("score")) == expected
