"""Test that exact similarity rescoring avoids shuffling one row per candidate and item."""

import pytest

from tastekin.operators import neighbours
from tastekin.operators.approximate_neighbours import (
    Width,
    rescore_candidates,
    tune_search_width,
)
from tastekin.operators.overlap import Overlap
from tests.shuffles import count_shuffled_rows


def test_rescoring_adds_omitted_products_for_regular_and_heavy_users(spark):
    regular_df = spark.range(200 * 50).selectExpr(
        "1 + id div 50 AS user_id", "id % 50 AS item_id"
    )
    entries_df = regular_df.union(spark.range(300).selectExpr("0L", "id")).selectExpr(
        "*",
        "sin(user_id + 7 * item_id) AS unit_deviation",
        "1 + (user_id + item_id) % 3 AS place",
    )
    candidates_df = spark.range(201 * 60).selectExpr(
        "id div 60 AS user_id",
        "(id div 60 + 1 + id % 60) % 201 AS neighbour_id",
        "1D similarity",
    )
    rescored_df = rescore_candidates(candidates_df, entries_df, voices=1)
    assert count_shuffled_rows(rescored_df) < 201 * 60 * 50 / 4

    entries_by_key = {(row.user_id, row.item_id): row for row in entries_df.collect()}
    rows = rescored_df.collect()
    assert len(rows) == 201 * 60
    for user, neighbour, similarity in rows:
        common_entries = (
            (entries_by_key[user, item], entries_by_key[neighbour, item])
            for item in range(50)
        )
        omitted_sum = sum(
            left[2] * right[2] for left, right in common_entries if right[3] > 1
        )
        assert similarity == pytest.approx(1 + omitted_sum, abs=1e-9)


def test_width_tuning_only_searches_raters_of_sampled_users_items(spark, monkeypatch):
    partner_counts = []

    def overlap_spy(subjects, partners, *args):
        partner_counts.append(partners.count())
        return Overlap(subjects, partners, *args)

    monkeypatch.setattr(neighbours, "Overlap", overlap_spy)
    entries_df = spark.range(10_000).selectExpr(
        "id AS user_id",
        "id div 5 AS item_id",
        "1D AS unit_deviation",
        "1 + id % 5 AS place",
    )
    assert tune_search_width(entries_df, 3, sample_size=50) == Width(10, 6)
    assert (
        len(partner_counts) == 2
        and 0 < min(partner_counts) <= max(partner_counts) < 1000
    )
