"""Check that Jaccard-only predictions do not shuffle cosine weights to the tiles."""

import pytest

from tastekin.operators import votes
from tastekin.operators.deviations import build_user_vectors
from tastekin.operators.overlap import Overlap
from tastekin.operators.prediction import predict_with_all_raters
from tests.folders import create_ratings_df


def test_jaccard_omits_weights_without_changing_predictions(spark, monkeypatch):
    weights = []

    def overlap_spy(subjects, partners, *args):
        weights.append(
            {row.weight for side in (subjects, partners) for row in side.collect()}
        )
        return Overlap(subjects, partners, *args)

    monkeypatch.setattr(votes, "Overlap", overlap_spy)
    ratings = [
        (user, (user + n) % 9, 1 + user * n % 5) for user in range(12) for n in range(5)
    ]
    vectors = build_user_vectors(create_ratings_df(spark, ratings))
    pairs_df = spark.range(12).selectExpr("id AS user_id", "(id + 6) % 9 AS item_id")
    jaccard_only, with_cosine = (
        {
            row.user_id: row.jaccard
            for row in predict_with_all_raters(vectors, pairs_df, *metrics).collect()
        }
        for metrics in (["jaccard"], ["jaccard", "cosine"])
    )
    assert len(jaccard_only) == 12 and jaccard_only == pytest.approx(
        with_cosine, abs=1e-9
    )
    assert weights[0] == {0} and len(weights[1]) > 1
