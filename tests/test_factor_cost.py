"""Check that ALS training shuffles few factors and fits the same model as MLlib's ALS."""

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, avg, col

from tastekin.learning import factors
from tastekin.learning.factors import FactorSettings, ALSTrainer, tune_factors
from tastekin.settings import HOT_KEY_ROWS
from tests.folders import create_df, collect_sorted_rows

RATINGS_SCHEMA = "user_id bigint, item_id bigint, rating double"


def generate_market_ratings(spark, n_markets: int):
    """Generate ratings for disjoint markets, each with 12 users who rate most of its 10 items."""
    rng = np.random.default_rng(3)
    users = rng.permutation(12 * n_markets)
    items = rng.permutation(10 * n_markets)
    pairs = np.argwhere(rng.random((n_markets, 12, 10)) < 0.8)
    rows = [
        (users[12 * m + u], items[10 * m + i], rng.uniform(1, 5)) for m, u, i in pairs
    ]
    return create_df(spark, rows, RATINGS_SCHEMA)


def test_stage_count_does_not_scale_with_grid_size(spark):
    ratings = generate_market_ratings(spark, 3)
    sc = spark.sparkContext
    n_stages = []
    tracker = sc.statusTracker()
    for regularisations in ([0.1], [0.05, 0.1, 0.2, 0.4]):
        job_group = f"tuning {regularisations}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            trials = tune_factors(ratings, ratings, [2], regularisations)
            assert trials.count() == len(regularisations)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        n_stages.append(len({stage for job in jobs for stage in job.stageIds}))
    assert n_stages[1] < 1.2 * n_stages[0]


def test_limits_cross_tile_factor_reads(spark, configure, monkeypatch):
    configure({"spark.tastekin.tileRatings": 1000})
    original_als = factors.alternating_least_squares
    remote_read_rates = []

    def als_spy(users, items, *args):
        avg_remote_reads = avg(F.size(array_remove("readers", col("tile"))))
        remote_read_rates.extend(
            side.agg(avg_remote_reads).first()[0] for side in (users, items)
        )
        for side in (users, items):
            tile_sizes = side.groupBy("tile").agg(F.sum(F.size("others"))).collect()
            assert max(size for _, size in tile_sizes) < 1500
        return original_als(users, items, *args)

    monkeypatch.setattr(factors, "alternating_least_squares", als_spy)
    ALSTrainer(generate_market_ratings(spark, 80)).fit(FactorSettings(passes=1))
    assert max(remote_read_rates) < 0.3


def test_factors_match_mllib(spark):
    ratings = generate_market_ratings(spark, 3)
    keys = ALSTrainer(ratings).fit(FactorSettings(3, 0.05, passes=7)).keys.toPandas()
    keys = (
        keys.set_index(["side", "key_id"])
        .sort_index()
        .assign(node=range(1, len(keys) + 1))
    )
    ratings_pdf = ratings.toPandas()
    users = keys.loc["user"].loc[ratings_pdf.user_id]
    items = keys.loc["item"].loc[ratings_pdf.item_id]
    residuals = (
        ratings_pdf.rating
        - ratings_pdf.rating.mean()
        - users.bias.values
        - items.bias.values
    )
    als = ALS(rank=3, regParam=0.05, maxIter=7, seed=1)
    mllib_model = als.setNumBlocks(spark.sparkContext.defaultParallelism).fit(
        create_df(
            spark,
            zip(users.node, items.node, residuals),
            "user int, item int, rating double",
        )
    )
    expected = [
        vector
        for _, vector in collect_sorted_rows(
            mllib_model.itemFactors.union(mllib_model.userFactors)
        )
    ]
    assert np.stack(keys.factors.values) == pytest.approx(np.array(expected), abs=1e-6)


def test_grid_predictions_match_individual_fits_with_hot_and_unseen_keys(
    spark, configure
):
    configure({HOT_KEY_ROWS.key: 8, "spark.sql.autoBroadcastJoinThreshold": -1})
    trainer = ALSTrainer(generate_market_ratings(spark, 2))
    pairs_df = spark.range(26 * 22).selectExpr(
        "id % 26 AS user_id", "id div 26 AS item_id"
    )
    pairs_df = pairs_df.union(pairs_df.where("user_id = 0"))
    grid = [FactorSettings(2, 0.2, passes=1), FactorSettings(3, 0.05, passes=1)]
    grid_predictions = np.array(
        collect_sorted_rows(trainer.predict_with_each(grid, pairs_df))
    )
    for i, settings in enumerate(grid):
        expected = np.array(
            collect_sorted_rows(trainer.fit(settings).predict(pairs_df))
        )
        assert grid_predictions[:, [0, 1, 2 + i]] == pytest.approx(expected, abs=1e-9)
