"""Tests for multi-step jobs, covering persisted outputs and data leakage."""

import random

import pytest

from tastekin.jobs import exports, recommendations, training
from tastekin.plans.inputs import get_table_paths
from tastekin.sources.inputs import Input, InputError, read_ratings
from tests.brute_force import DenseRatings
from tests.compare import assert_same_rows
from tests.folders import timestamp_at, collect_sorted_rows, write_tables


@pytest.mark.parametrize("delimiter", ["\t", "::"])
def test_exported_files_round_trip(spark, awkward_data, tmp_path, delimiter):
    (ratings_path,) = get_table_paths(awkward_data, "ratings")
    exported_df = exports.split_and_export(
        spark, ratings_path, str(tmp_path), delimiter
    )
    for role, n_lines in collect_sorted_rows(
        spark.read.json(f"{tmp_path}/line_counts")
    ):
        loaded_df = read_ratings(spark, Input(f"{tmp_path}/{role}", delimiter, n_lines))
        loaded_df = loaded_df.selectExpr(
            *loaded_df.columns[:3], "unix_seconds(rated_at)", f"'{role}'"
        )
        assert n_lines and collect_sorted_rows(loaded_df) == collect_sorted_rows(
            exported_df.filter(f"file_role = '{role}'")
        )


def test_reports_outcome_for_every_upload_in_directory(spark, awkward_data, tmp_path):
    # Synthetic rating sheets, some intentionally malformed.
    rated_lines = "".join(f"{item},Title,{item % 5 + 1}\n" for item in range(100, 120))
    sheets = [
        rated_lines + "130,Open,\n131,Also open\nbroken\n",
        rated_lines,
        "1,One,5\n2,Two,\n",
        "1;One;5",
    ]
    (tmp_path / "sheets").mkdir()
    for i, text in enumerate(sheets):
        (tmp_path / "sheets" / f"{i}.csv").write_text(text)
    input_paths = [
        *get_table_paths(awkward_data, "rating_files", "rating_lines"),
        f"{tmp_path}/sheets",
    ]

    result = recommendations.recommend_from_uploads(
        spark, *input_paths, f"{tmp_path}/a", owner=500
    )
    assert collect_sorted_rows(
        result.select("user_id", "rank", "outcome", "n_rated", "n_rejected")
    ) == [
        (500, 1, "served", 20, 1),
        (500, 2, "served", 20, 1),
        (501, 0, "no_candidates", 20, 0),
        (502, 0, "too_few", 1, 0),
        (503, 0, "unreadable", 0, 1),
    ]
    with pytest.raises(InputError, match="and 2 sheet lines are bad"):
        recommendations.recommend_from_uploads(
            spark, *input_paths, f"{tmp_path}/b", 500, strict=True
        )
    assert not (tmp_path / "b" / "answers").exists()
    quarantine = spark.read.parquet(f"{tmp_path}/b/sheets/quarantine").drop("batch")
    assert collect_sorted_rows(quarantine) == [(500, 23, "broken"), (503, 1, "1;One;5")]


def test_held_out_ratings_do_not_leak_into_saved_model(spark, tmp_path):
    rng = random.Random(1)
    pairs = [(rng.randrange(12), rng.randrange(9)) for _ in range(90)]
    files = [(1, "a", "train", "::", None), (2, "b", "test", "::", None)]

    def train_and_score(test_rating):
        lines = [
            (1, n, f"{u}::{i}::{n % 5 + 1}") for n, (u, i) in enumerate(pairs[:70])
        ]
        lines += [
            (2, n, f"{u}::{i}::{test_rating}") for n, (u, i) in enumerate(pairs[70:])
        ]
        run_dir = tmp_path / str(test_rating)
        write_tables(
            run_dir, rating_files=files, rating_lines=[*lines, (1, 99, "broken")]
        )
        input_paths = get_table_paths(str(run_dir), "rating_files", "rating_lines")
        report = training.train_neighbours(spark, *input_paths, f"{run_dir}/model", k=3)
        assert collect_sorted_rows(report) == [("ok", 90), ("short", 1)]
        tables = (
            f"{run_dir}/model/tables/{name}"
            for name in ("means", "vectors", "neighbours")
        )
        scored = training.score_lines(
            spark, *input_paths, f"{run_dir}/model", f"{run_dir}/scored"
        )
        return [
            *(collect_sorted_rows(spark.read.parquet(t)) for t in tables),
            collect_sorted_rows(scored.drop("rating")),
        ]

    assert train_and_score(1) == train_and_score(5)


def reference_weekly_metrics(history, weekly_changes, k=30):
    def fit_model(ratings):
        dense = DenseRatings(
            [(*pair, rating) for pair, rating in ratings.items() if rating]
        )
        return dense, {
            (u, neighbour)
            for u in dense.users
            for neighbour, s in dense.neighbours(u, k)
            if s
        }

    def compute_mae(dense, eval_rows):
        predictions = [
            dense.predict(u, i, k)[0] if u in dense.row else 0 for u, i, _ in eval_rows
        ]
        errors = [
            abs(rating - prediction)
            for (*_, rating), prediction in zip(eval_rows, predictions)
        ]
        return sum(errors) / len(errors) if errors else None

    ratings = {(user, item): rating for user, item, rating in history}
    stale_model, _ = fit_model(ratings)
    for week_start, changes in weekly_changes.items():
        old_model, old_edges = fit_model(ratings)
        ratings |= {(user, item): rating for user, item, rating in changes}
        (new_model, new_edges), eval_rows = fit_model(ratings), [
            change for change in changes if change[2]
        ]
        counts = (
            new_model.rated.sum(),
            len(new_edges),
            len(new_edges - old_edges),
            len(old_edges - new_edges),
        )
        yield (
            week_start.date(),
            *counts,
            len(eval_rows),
            compute_mae(old_model, eval_rows),
            compute_mae(stale_model, eval_rows),
        )
