"""End-to-end CLI tests, from text file inputs to JSON reports."""

import json

import pytest
from pyspark.errors import AnalysisException

from tastekin.cli import JOBS, main, get_named_queries
from tests.test_worked_example import TEST, TRAIN

pytestmark = pytest.mark.usefixtures("spark")


def write_ratings(path, ratings, separator="\t") -> str:
    path.write_text(
        "".join(separator.join(map(str, (*row, 0))) + "\n" for row in ratings)
    )
    return str(path)


def write_train_test_files(directory, separator="\t") -> list[str]:
    ratings = [
        (user, *item_rating) for user in TRAIN for item_rating in TRAIN[user].items()
    ]
    train_path = write_ratings(directory / "train.txt", ratings, separator)
    return [
        "--train",
        train_path,
        "--test",
        write_ratings(directory / "test.txt", TEST, separator),
    ]


def run_and_read_report(directory, *args) -> list[dict]:
    main([*args, "--report", str(directory / "report")])
    part_files = sorted((directory / "report").glob("*.json"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def test_baselines_from_tab_separated_files(tmp_path):
    count_args = ["--train-rows", "13", "--test-rows", "7"]
    report = run_and_read_report(
        tmp_path, "evaluate-baselines", *write_train_test_files(tmp_path), *count_args
    )
    assert [row["method"] for row in report] == ["baseline", "global", "item", "user"]
    assert report[0] == {
        "method": "baseline",
        "n_test": 7,
        "mae": pytest.approx(0.935714),
    }


def test_report_does_not_overwrite_existing_directory(tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "kept").touch()
    with pytest.raises(AnalysisException, match="already exists"):
        run_and_read_report(
            tmp_path, "evaluate-baselines", *write_train_test_files(tmp_path)
        )
    assert (tmp_path / "report" / "kept").exists()


def test_row_count_mismatch_fails_job_before_writing_report(tmp_path):
    args = [*write_train_test_files(tmp_path), "--test-rows", "8"]
    with pytest.raises(SystemExit, match="has 7 rows, expected 8"):
        run_and_read_report(tmp_path, "evaluate-neighbourhoods", *args)
    assert not (tmp_path / "report").exists()


def test_sparse_neighbourhoods_with_custom_separator_and_k(tmp_path):
    args = [*write_train_test_files(tmp_path, "::"), "--separator", "::", "--ks", "6"]
    report = run_and_read_report(tmp_path, "evaluate-sparse-neighbourhoods", *args)
    assert report == [{"k": 6, "n_test": 7, "mae": pytest.approx(4 / 3)}]


# Movie 4 has a single low rating, from user 3, which lowers its baseline. That user's ratings are
# balanced, so they are nobody's neighbour: under k-NN, movies 4 and 9 tie at the owner's mean.
@pytest.mark.parametrize(
    "command, owner, titles",
    [
        ("recommend-by-baseline", 6, ["Two, The", "Nine", "Four"]),
        ("recommend-by-neighbours --ks 2 --owner 99", 99, ["Two, The", "Four", "Nine"]),
    ],
)
def test_recommendations_from_csv_sheet(tmp_path, command, owner, titles):
    sheet = tmp_path / "sheet.csv"
    sheet.write_text('1,One,5\n2,"Two, The",\n3,Three,2\n4,Four,\n9,Nine\n')
    args = [
        "--ratings",
        write_train_test_files(tmp_path)[1],
        "--sheets",
        str(sheet),
        "--sheets-rows",
        "5",
    ]
    report = run_and_read_report(tmp_path, *command.split(), *args)
    actual = sorted((row["rank"], row["user_id"], row["title"]) for row in report)
    assert actual == [(rank, owner, title) for rank, title in enumerate(titles, 1)]


def test_named_query_writes_result(spark, small_data, tmp_path):
    main(
        [
            "query",
            "audit_train_test_split",
            "--data",
            small_data,
            "--result",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5


def test_help_lists_all_jobs_and_queries(capsys):
    for args in (["--help"], ["query", "--help"]):
        with pytest.raises(SystemExit):
            main(args)
    help_text = capsys.readouterr().out.replace("-", "_")
    assert all(
        name in help_text
        for name in [*get_named_queries(), *(job.__name__ for job in JOBS)]
    )
