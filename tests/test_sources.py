"""Test text parsing and storage of intermediate results. The malformed lines are synthetic."""

from types import SimpleNamespace

import pytest

from tastekin.sources.filesystem import Folder
from tastekin.sources.inputs import Input, InputError, read_ratings, read_sheets
from tastekin.sources.lines import parse_rating_lines, parse_sheet_lines
from tastekin.sources.scratch import (
    IterationScratchTable,
    materialize,
    get_checkpoint_dir,
)
from tastekin.sources.tables import SCHEMAS
from tests.folders import create_df, collect_sorted_rows

NULL_FIELDS = (None, None, None)

RATING_LINES = {
    ("1::1193::5::978300760", "::"): ("ok", 1, 1193, 5.0),
    (" 007 \t 8\t3.50\r", "\t"): ("ok", 7, 8, 3.5),
    ("\x001\x1f|\x012\x00|\x003\x1c", "|"): ("ok", 1, 2, 3.0),
    ("1\x7f|2|3", "|"): ("bad_id", *NULL_FIELDS),
    ("1|2|3|yesterday|more", "|"): ("ok", 1, 2, 3.0),
    ("1\\E2\\E3", "\\E"): ("ok", 1, 2, 3.0),
    ("1\t2\t3", None): ("unknown_file", *NULL_FIELDS),
    ("\t\t", "\t"): ("blank", *NULL_FIELDS),
    ("1\t2\t3", "::"): ("short", *NULL_FIELDS),
    ("1:::2::3", "::"): ("bad_id", *NULL_FIELDS),
    ("+1::2::3", "::"): ("bad_id", *NULL_FIELDS),
    ("1::2::", "::"): ("bad_rating", *NULL_FIELDS),
    ("1::2::3e0", "::"): ("bad_rating", *NULL_FIELDS),
    ("1::2::0.5", "::"): ("out_of_range", *NULL_FIELDS),
}

SHEET_LINES = {
    "1,First (1995),5": ("rated", 1, "First (1995)", 5.0),
    "2,Second (1995),": ("unrated", 2, "Second (1995)", None),
    '3,"Third, The (1995)"': ("unrated", 3, "Third, The (1995)", None),
    '"4"," ""Fourth"" ",2.5\r': ("rated", 4, '"Fourth"', 2.5),
    "5,,1": ("rated", 5, None, 1.0),
    "6,Sixth, The (1995),": ("rejected", *NULL_FIELDS),
    '7,"Seventh" (1995),3': ("rejected", *NULL_FIELDS),
    "8,Eighth,0": ("rejected", *NULL_FIELDS),
}


def test_parse_rating_lines(spark):
    parsed_df = parse_rating_lines(
        create_df(spark, RATING_LINES, "raw_line string, field_sep string")
    )
    result_df = parsed_df.select(
        "raw_line", "field_sep", "status", "user_id", "item_id", "rating"
    )
    assert {row[:2]: row[2:] for row in collect_sorted_rows(result_df)} == RATING_LINES


def test_parse_sheet_lines(spark):
    parsed_df = parse_sheet_lines(create_df(spark, zip(SHEET_LINES), "raw_line string"))
    assert {row[0]: row[1:] for row in collect_sorted_rows(parsed_df)} == SHEET_LINES


def test_text_input_preserves_timestamps_and_validates_line_count(spark, tmp_path):
    path = tmp_path / "ratings.dat"
    path.write_text("1::2::3::86400\r\n \r\n4::5::1\r\n")
    ratings_df = read_ratings(spark, Input(str(path), "::", expected_rows=3))
    timestamps_df = ratings_df.selectExpr("user_id", "unix_seconds(rated_at)")
    assert collect_sorted_rows(timestamps_df) == [(1, 86400), (4, None)]
    with pytest.raises(InputError, match="has 3 rows, expected 2"):
        read_ratings(spark, Input(str(path), "::", expected_rows=2))
    with pytest.raises(InputError, match="no ratings separated by ';'"):
        read_ratings(spark, Input(str(path), ";"))


def test_malformed_lines_raise_or_are_counted_and_quarantined(spark, tmp_path):
    path = tmp_path / "ratings.tsv"
    quarantine_path = f"{tmp_path}/bad"
    path.write_text("1\t2\t3\n" + "1::2::3\n" * 99)
    with pytest.raises(InputError, match="99 of 100 lines are bad"):
        read_ratings(spark, Input(str(path), expected_rows=100))
    with pytest.warns(UserWarning, match="99 of 100 lines are bad"):
        assert (
            read_ratings(spark, Input(str(path), quarantine=quarantine_path)).count()
            == 1
        )
    quarantined_df = spark.read.json(quarantine_path).select("status", "raw_line")
    assert collect_sorted_rows(quarantined_df) == [("short", "1::2::3")] * 99


def test_parquet_dir_without_extension_is_not_read_as_empty_sheet(spark, tmp_path):
    rows = [(5, 1, "One", 4.0)]
    path = f"{tmp_path}/sheets"
    create_df(spark, rows, SCHEMAS["personal_sheets"]).write.parquet(path)
    assert collect_sorted_rows(read_sheets(spark, path, 0)) == rows
    assert (
        collect_sorted_rows(read_sheets(spark, Input(path, format="parquet"), 0))
        == rows
    )
    with pytest.raises(InputError, match="no comma-separated sheet"):
        read_sheets(spark, Input(path, format="text"), 0)


def test_each_sheet_in_directory_gets_distinct_user_id(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeff1,One,5\r\n\r\n2,Two,\r\n")
    (tmp_path / "b.csv").write_text("1,One,")
    sheets_df = read_sheets(spark, Input(str(tmp_path), expected_rows=4), 10)
    assert collect_sorted_rows(sheets_df) == [
        (10, 1, "One", 5.0),
        (10, 2, "Two", None),
        (11, 1, "One", None),
    ]


def test_scratch_table_keeps_only_latest_iteration(spark, tmp_path):
    table = IterationScratchTable("numbers")
    first_df = table.replace(spark.range(3))
    second_df = table.replace(first_df.selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]
    assert not any(Folder(spark, path).exists() for path in first_df.inputFiles())
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=stub_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"
