"""Test that batch writes are idempotent and interrupted jobs can be rerun."""

import pytest
from pyspark.errors import PySparkException
from tastekin.plans import describe, ingest, updates_sql
from tastekin.sources.batches import AppendTable, KeyedTable
from tastekin.stores.imports import ImportedRatings, ImportedSheets
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows
from tests.folders import (
    timestamp_at,
    append_table_file,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    failing_df = spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id")
    with pytest.raises(PySparkException):
        table.write(0, failing_df)
    assert collect_sorted_rows(table.read()) == []
    table.write(0, spark.range(2))
    table.write(0, spark.range(9))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0, 0), (1, 0)]


def test_keyed_table_reads_are_consistent_with_and_without_snapshot(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key bigint, value string", ["key"], snapshot_every=3
    )
    batches = [
        {1: "a", 2: "b", 9: None},
        {1: "c", 2: None},
        {1: "d", 3: "e"},
        {2: "f"},
        {3: None},
    ]
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.write(
            batch_id,
            create_df(spark, rows, "key bigint, value string, is_deleted boolean"),
        )
    assert (tmp_path / "snapshots" / "batch=3").is_dir()
    expected_state = {}
    for batch_id, changes in enumerate(batches):
        expected_state |= changes
        assert dict(collect_sorted_rows(table.read(batch_id))) == {
            k: v for k, v in expected_state.items() if v
        }


def test_rerunning_ingestion_after_crash_adds_only_new_lines(
    spark, tmp_path, crash_after_write
):
    tables = generate_edge_case_tables()
    output_dir = f"{tmp_path}/store"
    lines = tables["rating_lines"]
    data_dir = write_tables(
        tmp_path / "data", **{**tables, "rating_lines": lines[:300]}
    )
    with crash_after_write(1), pytest.raises(OSError, match="power cut"):
        ingest.ingest_rating_files(spark, data_dir, output_dir)
    append_table_file(data_dir, "rating_lines", lines[200:])
    result_df = ingest.ingest_rating_files(spark, data_dir, output_dir)

    store = ImportedRatings(spark, output_dir)
    assert_matches_sql(store.tally(), data_dir, updates_sql.STORED_LINE_COUNTS)
    assert set(collect_sorted_rows(store.quarantine.read().drop("status"))) <= set(
        lines
    )
    accepted_df = spark.read.parquet(f"{output_dir}/accepted/*/file_role=test")
    assert (
        accepted_df.count()
        == result_df.filter("file_role = 'test' AND status = 'ok'").count()
    )


def test_sheet_lines_are_routed_to_ratings_candidates_and_quarantine(spark, tmp_path):
    lines = [(5, 1, '1,"Heat, The",4'), (5, 2, "2,Cold,"), (5, 3, "three")]
    data_dir = write_tables(tmp_path / "data", sheet_lines=lines * 2)
    output_dir = f"{tmp_path}/store"
    for _ in range(2):
        ingest.ingest_personal_sheets(spark, data_dir, output_dir)
    store = ImportedSheets(spark, output_dir)
    assert collect_sorted_rows(store.ratings.read()) == [(5, 1, 1, "Heat, The", 4.0)]
    assert collect_sorted_rows(store.candidates.read()) == [(5, 2, 2, "Cold")]
    assert collect_sorted_rows(store.quarantine.read()) == [(5, 3, "three")]


def test_rating_matrix_is_stored_with_indexes_and_dimensions(spark, tmp_path):
    ratings = [
        (9, 50, 1.0, timestamp_at()),
        (-4, 70, 2.0, timestamp_at()),
        (9, 60, 3.0, timestamp_at()),
    ]
    describe.rating_matrix(
        spark, write_tables(tmp_path, ratings=ratings), f"{tmp_path}/matrix"
    )
    stored_tables = {
        name: collect_sorted_rows(spark.read.parquet(f"{tmp_path}/matrix/{name}"))
        for name in ("users", "items", "dimensions")
    }
    assert stored_tables == {
        "users": [(-4, 0), (9, 1)],
        "items": [(50, 0), (60, 1), (70, 2)],
        "dimensions": [(2, 3, 3)],
    }
