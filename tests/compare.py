"""Helpers for comparing Spark results with DuckDB queries over the same data directory."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(integer_object_nulls=True)
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    list_cols = [field.name for field in table.schema if pa.types.is_list(field.type)]
    exact_cols = [
        name for name in table.column_names if name not in float_cols + list_cols
    ]
    pdf[list_cols] = pdf[list_cols].map(tuple)
    return pdf.sort_values(exact_cols + float_cols, ignore_index=True)


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ in the ninth decimal."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    expected = expected.cast(pa.schema(zip(actual.column_names, actual.schema.types)))
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-12, atol=5e-9
    )


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    assert_same_rows(result, run_sql(data_dir, query))
