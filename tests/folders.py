"""Helpers for building data directories and DataFrames from inline test rows."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastekin.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)


def timestamp_at(**offset) -> datetime:
    return BASE_TIMESTAMP + timedelta(**offset)


def create_arrow_table(rows, schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in columns)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema: str):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def add_timestamps(triples) -> list[tuple]:
    """Append ``BASE_TIMESTAMP`` to each ``(user, item, rating)`` tuple."""
    return [(*triple, BASE_TIMESTAMP) for triple in triples]


def create_ratings_df(spark, triples):
    return create_df(spark, add_timestamps(triples), SCHEMAS["ratings"])


def append_table_file(data_dir, name: str, rows) -> None:
    """Atomically append a Parquet file to a table so streams never read a partial file."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(create_arrow_table(rows, SCHEMAS[name]), table_dir / "_arriving")
    (table_dir / "_arriving").rename(part_file)


def write_tables(data_dir, **tables) -> str:
    """Write every table in ``SCHEMAS``, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )
