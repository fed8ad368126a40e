"""Compare Spark results with DuckDB's."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def normalize_table(table: pa.Table) -> pa.Table:
    """Make all columns nullable and cast timestamps to timezone-naive UTC."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def run_duckdb_query(sql: str, data_dir: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return normalize_table(connection.sql(sql).to_arrow_table()).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return normalize_table(df.toArrow()).to_pandas()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last, with timezone-naive UTC timestamps."""
    table = normalize_table((df.select(*columns) if columns else df).toArrow())
    return [tuple(row.values()) for row in _sort_table(table).to_pylist()]


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, min_rows: int = 1
) -> None:
    """Assert that the schema and rows match DuckDB's, ignoring row order and float rounding."""
    actual = _sort_table(normalize_table(df.toArrow()))
    with connect(data_dir) as connection:
        expected = _sort_table(normalize_table(connection.sql(sql).to_arrow_table()))
    assert expected.num_rows >= min_rows, "the data does not exercise the query"
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), actual_col.combine_chunks().diff(
                expected_col.combine_chunks()
            )[:1000]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
