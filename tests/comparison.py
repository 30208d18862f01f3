"""Helpers for running DuckDB SQL on Parquet tables and comparing the results with Spark's."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(folder: str, sql: str) -> pa.Table:
    with connect(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_counts, expected_counts = (
            Counter(to_tuples(table.select(exact_columns)))
            for table in (actual, expected)
        )
        extra = list(actual_counts - expected_counts)[:3]
        missing = list(expected_counts - actual_counts)[:3]
        raise AssertionError(f"Unexpected rows: {extra}. Missing rows: {missing}.")
    for name in float_columns:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )
