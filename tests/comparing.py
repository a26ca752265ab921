"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy
import pyarrow
from pyspark.sql import DataFrame

from sensorweave.sources.tables import SCHEMAS, table_path

TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def run_sql(data_dir: str, sql: str, **dataframes: DataFrame) -> pyarrow.Table:
    """Run DuckDB SQL over the tables in ``data_dir`` and any DataFrames, registered under their keyword names."""
    with connect(data_dir) as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pyarrow.table(connection.sql(sql))


def to_tuples(table: DataFrame | pyarrow.Table) -> list[tuple]:
    """Return the rows as tuples, preserving row order."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def sorted_rows(table: DataFrame | pyarrow.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    return sorted(
        to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pyarrow.Table, expected: DataFrame | pyarrow.Table
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order and float rounding."""
    actual, expected = (_sort_rows(table) for table in (actual, expected))
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if pyarrow.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            numpy.testing.assert_allclose(
                actual[name], expected[name], TOLERANCE, TOLERANCE, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(f"{a} instead of {b}" for a, b in row_pairs if a[name] != b[name])
            )


def _columns(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_rows(table: DataFrame | pyarrow.Table) -> pyarrow.Table:
    """Sort by non-float columns first so that floating-point rounding does not reorder rows."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(
        table.schema, key=lambda field: pyarrow.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields])
