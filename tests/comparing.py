"""Compare Spark and DuckDB results on the same input tables."""

import datetime as dt
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from chartlake.duckdb_sql import with_input_views
from chartlake.storage.table import Table

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return conn


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the input views available and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(with_input_views(sql)).fetchall()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=_sort_key)


def list_data_files(table: Table, partition) -> set[str]:
    """Return a partition's data file names, which change on every write."""
    partition_dir = Path(table.path, f"{table.partition_by}={partition}")
    file_names = {path.name for path in partition_dir.glob("part-*")}
    assert file_names, f"partition {partition} has no files"
    return file_names


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> list[tuple]:
    """Assert that the schema and rows match DuckDB's, ignoring row order, and return the rows."""
    with connect(data_dir) as conn:
        relation = conn.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, expected_types))
        expected = sorted(relation.fetchall(), key=_sort_key)
    actual = collect_rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    return actual


def _normalize_value(value):
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
