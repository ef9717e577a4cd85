"""Helpers for comparing job output with DuckDB reference results on the same tables."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.expected import with_shared_ctes
from tests.feeds import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(table_name)
        return conn.sql(statement).to_arrow_table()


def query(statement: str, data_dir: str) -> list[dict]:
    """Run a SQL statement that may reference the shared CTEs and return its rows."""
    return run_sql(with_shared_ctes(statement), data_dir).to_pylist()


def as_table(df: DataFrame) -> pa.Table:
    """Collect a DataFrame as an Arrow table, with naive UTC timestamps to match DuckDB."""
    table = df.toArrow()
    naive_type = pa.timestamp("us")
    types = [
        naive_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, with naive UTC timestamps."""
    return as_table(df).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and unordered rows. Only 64-bit floats get a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=False):
        assert all(map(_values_equal, left, right)), f"{left} != {right}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value: object) -> str:
        return f"{value + 0.0:.8g}" if isinstance(value, float) else repr(value)

    rows = zip(*table.to_pydict().values(), strict=True)
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_equal(
    left: float | str | datetime | None, right: float | str | datetime | None
) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
