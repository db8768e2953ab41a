"""Helpers for comparing Spark results with each other and with DuckDB reference queries."""

import io
import math
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerscope.schemas import TABLES
from ledgerscope.sql import expand_includes


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a dataset's tables and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(expand_includes(sql))
        return result.columns, result.fetchall()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    data = df.select(*columns or "*").toArrow()
    return _sorted(
        list(zip(*[column.to_pylist() for column in data.columns], strict=True))
    )


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in rows_of(df, column)]


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows are equal, ignoring order. Only floats are compared with a tolerance."""
    for actual_row, expected_row in zip(
        _sorted(actual), _sorted(expected), strict=False
    ):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the DataFrame matches the query's columns and rows, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns, f"got {df.columns}, expected {columns}"
    assert_same_rows(rows_of(df), expected)
    return len(expected)


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return type(found) is type(wanted) and found == wanted


def _sorted(rows: Sequence[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, list):
            return (True, repr(value))
        return (
            value is not None,
            round(value, 4) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
