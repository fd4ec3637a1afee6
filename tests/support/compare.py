"""Helpers for comparing results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(input_dir: Path | str, query: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in `input_dir`."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in query:
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(query)).to_pylist()


def as_dicts(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else rows


def as_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or row) for row in as_dicts(df)]


def as_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Like `as_tuples`, sorted with nulls first."""
    return sorted(
        as_tuples(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows and duplicate counts match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(
        expected[0]
    ), f"columns differ: {set(actual[0]) ^ set(expected[0])}"
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )

    def sort_key(row: dict) -> list:
        values = (
            float(f"{row[name]:.10g}") if isinstance(row[name], float) else row[name]
            for name in columns
        )
        return [(value is not None, value) for value in values]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            differences = {
                name: (actual_row[name], expected_row[name])
                for name in columns
                if not _values_match(actual_row[name], expected_row[name])
            }
            assert not differences, f"{differences} in {actual_row}"
