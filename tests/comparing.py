"""Helpers for comparing job output with expected rows, ignoring row order and small floating-point differences."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tamiz.plans.sql import build_query
from tamiz.sources.tables import SCHEMAS


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in a data directory."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return conn.sql(build_query(query_name)).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist(maps_as_pydicts="strict")


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and all(
            map(_is_close, actual.values(), expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return actual == expected or (
            len(actual) == len(expected) and all(map(_is_close, actual, expected))
        )
    return actual == expected


def _exact_match_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, float | list | dict)]
    )


def _are_identical(left: pa.Table, right: pa.Table) -> bool:
    """Check exact equality in Arrow, as a fast path for large results that are slow to convert to Python objects."""
    if left.column_names != right.column_names:
        return False
    left, right = (table.sort_by(left.column_names[0]) for table in (left, right))
    return all(
        left_col.cast(right_col.type).equals(right_col)
        for left_col, right_col in zip(left.columns, right.columns)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | pa.Table | Iterable[dict]
) -> None:
    """Assert that both inputs have the same rows and column order, ignoring row order."""
    sides = [
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    if all(isinstance(side, pa.Table) for side in sides) and _are_identical(*sides):
        return
    left, right = (
        sorted(
            collect_rows(side) if isinstance(side, pa.Table) else side,
            key=_exact_match_key,
        )
        for side in sides
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for row, expected_row in zip(left, right):
        assert _is_close(
            row, expected_row
        ), f"{str(row)[:600]}\ninstead of\n{str(expected_row)[:600]}"
