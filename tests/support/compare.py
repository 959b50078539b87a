"""Helpers for querying a data directory with DuckDB and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from carryover.statements import load_statement


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def run_named_sql(data_dir: str, name: str) -> list[dict]:
    """Run one of the library's SQL statements by name and return its rows."""
    return run_sql(data_dir, load_statement(name))


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.selectExpr(*(columns or "*")).collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], may_be_empty: bool = False
) -> None:
    """Assert that columns and rows match. Doubles are compared with a tolerance because summation order affects rounding."""
    assert (
        expected or may_be_empty
    ), "nothing is expected, so the comparison would prove nothing"
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    if actual and expected:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])}, expected {list(expected[0])}"
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_tables(
    actual: Mapping[str, DataFrame], expected: Mapping[str, list[dict]]
) -> None:
    assert any(expected.values())
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows, may_be_empty=True)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted and type(got) is type(wanted)


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
