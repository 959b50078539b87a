"""Row filters and default values for nulls."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    isnotnull,
    isnull,
    lit,
    startswith,
)


def keep_present(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is not null. Empty strings are kept."""
    return df.filter(isnotnull(column))


def drop_header_rows(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Drop rows where `column` starts with `prefix`. Matching is case-sensitive and does not trim whitespace."""
    return df.filter(isnull(column) | ~startswith(column, lit(prefix)))


def keep_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is positive. NaN is excluded explicitly, as Spark orders it above every number."""
    return df.filter((col(column) > 0) & ~isnan(column))


def filter_value(
    df: DataFrame, column: str, value: Any, negate: bool = False
) -> DataFrame:
    """Keep rows where `column` equals `value` (null-safe). With `negate`, keep all other rows, including nulls."""
    is_equal = col(column).eqNullSafe(value)
    return df.filter(~is_equal if negate else is_equal)


def fill_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls in each column of `defaults` with its default value."""
    return df.withColumns(
        {column: coalesce(column, lit(value)) for column, value in defaults.items()}
    )
