"""Helpers for aggregating, unioning and unpivoting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def quoted(column: str) -> str:
    """Backtick-quote a column name so that Spark reads it literally, including dots and spaces."""
    return "`" + column.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Alias each Column or SQL expression to its key, for use in `select`, `agg` or `struct`."""
    return [
        expr(f"{value} AS {name}") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def aggregate(
    df: DataFrame, keys: Sequence[str], /, **aggregations: Column | str
) -> DataFrame:
    """Group by `keys` and compute the named aggregations."""
    return df.groupBy(*keys).agg(*alias_columns(aggregations))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns, in any order."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_missing_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def append_rows(existing: DataFrame, *additions: DataFrame) -> DataFrame:
    """Append rows to `existing` and keep its columns, like an INSERT.

    Columns missing from an addition are filled with null, and extra columns are dropped.
    """
    return union_with_missing_columns([existing, *additions]).select(
        *map(quoted, existing.columns)
    )


def unpivot_typed(
    df: DataFrame,
    id_columns: Sequence[str],
    codes: Mapping[str, int | str],
    code_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot the columns in `codes` to one row per non-null value, tagged with the source column's code."""
    stack_args = ", ".join(f"{code!r}, {column}" for column, code in codes.items())
    stacked = df.selectExpr(
        *id_columns,
        f"stack({len(codes)}, {stack_args}) AS ({code_column}, {value_column})",
    )
    return stacked.filter(f"{value_column} IS NOT NULL")


def unpivot_cells(
    df: DataFrame, id_columns: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Unpivot `columns` to one (`field`, `cell`) row per non-null value."""
    return unpivot_typed(
        df, id_columns, {column: column for column in columns}, "field", "cell"
    )
