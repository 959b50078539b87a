"""Read exports stored as Parquet tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carryover.errors import SchemaMismatchError
from carryover.operators.ordering import assign_ids
from carryover.operators.reshape import quoted
from carryover.schema import (
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    MISSING_MARKERS,
    PROVENANCE_COLUMNS,
)
from carryover.sources.parquet import read_stored_schema


def scan_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export as named string columns, replacing missing-value markers with null."""
    return nullify_missing_values(read_export(spark, path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw Parquet export into `EXPORT_SCHEMA`, with every data column as a string.

    All columns except `src_row`, `src_file` and `received_at` are data columns and are mapped by
    position. If `src_row` is missing, rows are numbered by file name, then by position within the file.
    """
    stored_schema = read_stored_schema(spark, path)
    data_columns = [
        column for column in stored_schema.names if column not in PROVENANCE_COLUMNS
    ]
    if len(data_columns) != len(EXPORT_COLUMNS):
        raise SchemaMismatchError(
            f"An export needs exactly {len(EXPORT_COLUMNS)} cell columns, but {path} has {len(data_columns)}"
        )

    if stored_schema == EXPORT_SCHEMA:
        return spark.read.schema(EXPORT_SCHEMA).parquet(path)
    return _conform(spark.read.schema(stored_schema).parquet(path), data_columns)


def nullify_missing_values(export_df: DataFrame) -> DataFrame:
    """Replace values that are empty or exactly match a missing-value marker, such as `N/A`, with null."""
    return map_cells(
        export_df, lambda column: f"if({column} IN {MISSING_MARKERS!r}, NULL, {column})"
    )


def map_cells(export_df: DataFrame, build_expr: Callable[[str], str]) -> DataFrame:
    """Apply a SQL expression to each data column in a single projection."""
    return export_df.selectExpr(
        *(
            f"{build_expr(column)} AS {column}" if column in EXPORT_COLUMNS else column
            for column in export_df.columns
        )
    )


def _conform(raw_df: DataFrame, data_columns: list[str]) -> DataFrame:
    """Rename and cast an export's columns to match `EXPORT_SCHEMA`."""
    source_exprs = {
        "src_row": "_metadata.row_index",
        "src_file": "_metadata.file_name",
        "received_at": "NULL",
    }
    source_exprs |= {
        column: column for column in PROVENANCE_COLUMNS if column in raw_df.columns
    }
    source_exprs |= {
        name: quoted(column) for name, column in zip(EXPORT_COLUMNS, data_columns)
    }
    cast_exprs = [
        f"CAST({source_exprs[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in EXPORT_SCHEMA
    ]
    if "src_row" in raw_df.columns:
        return raw_df.selectExpr(*cast_exprs)
    df_with_path = raw_df.selectExpr(*cast_exprs, "_metadata.file_path AS path")
    return assign_ids(df_with_path, ["path", "src_row"], "src_row").drop("path")
