"""Predefined queries that show the inputs in a data directory as the migration reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.dataset import Dataset
from carryover.runtime.scratch import new_scratch_path
from carryover.schema import EXPORT_COLUMNS
from carryover.sources.target import summarize_tables


def scan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export row, with its 36 columns named by position and missing-value markers as null."""
    return Dataset(spark, data_dir).export.selectExpr("src_row", *EXPORT_COLUMNS)


def scan_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and maximum id of each of the 14 target tables before the load."""
    return summarize_tables(Dataset(spark, data_dir).target.open()).selectExpr(
        "table_name", "n_rows", "max_id"
    )
