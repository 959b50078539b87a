"""Extract account versions. Each customer row with an account `code` is one version of that account."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carryover.functions.dates import parse_strict_timestamp
from carryover.plans.cleaning import clean_cells, keep_customers
from carryover.sources.csv_files import judge_lines, parse_lines

# Sort key, oldest first. Null change timestamps sort first, and 'export' sorts before 'follow_up'.
VERSION_ORDER = ["changed", "source", "position"]

CleaningFn = Callable[[DataFrame], DataFrame]


def get_export_versions(
    export: DataFrame, clean_fn: CleaningFn = clean_cells
) -> DataFrame:
    """Return the customer rows of a scanned export with the `VERSION_ORDER` columns added."""
    return _add_version_columns(clean_fn(keep_customers(export)), "export", "src_row")


def get_follow_up_versions(
    lines: DataFrame, clean_fn: CleaningFn = clean_cells
) -> DataFrame:
    """Return the customer rows of valid follow-up lines with the `VERSION_ORDER` columns added.

    Supports streaming DataFrames. A redelivered line produces a duplicate version. Downstream version
    selection makes that harmless, so deduplication is skipped here to avoid a shuffle.
    """
    return _add_version_columns(
        clean_fn(keep_customers(parse_lines(judge_lines(lines)))),
        "follow_up",
        "line_id",
    )


def _add_version_columns(
    customers: DataFrame, source: str, position_column: str
) -> DataFrame:
    return customers.withColumns(
        {
            "source": lit(source),
            "position": col(position_column),
            "changed": parse_strict_timestamp("changed_at"),
        }
    )
