"""Pre-load validation and profiling of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct

from carryover.functions.durations import classify_duration_format
from carryover.functions.money import is_malformed_amount
from carryover.operators.patterns import has_wildcard
from carryover.operators.reshape import aggregate
from carryover.plans.cleaning import HEADER_LABEL, clean_cells, is_customer_row
from carryover.schema import AMOUNT_COLUMNS, DURATION_COLUMNS, EXPORT_COLUMNS
from carryover.sources.csv_files import judge_lines
from carryover.sources.export import nullify_missing_values


def validate_export(raw_export: DataFrame) -> DataFrame:
    """Return a (src_row, field, issue, cell) row for each value that would be dropped or misparsed.

    Checks run in a single scan on the values as the migration sees them, but report the raw values.
    """
    cleaned_checks = [
        ("username", "blank_username", expr("username = ''")),
        ("name", "no_first_name", expr("first_name = ''")),
        *((field, "wildcard", has_wildcard(field)) for field in ("name", "username")),
        *(
            (field, "bad_amount", is_malformed_amount(field))
            for field in AMOUNT_COLUMNS
        ),
        *(
            (
                field,
                "bad_duration",
                isnotnull(field) & (classify_duration_format(field) == "other"),
            )
            for field in DURATION_COLUMNS
        ),
        (
            "birth_raw",
            "bad_date",
            expr("birth_raw NOT IN ('', '0') AND birth_date IS NULL"),
        ),
    ]
    checks = [
        (
            "username",
            "no_username",
            expr("scanned_username IS NULL AND code IS NOT NULL"),
        ),
        ("username", "header_like", expr(f"scanned_username LIKE '{HEADER_LABEL}_%'")),
        *(
            (field, issue, col("is_customer") & condition)
            for field, issue, condition in cleaned_checks
        ),
    ]
    raw_values = struct(*sorted({field for field, _, _ in checks}))
    scanned = nullify_missing_values(raw_export.withColumn("written", raw_values))
    cleaned = clean_cells(
        scanned.withColumns(
            {"scanned_username": col("username"), "is_customer": is_customer_row()}
        )
    )
    flagged = cleaned.select(
        "src_row",
        "written",
        *(condition.alias(f"found{i}") for i, (_, _, condition) in enumerate(checks)),
    )
    stack_args = ", ".join(
        f"'{field}', '{issue}', written.{field}, found{i}"
        for i, (field, issue, _) in enumerate(checks)
    )
    unpivoted = flagged.selectExpr(
        "src_row", f"stack({len(checks)}, {stack_args}) AS (field, issue, cell, found)"
    )
    return unpivoted.filter("found").drop("found")


def validate_csv_files(lines: DataFrame) -> DataFrame:
    """Accept or reject each file by validating its lines. Redelivered lines are deduplicated."""
    distinct_lines = aggregate(
        judge_lines(lines), ["src_file", "line_id", "verdict"], n_copies="count(*)"
    )
    return aggregate(
        distinct_lines,
        ["src_file"],
        n_delivered="sum(n_copies)",
        n_lines="count(*)",
        n_sound="count_if(verdict = 'sound')",
        n_wrong_width="count_if(verdict = 'wrong_width')",
        n_malformed="count_if(verdict = 'malformed')",
        first_bad_line="min(line_id) FILTER (WHERE verdict <> 'sound')",
        accepted="bool_and(verdict = 'sound')",
    )


def profile_export(export: DataFrame) -> DataFrame:
    """Profile each data column of a scanned export: completeness, cardinality, max length and most frequent value."""
    cells = export.selectExpr(
        f"posexplode(array({', '.join(EXPORT_COLUMNS)})) AS (index, cell)"
    )
    frequencies = aggregate(cells, ["index", "cell"], n="count(*)")
    # Add a zero-count row per column so that an empty export still yields all 36 profile rows.
    zero_counts = export.sparkSession.range(0, len(EXPORT_COLUMNS), 1, 1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    profile = aggregate(
        frequencies.union(zero_counts),
        ["index"],
        n_missing="sum(if(cell IS NULL, n, 0))",
        n_present="sum(if(cell IS NULL, 0, n))",
        n_distinct="count(cell)",
        max_length="max(length(cell))",
        top_value="min(if(cell IS NULL, NULL, struct(-n, cell))).cell",
        top_count="max(if(cell IS NULL, 0, n))",
    )
    column_name_expr = f"array{EXPORT_COLUMNS!r}[index] AS column_name"
    return profile.selectExpr(column_name_expr, "index + 1 AS position", "*").drop(
        "index"
    )
