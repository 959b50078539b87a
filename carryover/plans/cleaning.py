"""Clean spreadsheet rows into customer records. Every step is a filter or projection, so all support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    lit,
    startswith,
    substring,
    upper,
)

from carryover.functions.dates import parse_leading_date
from carryover.functions.text import (
    after_first_space,
    before_first_space,
    strip_whitespace,
)
from carryover.operators.filters import drop_header_rows, fill_defaults, keep_present
from carryover.sources.export import map_cells

# Value of the username column in a header row.
HEADER_LABEL = "Username"
# The account type that means free access.
FREE_ACCESS = "Acesso Grátis"
# Default values for missing locations. They are loaded into the target as real locations.
PLACE_DEFAULTS = {"state": "UF", "city": "Cidade", "neighbourhood": "Bairro"}
# Maximum lengths of the target columns, in characters.
FIRST_NAME_LENGTH = 20
LAST_NAME_LENGTH = 50
GUARDIAN_LENGTH = 50


def clean_export(export: DataFrame) -> DataFrame:
    """Return the cleaned customer rows of a scanned export, without deduplicating them."""
    return clean_cells(keep_customers(export))


def keep_customers(export: DataFrame) -> DataFrame:
    """Drop header rows and rows without a username (titles, totals and blank rows).

    A real customer called `Username2` is dropped too; `audits.validation` lists such rows.
    """
    return drop_header_rows(keep_present(export, "username"), "username", HEADER_LABEL)


def is_customer_row() -> Column:
    """Return a predicate for the scanned rows that `keep_customers` would keep."""
    return isnotnull("username") & ~startswith("username", lit(HEADER_LABEL))


def clean_cells(rows: DataFrame) -> DataFrame:
    """Clean the cells, and add `first_name`, `last_name`, `guardian` and the birth date."""
    return (
        rows.transform(strip_apostrophes)
        .transform(normalize_username)
        .transform(split_name)
        .transform(fill_defaults, PLACE_DEFAULTS)
        .transform(normalize_state)
        .transform(pick_guardian)
        .transform(normalize_birth_date)
    )


def strip_apostrophes(rows: DataFrame) -> DataFrame:
    """Remove apostrophes from all cells. A cell containing only apostrophes becomes '', not null."""
    return map_cells(rows, lambda cell: f"replace({cell}, chr(39))")


def normalize_username(rows: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from the username."""
    return rows.withColumn("username", strip_whitespace("username"))


def split_name(rows: DataFrame, column: str = "name") -> DataFrame:
    """Split the name at its first space, without trimming, and truncate both parts to the target lengths."""
    name = coalesce(column, lit(""))
    return rows.withColumns(
        {
            "first_name": substring(before_first_space(name), 1, FIRST_NAME_LENGTH),
            "last_name": substring(after_first_space(name), 1, LAST_NAME_LENGTH),
        }
    )


def normalize_state(rows: DataFrame) -> DataFrame:
    """Uppercase the state. Cities and neighbourhoods keep their original case."""
    return rows.withColumn("state", upper("state"))


def pick_guardian(rows: DataFrame) -> DataFrame:
    """Set `guardian` to the mother's name if `father` is non-empty, and to '' otherwise."""
    mother_sql = f"left(coalesce(mother, ''), {GUARDIAN_LENGTH})"
    return rows.withColumn("guardian", expr(f"if(father <> '', {mother_sql}, '')"))


def normalize_birth_date(rows: DataFrame) -> DataFrame:
    """Parse `birth_date`, ignoring any time of day, and format it as `birth_text` (yyyy.MM.dd)."""
    parsed = rows.withColumn("birth_date", parse_leading_date("birth_raw"))
    return parsed.withColumn(
        "birth_text", expr("replace(string(birth_date), '-', '.')")
    )
