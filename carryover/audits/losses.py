"""Report the money and data that the migration rules drop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, substring

from carryover.functions.durations import normalize_duration, parse_unbounded_hours
from carryover.functions.money import parse_amount, round_money
from carryover.functions.text import (
    after_first_space,
    before_first_space,
    empty_to_null,
)
from carryover.plans.cleaning import GUARDIAN_LENGTH
from carryover.plans.valuation import duration_hours

ADULT_AGE = 18


def lost_time_credit(customers: DataFrame, rate: float) -> DataFrame:
    """Return durations valued at zero because of their format, with the intended hours and value."""
    unrecognized = (
        duration_hours(customers)
        .filter("form = 'other'")
        .withColumn("tidy", normalize_duration("cell"))
    )
    parsed = unrecognized.select(
        "src_row", "field", "cell", parse_unbounded_hours("tidy").alias("lost_hours")
    )
    return parsed.withColumn("lost_value", round_money(col("lost_hours") * rate))


def dropped_debts(valued: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return net debts, which get no ledger entry, with each debtor's person ID."""
    debtors = valued.filter("balance < 0").select(
        "src_row",
        "username",
        expr("-balance AS debt"),
        parse_amount("debit_limit").alias("debit_limit"),
    )
    return debtors.join(resolved, "src_row").selectExpr(
        "src_row",
        "username",
        "idpessoa",
        "debt",
        "debit_limit",
        "debt > debit_limit AS over_limit",
    )


def lost_text(customers: DataFrame) -> DataFrame:
    """Return truncated names and parent names that are not migrated."""
    untruncated = customers.withColumns(
        {
            "whole_first": before_first_space("name"),
            "whole_last": after_first_space("name"),
        }
    )
    fields = untruncated.selectExpr(
        "src_row",
        """stack(4, 'first_name', whole_first, first_name, 'last_name', whole_last, last_name,
                    'mother', mother, guardian, 'father', father, '') AS (field, original, kept)""",
    )
    return fields.selectExpr("*", "length(original) - length(kept) AS n_lost").filter(
        "n_lost > 0"
    )


def minors_without_guardian(customers: DataFrame, run_date: date) -> DataFrame:
    """Return minors who would be loaded without a guardian, with any parent named in the export."""
    before_birthday_sql = f"month(birth_date) * 100 + day(birth_date) > {run_date.month * 100 + run_date.day}"
    parent = substring(
        coalesce(empty_to_null("mother"), empty_to_null("father")), 1, GUARDIAN_LENGTH
    )
    without_guardian = customers.filter("guardian = ''").select(
        "src_row",
        "username",
        "birth_date",
        expr(f"{run_date.year} - year(birth_date) - int({before_birthday_sql}) AS age"),
        parent.alias("parent_on_file"),
    )
    return without_guardian.filter(f"age >= 0 AND age < {ADULT_AGE}")
