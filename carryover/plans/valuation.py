"""Convert prepaid time into monetary credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from carryover.errors import RejectedInputError
from carryover.functions.durations import classify_duration_format, parse_hours
from carryover.functions.money import (
    parse_amount_or_zero,
    is_malformed_amount,
    round_money,
)
from carryover.operators.reshape import unpivot_cells
from carryover.schema import AMOUNT_COLUMNS, DURATION_COLUMNS


def value_credits(customers: DataFrame, rate: float, strict: bool = False) -> DataFrame:
    """Add each customer's opening `balance` and `courtesy` credit at the given hourly rate.

    An unparseable amount yields a null balance, or fails the job if `strict` is set.
    """
    if strict:
        require_parseable_amounts(customers)
    return (
        parse_credits(customers)
        .transform(opening_balance, rate)
        .transform(courtesy_credit, rate)
    )


def parse_credits(customers: DataFrame) -> DataFrame:
    """Parse the raw credit columns into numeric `time_hours`, `promo_hours`, `prepaid` and `owed`."""
    return customers.withColumns(
        {
            "time_hours": parse_hours("time_credit"),
            "promo_hours": parse_hours("promo_credit"),
            "prepaid": parse_amount_or_zero("money_credit"),
            "owed": parse_amount_or_zero("debit"),
        }
    )


def opening_balance(credits: DataFrame, rate: float | Column) -> DataFrame:
    """Add `balance`: prepaid hours times the rate, plus the prepaid amount, minus the amount owed."""
    return credits.withColumn(
        "balance",
        round_money((col("time_hours") * rate + col("prepaid")) - col("owed")),
    )


def courtesy_credit(credits: DataFrame, rate: float | Column) -> DataFrame:
    """Add `courtesy`: promotional hours times the rate."""
    return credits.withColumn("courtesy", round_money(col("promo_hours") * rate))


def duration_hours(customers: DataFrame) -> DataFrame:
    """Return one row per non-empty duration value, with its format (`form`) and parsed `hours`."""
    durations = unpivot_cells(customers, ["src_row"], DURATION_COLUMNS)
    return durations.withColumns(
        {"form": classify_duration_format("cell"), "hours": parse_hours("cell")}
    )


def unreadable_amounts(customers: DataFrame) -> DataFrame:
    """Return one row (src_row, username, field, cell) per amount that cannot be parsed as a number."""
    return unpivot_cells(customers, ["src_row", "username"], AMOUNT_COLUMNS).filter(
        is_malformed_amount("cell")
    )


def require_parseable_amounts(customers: DataFrame) -> None:
    """Raise `RejectedInputError` with one example if any amount cannot be parsed as a number."""
    if invalid_row := unreadable_amounts(customers).first():
        raise RejectedInputError(
            f"Row {invalid_row.src_row} has the unreadable {invalid_row.field} {invalid_row.cell!r}"
        )
