"""Expressions for monetary amounts. Arithmetic uses doubles to match the target's storage type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, rint, when

from carryover.functions.text import is_full_match

_AMOUNT_PATTERN = r"-?[0-9]{1,12}(\.[0-9]+)?"


def parse_amount(col_name: str) -> Column:
    """Parse an amount such as `12.50`, returning null if it is missing or malformed."""
    return when(is_full_match(col_name, _AMOUNT_PATTERN), col(col_name).cast("double"))


def parse_amount_or_zero(col_name: str) -> Column:
    """Like `parse_amount`, but return 0 for a missing value. Malformed values still return null."""
    return when(isnull(col_name), 0.0).otherwise(parse_amount(col_name))


def is_malformed_amount(col_name: str) -> Column:
    """Check for a non-null value that isn't a valid amount, such as `12,50` or `R$ 5.00`."""
    return isnotnull(col_name) & ~is_full_match(col_name, _AMOUNT_PATTERN)


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents as a double, rounding half to even."""
    return rint(amount * 100)


def round_money(amount: Column) -> Column:
    """Round to cents using the scaled floating-point value, so 1.015 gives 1.01 where `bround` gives 1.02.

    Adding 0.0 normalises -0.0 to 0.0.
    """
    return to_cents(amount) / 100 + 0.0


def sum_money(amount: Column) -> Column:
    """Sum rounded amounts as whole cents, so that the total doesn't depend on partitioning."""
    return F.sum(to_cents(amount)) / 100


def sum_positive(amount: Column) -> Column:
    """Sum the positive amounts, returning 0 if there are none."""
    return coalesce(sum_money(when(amount > 0, amount)), lit(0.0))
