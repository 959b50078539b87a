"""Normalisation and validation of tax IDs, phone numbers and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, trim, when

from carryover.functions.text import ascii_lower, is_full_match

TAX_ID_LENGTH = 12

_EMAIL_PATTERN = r"[a-z0-9._%+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++"


def normalize_email(email: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return ascii_lower(trim(email))


def is_valid_email(email: Column | str) -> Column:
    """Check whether a normalised email address is syntactically valid."""
    return is_full_match(email, _EMAIL_PATTERN)


def is_valid_phone(digits: Column | str) -> Column:
    """Check whether the number has 8 to 15 digits that are not all the same."""
    return F.length(digits).between(8, 15) & ~_is_repeated_digit(digits)


def validate_tax_id(digits: str, length: int = TAX_ID_LENGTH) -> Column:
    """Classify a digits-only tax ID as 'bad_length', 'placeholder', 'bad_check' or 'valid'."""
    return (
        when(F.length(digits) != length, "bad_length")
        .when(_is_repeated_digit(digits), "placeholder")
        .when(
            _is_check_digit_valid(digits, length - 1)
            & _is_check_digit_valid(digits, length),
            "valid",
        )
        .when(isnotnull(digits), "bad_check")
    )


def _is_repeated_digit(digits: Column | str) -> Column:
    return is_full_match(digits, r"([0-9])\1*+")


def _is_check_digit_valid(digits: str, position: int) -> Column:
    """Verify the mod-11 check digit at `position`. Preceding digits are weighted 2, 3, 4, ... from the right."""

    def digit_expr(index: int) -> str:
        return f"(ascii(substring({digits}, {index}, 1)) - ascii('0'))"

    weighted_sum = " + ".join(
        f"{digit_expr(index)} * {position + 1 - index}" for index in range(1, position)
    )
    return expr(f"10 * ({weighted_sum}) % 11 % 10 = {digit_expr(position)}")
