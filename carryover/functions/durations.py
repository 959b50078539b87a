"""Parsing of prepaid durations, given as whole minutes (`90`) or in clock format (`1h30m15s`)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace, when

from carryover.functions.text import is_full_match

_MINUTES_PATTERN = "-?[0-9]+"
# Time-of-day ranges: hours up to 23, minutes up to 59 and seconds up to 61. Each component is optional.
_CLOCK_PATTERN = (
    "(?=[0-9])((2[0-3]|[01]?[0-9])h)?([0-5]?[0-9]m)?((6[01]|[0-5]?[0-9])s)?"
)
_UNBOUNDED_DURATION_PATTERN = "(?=[0-9])([0-9]{1,6}h)?([0-9]{1,6}m)?([0-9]{1,6}s)?"
_COLON_DURATION_PATTERN = r"\A([0-9]+):([0-9]+):([0-9]+)\z"


def classify_duration_format(col_name: str) -> Column:
    """Classify the format as 'minutes', 'clock' or 'other'. Values in 'other' are credited as 0 hours."""
    return (
        when(is_full_match(col_name, _MINUTES_PATTERN), "minutes")
        .when(is_full_match(col_name, _CLOCK_PATTERN), "clock")
        .otherwise("other")
    )


def parse_hours(col_name: str) -> Column:
    """Parse a duration into the hours the migration credits, returning 0 if it is missing or malformed."""
    return (
        when(
            is_full_match(col_name, _MINUTES_PATTERN),
            col(col_name).cast("double") / 60 + 0.0,
        )
        .when(is_full_match(col_name, _CLOCK_PATTERN), _units_to_hours(col_name))
        .otherwise(0.0)
    )


def normalize_duration(col_name: str) -> Column:
    """Normalise duration variants such as `1H 30min` or `01:30:00` to the [Nh][Nm][Ns] format."""
    return regexp_replace(
        expr(f"replace(translate({col_name}, 'HMINS ', 'hmins'), 'min', 'm')"),
        _COLON_DURATION_PATTERN,
        "$1h$2m$3s",
    )


def parse_unbounded_hours(col_name: str) -> Column:
    """Parse [Nh][Nm][Ns] into hours without time-of-day limits, so `30h` is valid. Return null if malformed."""
    return when(
        is_full_match(col_name, _UNBOUNDED_DURATION_PATTERN), _units_to_hours(col_name)
    )


def _units_to_hours(col_name: str) -> Column:
    """Convert an already validated [Nh][Nm][Ns] string to hours."""
    component_exprs, remainder_expr = [], col_name
    for unit in "hms":
        component_exprs.append(
            f"if(contains({col_name}, '{unit}'), int(substring_index({remainder_expr}, '{unit}', 1)), 0)"
        )
        remainder_expr = f"substring_index({remainder_expr}, '{unit}', -1)"
    return expr("({} + {} / 60) + ({} / 60) / 60".format(*component_exprs))
