"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substring, when

from carryover.functions.text import is_full_match

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_leading_date(col_name: str) -> Column:
    """Parse a leading `yyyy-MM-dd` date, returning null if it is missing or invalid."""
    date_prefix = substring(col_name, 1, 10)
    return when(is_full_match(date_prefix, _DATE_PATTERN), date_prefix.try_cast("date"))


def parse_strict_timestamp(col_name: str) -> Column:
    """Parse a timestamp, returning null unless the entire value is a valid `yyyy-MM-dd HH:mm:ss`."""
    return when(
        is_full_match(col_name, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        col(col_name).try_cast("timestamp_ntz"),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, discarding any time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")
