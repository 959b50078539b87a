"""String expressions for names, usernames and other text columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    substr,
    substring_index,
    translate,
    when,
)

# Matches leading or trailing Unicode whitespace and the four ASCII separator control characters.
_PADDING_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|(?<![\s\x1c-\x1f])[\s\x1c-\x1f]++\z"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this doesn't allow a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def strip_whitespace(col_name: str) -> Column:
    """Strip leading and trailing whitespace, including the tabs and non-breaking spaces that `trim` leaves."""
    # Fast path: most values start and end with visible ASCII characters and can skip the regex.
    has_visible_ends = expr(
        f"ascii({col_name}) BETWEEN 33 AND 126 AND ascii(right({col_name}, 1)) BETWEEN 33 AND 126"
    )
    return when(has_visible_ends, col(col_name)).otherwise(
        regexp_replace(col_name, _PADDING_PATTERN, "")
    )


def before_first_space(text: Column | str) -> Column:
    """Return the substring before the first space, or the entire string if there is no space."""
    return substring_index(text, " ", 1)


def after_first_space(text: Column | str) -> Column:
    """Return the substring after the first space, or an empty string if there is no space."""
    return substr(text, length(before_first_space(text)) + 2)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # Fast path: `lower` is much faster than `translate` and equivalent for ASCII-only strings.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(text, "[^0-9]+", "")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
