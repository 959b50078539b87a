"""Parameters for a single load."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from datetime import datetime

_RATE_PATTERN = re.compile(r"[-+]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)")


def parse_rate(rate: str | float) -> float:
    """Parse an hourly rate given as a number or as a string with a decimal comma or point."""
    if isinstance(rate, str):
        value = (
            float(rate.replace(",", "."))
            if _RATE_PATTERN.fullmatch(rate.strip())
            else math.nan
        )
    else:
        value = float(rate)
    if not math.isfinite(value):
        raise ValueError(
            f"The hourly rate must be a number such as 2.5 or 2,5, not {rate!r}"
        )
    return value


@dataclass(frozen=True)
class Load:
    """The hourly rate for prepaid time and the timestamp written to every new row.

    The timestamp is passed in rather than read from the system clock, so reruns are deterministic.
    """

    rate: float
    run_time: datetime


# Load parameters used by each package's predefined queries.
STANDARD_LOAD = Load(rate=2.5, run_time=datetime(2024, 1, 1))
