"""Audit columns recording who wrote a new row and when."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from carryover.functions.dates import timestamp_ntz_literal

# User id that the migration records in audit columns.
MIGRATION_USER_ID = 1


def stamp_audit(df: DataFrame, run_time: datetime, changed: bool = True) -> DataFrame:
    """Add the created-by/at audit columns, and the updated-by/at columns, which are null unless `changed` is set."""
    user_id = lit(MIGRATION_USER_ID)
    timestamp = timestamp_ntz_literal(run_time)
    return df.withColumns(
        {
            "idinc": user_id,
            "dhinc": timestamp,
            "idalt": user_id if changed else lit(None).cast("int"),
            "dhalt": timestamp if changed else lit(None).cast("timestamp_ntz"),
        }
    )
