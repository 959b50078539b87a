"""Change detection and history for accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carryover.accounts.versions import (
    VERSION_ORDER,
    get_export_versions,
    get_follow_up_versions,
)
from carryover.operators.crowding import KeySkew
from carryover.operators.filters import keep_present
from carryover.operators.joins import lookup
from carryover.operators.ordering import (
    last_per_key,
    with_running_aggregates,
    with_previous_row,
)
from carryover.operators.reshape import aggregate
from carryover.plans.cleaning import strip_apostrophes
from carryover.runtime.scratch import materialize
from carryover.schema import EXPORT_COLUMNS

TRACKED_COLUMNS = ("status", "account_type", "debit_limit", "city")


def export_changes(export: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the fields that differ between each account's latest exported and latest follow-up versions.

    Raw values are compared, apart from apostrophes and missing-value markers. `is_stale` flags a
    follow-up version that is older than the exported one.
    """

    def pack_versions(versions: DataFrame, side: str) -> DataFrame:
        return keep_present(versions, "code").selectExpr(
            "code",
            f"struct({', '.join(VERSION_ORDER)}) AS {side}_place",
            f"array({', '.join(EXPORT_COLUMNS)}) AS {side}",
        )

    old = pack_versions(get_export_versions(export, strip_apostrophes), "old")
    new = pack_versions(get_follow_up_versions(lines, strip_apostrophes), "new")
    new = materialize(last_per_key(new, ["code"], ["new_place"]))
    matched_old = lookup(old, new.select("code"), ["code"], "left_semi")
    changed_pairs = (
        last_per_key(matched_old, ["code"], ["old_place"])
        .join(new, "code")
        .filter("old <> new")
    )
    field_pairs = changed_pairs.selectExpr(
        "code",
        f"inline(arrays_zip(array{EXPORT_COLUMNS!r}, old, new)) AS (field, old_value, new_value)",
        "new_place < old_place AS is_stale",
    )
    return field_pairs.filter("NOT old_value <=> new_value")


def account_history(
    export: DataFrame,
    lines: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history of each account's tracked columns, with no gaps or overlaps.

    Versions are ordered by change time rather than arrival time. Versions without a timestamp are
    dropped, and only the last of several with the same timestamp is kept.
    """
    columns = ("code", *VERSION_ORDER, f"struct({', '.join(tracked_columns)}) AS cells")
    versions = (
        get_export_versions(export)
        .selectExpr(*columns)
        .union(get_follow_up_versions(lines).selectExpr(*columns))
    )
    timestamped = versions.filter("code IS NOT NULL AND changed IS NOT NULL")
    deduplicated = materialize(
        last_per_key(timestamped, ["code", "changed"], ["source", "position"]).drop(
            "source", "position"
        )
    )
    numbered = KeySkew.measure(deduplicated, ["code"]).apart(
        ["code"], _add_period_counts, deduplicated
    )
    # A version that starts a period also closes the previous one, so emit a row for each.
    period_rows = numbered.selectExpr(
        "*",
        "explode(if(starts = 1 AND started > 0, array(true, false), array(true))) AS belongs",
    ).withColumn("period_no", expr("int(started + if(belongs, starts, 0))"))
    periods = aggregate(
        period_rows,
        ["code", "period_no"],
        valid_from="min(changed)",
        valid_to="max(changed) FILTER (WHERE NOT belongs)",
        cells="min_by(cells, changed)",
        n_versions="count_if(belongs)",
    )
    return periods.selectExpr(
        "code", "period_no", "valid_from", "valid_to", "cells.*", "n_versions"
    )


def _add_period_counts(versions: DataFrame, crowding: KeySkew) -> DataFrame:
    """Add `starts` (1 if the version starts a period) and `started` (the account's count of earlier starts)."""
    with_previous = with_previous_row(
        versions, ["code"], ["changed"], ["cells"], crowding
    )
    flagged = with_previous.selectExpr(
        "code", "changed", "cells", "int(NOT cells <=> previous.cells) AS starts"
    )
    return with_running_aggregates(
        flagged, ["code"], ["changed"], crowding, sums={"started": col("starts")}
    )
