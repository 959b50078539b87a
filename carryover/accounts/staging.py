"""Maintain a staging table of each account's latest version by upserting follow-up exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carryover.accounts.versions import (
    VERSION_ORDER,
    get_export_versions,
    get_follow_up_versions,
)
from carryover.errors import DeliveryError
from carryover.operators.filters import keep_present
from carryover.operators.ordering import last_per_key
from carryover.plans.valuation import value_credits
from carryover.runtime.threads import run_concurrently
from carryover.sources.csv_files import judge_lines
from carryover.sources.snapshot import SnapshotDraft, Snapshot, publish_snapshot

_ACCOUNT_COLUMNS = ("code", "source", "position", "changed", "username", "balance")


def stage_accounts(export: DataFrame, folder: str, rate: float) -> Snapshot:
    """Write a scanned export's accounts to `accounts`, and customers without a code to `quarantine`."""
    versions = get_export_versions(export)
    accounts = _get_latest_versions(versions, rate).selectExpr("*", "'kept' AS action")
    return publish_snapshot(
        {"accounts": accounts, "quarantine": _get_missing_code_records(versions)},
        folder,
    )


def merge_follow_ups(lines: DataFrame, folder: str, rate: float) -> Snapshot:
    """Upsert follow-up lines into the staged accounts, writing only the accounts that change.

    A version replaces the stored one only if it is newer, so late, duplicate and out-of-order lines
    are safe. `action` records whether an account was 'kept' from the export, 'updated' or 'inserted'.
    """
    draft = SnapshotDraft(lines.sparkSession, folder)
    stored = draft.previous("accounts")
    if stored is None:
        raise DeliveryError(f"No accounts have been staged in {folder}")

    versions = get_follow_up_versions(lines)
    sort_key = f"struct({', '.join(VERSION_ORDER)})"
    upserts = (
        _get_latest_versions(versions, rate)
        .join(
            stored.selectExpr("code", f"{sort_key} AS stored_place", "action"),
            "code",
            "left",
        )
        .filter(f"stored_place IS NULL OR {sort_key} > stored_place")
        .selectExpr(
            *_ACCOUNT_COLUMNS,
            "if(action IN ('kept', 'updated'), 'updated', 'inserted') AS action",
        )
    )
    rejected = _get_missing_code_records(versions).unionByName(
        _get_invalid_lines(lines)
    )
    run_concurrently(
        lines.sparkSession,
        lambda: draft.upsert("accounts", upserts, ["code"]),
        lambda: draft.upsert("quarantine", rejected.distinct(), ["source", "position"]),
    )
    return draft.commit()


def _get_latest_versions(versions: DataFrame, rate: float) -> DataFrame:
    valued = value_credits(keep_present(versions, "code"), rate)
    return last_per_key(valued.selectExpr(*_ACCOUNT_COLUMNS), ["code"], VERSION_ORDER)


def _get_missing_code_records(versions: DataFrame) -> DataFrame:
    return versions.filter("code IS NULL").selectExpr(
        "source", "position", "src_file", "'no_code' AS reason", "username AS detail"
    )


def _get_invalid_lines(lines: DataFrame) -> DataFrame:
    return (
        judge_lines(lines)
        .filter("verdict <> 'sound'")
        .selectExpr(
            "'follow_up' AS source",
            "line_id AS position",
            "src_file",
            "verdict AS reason",
            "raw_line AS detail",
        )
    )
