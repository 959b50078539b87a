"""Streaming jobs for follow-up lines, which may arrive late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carryover.accounts.versions import get_follow_up_versions
from carryover.operators.filters import keep_present
from carryover.operators.ordering import last_per_key
from carryover.plans.cleaning import clean_export
from carryover.plans.valuation import value_credits
from carryover.runtime.scratch import materialize
from carryover.runtime.threads import run_concurrently
from carryover.schema import NAME_COLUMNS
from carryover.sources.csv_files import judge_lines, parse_lines
from carryover.sources.snapshot import SnapshotDraft
from carryover.streaming.sink import (
    StreamOptions,
    start_snapshot_sink,
    start_upsert_sink,
)


def ingest_lines(
    lines: DataFrame, folder: str, rate: float, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Deduplicate lines, then append cleaned, valued customers to `staging` and invalid lines to `quarantine`.

    A line may be redelivered at any time, so there is no watermark. Only line ids are kept in state.
    """

    def write_batch(batch: DataFrame, draft: SnapshotDraft) -> None:
        validated = materialize(judge_lines(batch))
        customers = value_credits(clean_export(parse_lines(validated)), rate)
        staged = customers.selectExpr(
            "line_id",
            "src_file",
            "received_at",
            "code",
            "username",
            *NAME_COLUMNS,
            "balance",
            "courtesy",
        )
        run_concurrently(
            batch.sparkSession,
            lambda: draft.append("staging", staged),
            lambda: draft.append("quarantine", validated.filter("verdict <> 'sound'")),
        )

    return start_snapshot_sink(
        lines.dropDuplicates(["line_id"]), folder, write_batch, options=options
    )


def upsert_accounts(
    lines: DataFrame, folder: str, rate: float, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert the latest version of each code into `accounts`. Stale and duplicate versions have no effect."""
    versions = value_credits(keep_present(get_follow_up_versions(lines), "code"), rate)
    accounts = versions.selectExpr(
        "code", "line_id", "changed", "username", "status", "balance", "courtesy"
    )
    latest = last_per_key(accounts, ["code"], ["changed", "line_id"])
    return start_upsert_sink(latest, folder, "accounts", ["code"], options)
