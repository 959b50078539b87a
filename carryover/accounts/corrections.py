"""Correct a delivered ledger at cutover for shop activity that happened after the export.

Each account's balance should match its latest version and be posted once, to the account's owner. The
load may have posted one or more older versions, possibly to several clients. The ledger is append-only,
so each difference is posted as a new entry.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from carryover.accounts.versions import (
    VERSION_ORDER,
    get_export_versions,
    get_follow_up_versions,
)
from carryover.errors import DeliveryError
from carryover.functions.money import round_money, sum_money
from carryover.operators.filters import keep_present
from carryover.operators.joins import keep_members, bloom_prefilter
from carryover.operators.ordering import last_per_key
from carryover.operators.reshape import aggregate, append_rows, unpivot_typed
from carryover.plans.ledger import ledger_rows
from carryover.plans.migration import Migration
from carryover.plans.valuation import value_credits
from carryover.runtime.scratch import materialize, scratch_scope
from carryover.runtime.session import measured_broadcasts
from carryover.runtime.threads import run_concurrently
from carryover.schema import ENTRY_TYPES
from carryover.sources.csv_files import judge_lines
from carryover.sources.snapshot import SnapshotDraft, Snapshot

_BALANCE_KEY = ["code", "sitpopmov", "idcli"]


def build_account_reports(migration: Migration) -> dict[str, DataFrame]:
    """Build the auxiliary tables that `post_corrections` requires in a delivery.

    `account_owners` maps each account to the person ID of its first resolved customer.
    `account_money` holds the amount posted per account, entry type and client.
    """
    account_codes = keep_present(migration.customers, "code").select("src_row", "code")
    resolved = keep_present(migration.pools.resolved, "idpessoa").join(
        account_codes, "src_row"
    )
    return {
        "account_owners": aggregate(
            resolved, ["code"], idcli="min_by(idpessoa, src_row)"
        ),
        "account_money": aggregate(
            migration.entries.join(account_codes, "src_row"),
            _BALANCE_KEY,
            held=sum_money(col("valor")),
        ),
    }


def post_corrections(
    export: DataFrame, lines: DataFrame, folder: str, rate: float, run_time: datetime
) -> Snapshot:
    """Republish the delivery in `folder` with entries that adjust each account to its latest version.

    Versions come from the scanned export and all follow-up lines received so far. Debts count as 0,
    and unparseable balances are left uncorrected. The `corrections` table records each new entry, and
    `quarantined_follow_ups` holds the invalid lines. Idempotent: rerunning with the same lines posts nothing.
    """
    spark = export.sparkSession
    draft = SnapshotDraft(spark, folder)
    if draft.previous("account_money") is None:
        raise DeliveryError(f"{folder} holds no delivery that lists its accounts")
    delivery = draft.base

    with scratch_scope(spark), measured_broadcasts(spark):
        expected = materialize(
            _compute_expected_balances(export, lines, rate).join(
                delivery["account_owners"], "code"
            )
        )
        entries = ledger_rows(
            _compute_balance_differences(delivery["account_money"], expected),
            delivery["mov"],
            run_time,
            _BALANCE_KEY,
        )
        invalid_lines = judge_lines(lines).filter("verdict <> 'sound'").distinct()

        draft.keep(*delivery)
        run_concurrently(
            spark,
            lambda: draft.append(
                "mov",
                append_rows(
                    delivery["mov"].limit(0), entries.drop("code", "posted", "due")
                ),
            ),
            lambda: draft.append(
                "corrections",
                entries.select(*_BALANCE_KEY, "idmov", "posted", "due", "valor"),
            ),
            lambda: draft.upsert(
                "account_money",
                entries.selectExpr(*_BALANCE_KEY, "due AS held"),
                _BALANCE_KEY,
            ),
            lambda: draft.upsert("quarantined_follow_ups", invalid_lines, ["line_id"]),
        )
        return draft.commit(**delivery.properties)


def _compute_balance_differences(posted: DataFrame, expected: DataFrame) -> DataFrame:
    """Return balances where `posted` and `due` differ, with the difference in `valor`.

    Balances with no known expected amount are excluded. Most accounts have nothing due or already
    match, so that check only runs on the mismatches.
    """
    compared = posted.withColumnRenamed("held", "posted").join(
        expected.filter("due <> 0"), _BALANCE_KEY, "full"
    )
    compared = compared.fillna(0.0, ["posted", "due"]).withColumn(
        "valor", round_money(col("due") - col("posted"))
    )
    differences = materialize(compared.filter("valor <> 0"))
    join_keys = ["code", "sitpopmov"]
    return keep_members(
        differences, bloom_prefilter(expected, differences, join_keys), join_keys
    )


def _compute_expected_balances(
    export: DataFrame, lines: DataFrame, rate: float
) -> DataFrame:
    """Return the expected balances (code, sitpopmov, due) from each account's latest version."""
    columns = ("code", *VERSION_ORDER, *ENTRY_TYPES)
    exported, follow_ups = (
        value_credits(df, rate)
        for df in (get_export_versions(export), get_follow_up_versions(lines))
    )
    versions = keep_present(
        exported.select(*columns).union(follow_ups.select(*columns)), "code"
    )
    latest = last_per_key(versions, ["code"], VERSION_ORDER)
    amounts = unpivot_typed(latest, ["code"], ENTRY_TYPES, "sitpopmov", "due")
    return amounts.withColumn("due", greatest("due", lit(0.0)))
