"""Test the shuffle cost of ledger corrections for accounts that need no correction."""

from __future__ import annotations

from carryover.accounts.corrections import post_corrections
from carryover.operators.reshape import append_rows
from carryover.schema import LINES_SCHEMA
from carryover.sources.snapshot import publish_snapshot
from carryover.sources.target import Target
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import RECEIVED_AT, make_export_df, make_df
from tests.support.metrics import track_shuffle_read_rows


def test_accounts_without_balance_are_shuffled_only_for_version_and_owner_lookup(
    cramped, tmp_path
):
    n_accounts = 3_000
    accounts_df = cramped.range(n_accounts).selectExpr(
        "id AS src_row", "string(id) AS code"
    )
    credit_expr = (
        "CASE src_row WHEN 1 THEN '5' WHEN 3 THEN 'unreadable' END AS money_credit"
    )
    export_df = append_rows(
        make_export_df(cramped),
        accounts_df.selectExpr("*", "'a' AS username", credit_expr),
    )
    balances_df = make_df(
        cramped,
        [("2", 1, 2, 4.0), ("3", 1, 3, 4.0)],
        "code string, sitpopmov int, idcli long, held double",
    )
    owners_df = accounts_df.selectExpr("code", "src_row AS idcli")
    mov_df = Target.of(cramped, {})["mov"]
    publish_snapshot(
        {"mov": mov_df, "account_owners": owners_df, "account_money": balances_df},
        str(tmp_path),
    )
    with track_shuffle_read_rows(cramped) as shuffle_rows:
        corrected = post_corrections(
            export_df,
            make_df(cramped, [], LINES_SCHEMA),
            str(tmp_path),
            2.5,
            RECEIVED_AT,
        )
    assert sum(shuffle_rows) < 3 * n_accounts
    assert collect_sorted_tuples(
        corrected["corrections"], "code", "idmov", "valor"
    ) == [("1", 1, 5.0), ("2", 2, -4.0)]
