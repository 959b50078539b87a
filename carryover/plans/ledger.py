"""Build ledger entries for opening balances and courtesy credits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from carryover.functions.dates import timestamp_ntz_literal
from carryover.operators.allocation import allocate_slots
from carryover.operators.ordering import assign_next_ids
from carryover.operators.reshape import append_rows
from carryover.plans.resolution import HolderPools
from carryover.plans.stamps import stamp_audit
from carryover.runtime.scratch import materialize
from carryover.schema import ENTRY_TYPES


def build_ledger_entries(
    valued_customers: DataFrame, pools: HolderPools, mov: DataFrame
) -> DataFrame:
    """Build the customers' new ledger entries: (src_row, login_order, idcli, sitpopmov, valor).

    A positive balance is assigned to the lowest-id holder with no entries so far, then a positive
    courtesy credit to the lowest-id holder with no courtesy entry. Negative amounts are not posted.

    A balance never blocks a courtesy credit, so courtesy credits are allocated first. Each one makes
    its holder ineligible for later balances, which is modelled as a withdrawal from the balance pool.
    """
    credits = valued_customers.selectExpr("src_row", "balance", "courtesy")

    def allocate_entries(
        pools: HolderPools, prior_entries: DataFrame | None
    ) -> DataFrame:
        existing_entries = (
            mov if prior_entries is None else append_rows(mov, prior_entries)
        ).withColumnRenamed("idcli", "idpessoa")
        exclusion_conditions = {
            "bars_balance": "true",
            "bars_courtesy": f"sitpopmov = {ENTRY_TYPES['courtesy']}",
        }
        allocation_queue = materialize(
            pools.turns(credits, existing_entries, **exclusion_conditions)
        )

        def build_requests(entry_type: str) -> DataFrame:
            return allocation_queue.selectExpr(
                "pool",
                "turn",
                "contested",
                f"if(bars_{entry_type}, NULL, holder) AS slot",
                f"{entry_type} > 0 AND NOT isnan({entry_type}) AS asks",
                "src_row",
                f"{ENTRY_TYPES[entry_type]} AS sitpopmov",
                f"{entry_type} AS valor",
            )

        courtesy_entries = materialize(
            allocate_slots(build_requests("courtesy"), pools.crowding)
        )
        balance_entries = allocate_slots(
            build_requests("balance"), pools.crowding, withdrawals=courtesy_entries
        )
        return balance_entries.unionByName(courtesy_entries).selectExpr(
            "src_row", "turn AS login_order", "slot AS idcli", "sitpopmov", "valor"
        )

    return pools.decide(allocate_entries)


def ledger_rows(
    entries: DataFrame,
    mov: DataFrame,
    run_time: datetime,
    order_by: Sequence[str] = ("login_order", "sitpopmov"),
) -> DataFrame:
    """Build the new `mov` rows, assigning ids in the posting order given by `order_by`."""
    entries_with_ids = assign_next_ids(mov, entries, order_by)
    run_timestamp = timestamp_ntz_literal(run_time)
    return stamp_audit(entries_with_ids, run_time).withColumns(
        {"dhmov": run_timestamp, "dtvalidcred": run_timestamp}
    )
