"""Assign birth dates, identity cards and taxpayer numbers. A person gets at most one of each."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from carryover.operators.allocation import allocate_slots
from carryover.operators.claims import resolve_claims
from carryover.operators.filters import keep_present
from carryover.operators.joins import exclude_existing, lookup
from carryover.operators.ordering import assign_next_ids
from carryover.operators.reshape import (
    aggregate,
    append_rows,
    union_with_missing_columns,
)
from carryover.plans.resolution import HolderPools
from carryover.plans.stamps import stamp_audit
from carryover.runtime.scratch import materialize
from carryover.schema import BIRTH_DATE_TYPE, DOCUMENT_TYPES


def assign_birth_dates(
    customers: DataFrame, pools: HolderPools, existing_dates: DataFrame
) -> DataFrame:
    """Assign each birth date, as `data`, to the lowest-id holder that has no date of any type yet."""
    return pools.place(
        keep_present(customers, "birth_date").selectExpr(
            "src_row", "birth_date AS data"
        ),
        existing_dates,
    )


def birth_date_rows(
    assigned_dates: DataFrame, existing_dates: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the new `datapessoa` rows."""
    with_ids = assign_next_ids(existing_dates, assigned_dates, ["login_order"])
    return stamp_audit(with_ids.withColumn("sitpdata", lit(BIRTH_DATE_TYPE)), run_time)


def get_existing_documents(identfpess: DataFrame, document_type: str) -> DataFrame:
    """Return the target's 'rg' or 'cpf' documents as `idpessoa` and a number column named after the type."""
    return identfpess.filter(
        f"sitpidentf = {DOCUMENT_TYPES[document_type]}"
    ).selectExpr("idpessoa", f"referencia AS {document_type}")


def assign_identity_cards(
    customers: DataFrame, pools: HolderPools, identfpess: DataFrame
) -> DataFrame:
    """Assign each `rg` to the lowest-id holder that has none yet. Several people may share the same `rg`."""
    return pools.place(
        keep_present(customers, "rg").selectExpr("src_row", "rg"),
        get_existing_documents(identfpess, "rg"),
    )


def claim_tax_ids(
    customers: DataFrame,
    pools: HolderPools,
    identfpess: DataFrame,
    refusals: bool = True,
) -> DataFrame:
    """Resolve each customer's `cpf` claim in login order, keeping people and numbers one-to-one.

    `outcome` is 'unresolved', 'holders_taken', 'number_taken' or 'accepted', and `idpessoa` is the
    holder assigned an accepted number. Numbers are compared as strings and their format is not validated.
    If `refusals` is false, only the accepted claims are computed.
    """
    tax_ids = keep_present(customers, "cpf").selectExpr("src_row", "cpf")

    def evaluate_claims(
        pools: HolderPools, prior_results: DataFrame | None
    ) -> DataFrame:
        existing_tax_ids = get_existing_documents(identfpess, "cpf")
        if prior_results is not None:
            existing_tax_ids = append_rows(
                existing_tax_ids, prior_results.filter("outcome = 'accepted'")
            )
        turns = pools.turns(tax_ids, existing_tax_ids, barred="true").withColumn(
            "slot", expr("if(barred, NULL, holder)")
        )
        turns = materialize(turns.drop("barred"))
        accepted_claims = _accept_tax_id_claims(turns, existing_tax_ids, pools)
        assigned = _assign_holders(turns, accepted_claims, pools)
        return (
            append_rows(assigned, _add_rejection_reasons(turns, accepted_claims, pools))
            if refusals
            else assigned
        )

    return pools.decide(evaluate_claims)


def new_documents(identity_cards: DataFrame, tax_ids: DataFrame) -> DataFrame:
    """Union both document types into one schema: (login_order, idpessoa, sitpidentf, referencia)."""

    def to_document_schema(df: DataFrame, document_type: str) -> DataFrame:
        type_code = DOCUMENT_TYPES[document_type]
        return df.selectExpr(
            "login_order",
            "idpessoa",
            f"{type_code} AS sitpidentf",
            f"{document_type} AS referencia",
        )

    return to_document_schema(identity_cards, "rg").unionByName(
        to_document_schema(tax_ids, "cpf")
    )


def document_rows(
    documents: DataFrame, identfpess: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the new `identfpess` rows. Both document types share one id sequence."""
    return stamp_audit(
        assign_next_ids(identfpess, documents, ["login_order", "sitpidentf"]), run_time
    )


def _accept_tax_id_claims(
    turns: DataFrame, existing_tax_ids: DataFrame, pools: HolderPools
) -> DataFrame:
    """Return the turns whose claim is accepted. This depends on how many holders are available, not which ones.

    An uncontested customer with an available holder always has capacity, so only the first such customer to
    claim a number can get it. That claim succeeds unless the number is already assigned or a contested pool
    also claims it. Only claims that involve a contested pool need conflict resolution.
    """
    claims = turns.filter("asks")
    claim_cols = ("turn", "slot", "src_row")
    cpf_sources = [
        claims.filter("NOT contested AND slot IS NOT NULL").select("cpf", *claim_cols),
        claims.filter("contested").selectExpr("cpf", "true AS disputed"),
        keep_present(existing_tax_ids, "cpf").selectExpr("cpf", "true AS taken"),
    ]
    first_claims = aggregate(
        union_with_missing_columns(cpf_sources),
        ["cpf"],
        turn="min(turn)",
        slot="min_by(slot, turn)",
        src_row="min_by(src_row, turn)",
        disputed="bool_or(disputed) IS TRUE",
        taken="bool_or(taken) IS TRUE",
    )
    first_claims = materialize(
        first_claims.filter("turn IS NOT NULL AND NOT taken").drop("taken")
    )
    first_claims = first_claims.selectExpr("*", "turn AS pool", "false AS contested")

    contested_claims = pools.count_through(
        turns.filter("contested"), room="slot IS NOT NULL"
    ).filter("asks AND room > 0")
    disputed_claims = first_claims.filter("disputed").selectExpr("*", "1L AS room")
    pending_claims = append_rows(
        exclude_existing(contested_claims, existing_tax_ids, ["cpf"]), disputed_claims
    ).selectExpr(
        "pool AS owner",
        "cpf AS value",
        "struct(turn, contested, slot, src_row) AS turn",
        "room",
    )
    resolved_claims = resolve_claims(pending_claims, pools.crowding).selectExpr(
        "owner AS pool", "turn.*", "value AS cpf"
    )
    return append_rows(resolved_claims, first_claims.filter("NOT disputed")).selectExpr(
        "*", "true AS asks"
    )


def _assign_holders(
    turns: DataFrame, accepted_claims: DataFrame, pools: HolderPools
) -> DataFrame:
    # Only contested pools have a choice of holders, so only their remaining slots are needed for allocation.
    slots = turns.filter("contested AND slot IS NOT NULL").select(
        "pool", "turn", "contested", "slot"
    )
    remaining_slots = slots.join(
        accepted_claims.filter("contested"), ["pool", "slot"], "left_anti"
    )
    return allocate_slots(
        accepted_claims.unionByName(remaining_slots, allowMissingColumns=True),
        pools.crowding,
    ).selectExpr(
        "src_row",
        "turn AS login_order",
        "cpf",
        "'accepted' AS outcome",
        "slot AS idpessoa",
    )


def _add_rejection_reasons(
    turns: DataFrame, accepted_claims: DataFrame, pools: HolderPools
) -> DataFrame:
    flagged_turns = lookup(
        turns,
        accepted_claims.selectExpr("pool", "turn", "true AS won"),
        ["pool", "turn"],
    )
    with_counts = pools.count_through(
        flagged_turns,
        n_holders="holder IS NOT NULL",
        room="slot IS NOT NULL",
        used="won",
    )
    outcome_sql = "CASE WHEN n_holders = 0 THEN 'unresolved' WHEN used >= room THEN 'holders_taken' ELSE 'number_taken' END"
    rejected_claims = with_counts.filter("asks AND won IS NULL")
    return rejected_claims.selectExpr(
        "src_row", "turn AS login_order", "cpf", f"{outcome_sql} AS outcome"
    )
