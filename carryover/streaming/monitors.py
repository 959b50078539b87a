"""Monitoring jobs for a stream of sheet rows. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from carryover.functions.money import sum_money, sum_positive
from carryover.operators.filters import keep_present
from carryover.operators.joins import flag_members, keep_members, lookup
from carryover.operators.reshape import aggregate
from carryover.plans.cleaning import clean_cells, clean_export, is_customer_row
from carryover.plans.documents import get_existing_documents
from carryover.plans.geography import distinct_places
from carryover.plans.valuation import value_credits
from carryover.runtime.scratch import materialize
from carryover.sources.export import nullify_missing_values
from carryover.sources.snapshot import SnapshotDraft
from carryover.streaming.sink import (
    StreamOptions,
    start_snapshot_sink,
    start_upsert_sink,
)


def daily_totals(
    sheets: DataFrame,
    folder: str,
    rate: float,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain `daily_totals`: sheet, row and customer counts and credit and debt totals per day received."""
    flagged = nullify_missing_values(sheets).withColumn(
        "is_customer", is_customer_row()
    )
    rows = value_credits(clean_cells(flagged), rate).selectExpr(
        "date(received_at) AS received_day",
        "src_file",
        "is_customer",
        "if(is_customer, balance, NULL) AS balance",
    )
    count_aggs = {
        "n_rows": "count(*)",
        "n_customers": "count_if(is_customer)",
        "n_unreadable": "count_if(is_customer AND balance IS NULL)",
    }
    money_aggs = {
        "credit_total": sum_positive(col("balance")),
        "debt_total": sum_positive(-col("balance")),
    }

    def write_batch(batch: DataFrame, draft: SnapshotDraft) -> None:
        sheet_totals = _upsert_detail_totals(
            sheets.sparkSession,
            batch,
            draft,
            "sheet_totals",
            ["received_day", "src_file"],
        )
        sums = {name: F.sum(name) for name in count_aggs} | {
            name: sum_money(col(name)) for name in money_aggs
        }
        draft.upsert(
            "daily_totals",
            aggregate(sheet_totals, ["received_day"], n_files="count(*)", **sums),
            ["received_day"],
        )

    per_sheet = aggregate(
        rows, ["received_day", "src_file"], **count_aggs, **money_aggs
    )
    return start_snapshot_sink(per_sheet, folder, write_batch, "update", options)


def first_seen_places(
    sheets: DataFrame, folder: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain `places`: the distinct states, cities and neighbourhoods, with the row where each first appears."""
    places = distinct_places(clean_export(nullify_missing_values(sheets)))
    return start_upsert_sink(
        places, folder, "places", ["kind", "parent", "name"], options
    )


def tax_id_conflicts(
    sheets: DataFrame,
    folder: str,
    identfpess: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain `conflicts`: tax ids (CPFs) that are used by multiple usernames or already exist in the target.

    Conflicts are permanent, so upserts suffice and no deletes are needed.
    """
    claims = keep_present(
        clean_export(nullify_missing_values(sheets)), "cpf"
    ).selectExpr("cpf", "username")
    cpf_aggs = {
        "n_customers": "sum(n_customers)",
        "n_usernames": "count(*)",
        "first_username": "min(username)",
    }

    def write_batch(batch: DataFrame, draft: SnapshotDraft) -> None:
        claim_totals = _upsert_detail_totals(
            sheets.sparkSession, batch, draft, "claims", ["cpf", "username"]
        )
        cpf_totals = materialize(aggregate(claim_totals, ["cpf"], **cpf_aggs))
        # Filter the target to this batch's CPFs first, so that a small batch avoids shuffling the target.
        existing_cpfs = lookup(
            get_existing_documents(identfpess, "cpf"),
            cpf_totals.select("cpf"),
            ["cpf"],
            "left_semi",
        )
        conflicts = flag_members(
            cpf_totals, existing_cpfs, ["cpf"], "in_target"
        ).filter("n_usernames > 1 OR in_target")
        draft.upsert("conflicts", conflicts, ["cpf"])

    per_username = aggregate(claims, ["cpf", "username"], n_customers="count(*)")
    return start_snapshot_sink(per_username, folder, write_batch, "update", options)


def _upsert_detail_totals(
    spark: SparkSession,
    batch: DataFrame,
    draft: SnapshotDraft,
    table: str,
    key: list[str],
) -> DataFrame:
    """Upsert a batch's updated totals, and return all current totals for the `key[0]` groups it affects.

    Counting the returned rows gives an exact distinct count, which streaming aggregations don't support.
    Both that count and the streaming aggregation by the full key are combined map-side, even for hot keys.
    """
    updates = materialize(batch, spark)
    draft.upsert(table, updates, key)
    previous = draft.previous(table)
    if previous is None:
        return updates
    return (
        keep_members(previous, updates, key[:1])
        .join(updates, key, "left_anti")
        .unionByName(updates)
    )
