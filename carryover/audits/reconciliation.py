"""Row count and amount reconciliation between the export and the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2, to_json, unhex, when

from carryover.functions.dates import timestamp_ntz_literal
from carryover.functions.money import to_cents, sum_money
from carryover.operators.filters import keep_present
from carryover.operators.ordering import get_max_id
from carryover.operators.reshape import aggregate, union_all
from carryover.plans.cleaning import is_customer_row
from carryover.plans.migration import Migration
from carryover.schema import ENTRY_TYPES, EXPORT_COLUMNS
from carryover.sources.export import nullify_missing_values

# Entries above this absolute amount are booking errors and are excluded from client balances.
_MAX_ENTRY_AMOUNT = 1e13


def reconcile_rows(raw_export: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count the dropped, retained, exact duplicate and unresolved rows in each sheet.

    Duplicates are detected by a SHA-256 digest of the raw values, to avoid shuffling the values themselves.
    """
    digest = unhex(sha2(to_json(expr(f"array({', '.join(EXPORT_COLUMNS)})")), 256))
    rows = nullify_missing_values(raw_export.withColumn("digest", digest)).withColumn(
        "is_customer", is_customer_row()
    )
    unresolved = resolved.filter("idpessoa IS NULL").selectExpr(
        "src_row", "true AS unresolved"
    )
    sheet_counts = aggregate(
        rows.join(unresolved, "src_row", "left"),
        ["src_file"],
        n_rows="count(*)",
        n_no_username="count_if(username IS NULL)",
        n_header="count_if(username IS NOT NULL AND NOT is_customer)",
        n_customers="count_if(is_customer)",
        n_unresolved="count(unresolved)",
    )
    deduplicated = aggregate(
        rows.filter("is_customer"), ["digest"], src_file="min_by(src_file, src_row)"
    )
    return sheet_counts.join(
        aggregate(deduplicated, ["src_file"], n_originals="count(*)"),
        "src_file",
        "left",
    ).selectExpr(
        "src_file",
        "n_rows",
        "n_no_username",
        "n_header",
        "n_customers",
        "n_customers - coalesce(n_originals, 0) AS n_repeats",
        "n_unresolved",
    )


def trace_credits(migration: Migration) -> DataFrame:
    """Unpivot each customer's balance and courtesy credit into (src_row, kind, amount, outcome) rows."""
    posted_aggs = {
        f"{kind}_posted": f"bool_or(sitpopmov = {code})"
        for kind, code in ENTRY_TYPES.items()
    }
    unresolved = migration.pools.resolved.filter("idpessoa IS NULL").selectExpr(
        "src_row", "true AS unresolved"
    )
    events = migration.entries.unionByName(unresolved, allowMissingColumns=True)
    statuses = aggregate(
        events, ["src_row"], unresolved="bool_or(unresolved)", **posted_aggs
    )
    stack_args = ", ".join(f"'{kind}', {kind}, {kind}_posted" for kind in ENTRY_TYPES)
    return (
        migration.valued.join(statuses, "src_row", "left")
        .selectExpr(
            "src_row",
            "unresolved",
            f"stack({len(ENTRY_TYPES)}, {stack_args}) AS (kind, amount, posted)",
        )
        .selectExpr(
            "src_row",
            "kind",
            "amount",
            """CASE WHEN amount IS NULL THEN 'unreadable' WHEN amount = 0 THEN 'zero' WHEN amount < 0 THEN 'negative'
                    WHEN unresolved THEN 'unresolved' WHEN posted THEN 'posted' ELSE 'blocked' END AS outcome""",
        )
    )


def reconcile_money(migration: Migration) -> DataFrame:
    """Count and sum the balances and courtesy credits by outcome."""
    outcomes = trace_credits(migration)
    return aggregate(
        outcomes,
        ["kind", "outcome"],
        n_customers="count(*)",
        total=sum_money(col("amount")),
    )


def double_posted_accounts(migration: Migration) -> DataFrame:
    """Find account codes whose balance or courtesy credit is posted more than once, with the excess amount."""
    account_codes = keep_present(migration.customers, "code").selectExpr(
        "src_row", "code"
    )
    account_totals = aggregate(
        migration.entries.join(account_codes, "src_row").withColumn(
            "cents", to_cents(col("valor"))
        ),
        ["code", "sitpopmov"],
        n_entries="count(*)",
        posted_total="sum(cents) / 100",
        first_row="min(src_row)",
        excess="(sum(cents) - min_by(cents, src_row)) / 100",
    )
    return account_totals.filter("n_entries > 1")


def client_balances(migration: Migration) -> DataFrame:
    """Compute each client's post-load balance in cents, broken down by existing and new entries."""
    existing_entries = migration.target["mov"].selectExpr(
        "idcli", "valor", "dhmov", "int(NULL) AS posted_as"
    )
    new_entries = migration.entries.select(
        "idcli", "valor", timestamp_ntz_literal(migration.load.run_time), "sitpopmov"
    )
    amount = col("valor")
    valid_cents = when(
        F.abs(amount) <= _MAX_ENTRY_AMOUNT, to_cents(amount).cast("long")
    )
    entries = existing_entries.union(new_entries).withColumn("cents", valid_cents)
    balance_aggs = {
        "n_entries": "count(*)",
        "before_cents": "sum(cents) FILTER (WHERE posted_as IS NULL)",
        "opening_cents": f"sum(cents) FILTER (WHERE posted_as = {ENTRY_TYPES['balance']})",
        "courtesy_cents": f"sum(cents) FILTER (WHERE posted_as = {ENTRY_TYPES['courtesy']})",
        "total_cents": "sum(cents)",
    }
    balances = aggregate(entries, ["idcli"], **balance_aggs, last_entry="max(dhmov)")
    return (
        migration.enrolled_clients.select("idcli")
        .join(balances, "idcli", "left")
        .fillna(0, list(balance_aggs))
    )


def existing_people_changes(migration: Migration) -> DataFrame:
    """Count the rows the load would insert or update per existing person and table, as a dry run.

    Only the person IDs of new rows are needed, so the place tables are not built.
    """
    natural_persons, logins, clients, entries, birth_dates, documents, contacts = (
        migration.together(
            "natural_person_rows",
            "login_rows",
            "clients",
            "entries",
            "birth_dates",
            "new_documents",
            "new_contacts",
        )
    )
    person_ids_by_table = {
        "pessoafisica": natural_persons.select("idpessoa"),
        "login": logins.selectExpr("idlogin AS idpessoa"),
        "mov": entries.selectExpr("idcli AS idpessoa"),
        "datapessoa": birth_dates.select("idpessoa"),
        "identfpess": documents.select("idpessoa"),
        "pessxformacntt": contacts.select("idpessoa"),
    }
    changes = [
        df.selectExpr("*", f"'{table}' AS table_name", "true AS inserted")
        for table, df in person_ids_by_table.items()
    ]

    existing_clients = migration.target["cli"].selectExpr(
        "idcli", "struct(bfree, limdeb) AS before"
    )
    changed_clients = clients.join(existing_clients, "idcli", "left").filter(
        "NOT before <=> struct(bfree, limdeb)"
    )
    changes.append(
        changed_clients.selectExpr(
            "idcli AS idpessoa", "'cli' AS table_name", "before IS NULL AS inserted"
        )
    )

    count_aggs = {
        "n_inserted": "count_if(inserted)",
        "n_updated": "count_if(NOT inserted)",
    }
    # New people get IDs above all existing ones, so their rows (the vast majority) can be filtered out before any shuffle.
    candidate_changes = union_all(changes).filter(
        col("idpessoa") <= get_max_id(migration.target["pessoa"])
    )
    person_counts = aggregate(
        candidate_changes, ["idpessoa", "table_name"], **count_aggs
    )
    return person_counts.join(migration.target["pessoa"], "idpessoa", "left_semi")
