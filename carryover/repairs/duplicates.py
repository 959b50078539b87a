"""Detect and merge duplicate customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, lower, when

from carryover.functions.identifiers import (
    is_valid_email,
    is_valid_phone,
    normalize_email,
)
from carryover.functions.money import to_cents
from carryover.functions.text import extract_digits, empty_to_null
from carryover.operators.components import connected_components
from carryover.operators.edit_distance import find_similar_pairs
from carryover.operators.joins import with_group_aggregates
from carryover.operators.ordering import first_per_key
from carryover.operators.reshape import aggregate, unpivot_cells
from carryover.repairs.identifiers import with_valid_tax_id
from carryover.runtime.scratch import materialize
from carryover.schema import NAME_COLUMNS

# Dummy addresses that staff enter for customers who have no email.
PLACEHOLDER_EMAILS = ("naotem@example.com",)

_MERGED_FIELDS = ("name", "birth_date", "cpf", "email", "mobile")


def first_per_customer(customers: DataFrame) -> DataFrame:
    """Deduplicate by name and username, keeping the earliest full row and counting the rest in `n_dropped`."""
    return first_per_key(
        customers, [*NAME_COLUMNS, "username"], ["src_row"], n_dropped=count("*") - 1
    )


def similar_names(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return pairs of lowercased names with the same birth date and an edit distance of at most `max_edits`."""
    candidates = customers.filter("birth_date IS NOT NULL AND name <> ''").withColumn(
        "name", lower("name")
    )
    distinct_names = aggregate(
        candidates, ["birth_date", "name"], first_row="min(src_row)"
    )
    return find_similar_pairs(
        distinct_names, ["birth_date"], "name", max_edits
    ).selectExpr(
        "a.birth_date",
        "a.name AS name_a",
        "b.name AS name_b",
        "distance",
        "a.first_row AS row_a",
        "b.first_row AS row_b",
    )


def with_clusters(
    customers: DataFrame, placeholder_emails: Sequence[str] = PLACEHOLDER_EMAILS
) -> DataFrame:
    """Add `cluster_id`, the lowest `src_row` in the customer's connected component, and `cluster_size`.

    Customers are linked, directly or transitively, by a shared valid tax id, email address or mobile
    number. Each customer with a given match key is linked only to the first customer with that key, so
    a key shared by n customers produces n - 1 edges instead of O(n^2) pairs.
    """
    match_keys = materialize(_extract_match_keys(customers, placeholder_emails))
    shared_keys = with_group_aggregates(
        match_keys,
        ["field", "cell"],
        ["src_row"],
        "n > 1",
        b="min(src_row)",
        n="count(*)",
    )
    components = connected_components(shared_keys.selectExpr("src_row AS a", "b"))
    clusters = with_group_aggregates(
        components,
        ["component"],
        ["node"],
        cluster_id="min(node)",
        cluster_size="count(*)",
    )
    cluster_lookup = clusters.selectExpr(
        "node AS src_row", "cluster_id", "cluster_size"
    )
    return customers.join(cluster_lookup, "src_row", "left").withColumns(
        {
            "cluster_id": coalesce("cluster_id", "src_row"),
            "cluster_size": coalesce("cluster_size", lit(1)),
        }
    )


def golden_records(clustered_customers: DataFrame) -> DataFrame:
    """Merge each cluster from `with_clusters` into one golden record. The input must include `balance`.

    Each field takes its most frequent value, with ties going to the latest row. Each account's balance is
    counted once, from its latest row. Most clusters are singletons, which skip the shuffles.
    `balance_cents` is null if the total overflows a bigint, which an extreme duration value can cause.
    """
    members = materialize(
        clustered_customers.select(
            "cluster_id",
            "cluster_size",
            "src_row",
            "code",
            *(
                empty_to_null(col(field).cast("string")).alias(field)
                for field in _MERGED_FIELDS
            ),
            _to_decimal_cents(col("balance")).alias("balance_cents"),
        )
    )
    duplicates = members.filter("cluster_size > 1")

    field_values = unpivot_cells(duplicates, ["cluster_id", "src_row"], _MERGED_FIELDS)
    value_counts = aggregate(
        field_values,
        ["cluster_id", "field", "cell"],
        support="struct(count(*), max(src_row))",
    )
    mode_aggs = {
        field: f"max_by(cell, if(field = '{field}', support, NULL))"
        for field in _MERGED_FIELDS
    }
    accounts = aggregate(
        duplicates.withColumn("own_row", expr("if(code IS NULL, src_row, NULL)")),
        ["cluster_id", "cluster_size", "code", "own_row"],
        cents="max_by(balance_cents, src_row)",
    )
    total_expr = "if(count(cents) = count(*), try_sum(cents), NULL)"
    cluster_totals = aggregate(
        accounts,
        ["cluster_id", "cluster_size"],
        n_accounts="count(*)",
        balance_cents=total_expr,
    )
    merged = cluster_totals.join(
        aggregate(value_counts, ["cluster_id"], **mode_aggs), "cluster_id", "left"
    )

    singletons = (
        members.filter("cluster_size = 1")
        .drop("src_row", "code")
        .withColumn("n_accounts", lit(1))
    )
    golden_records = merged.unionByName(singletons).withColumn(
        "birth_date", col("birth_date").cast("date")
    )
    balance_expr = "try_cast(balance_cents AS bigint) AS balance_cents"
    return golden_records.selectExpr(
        "cluster_id",
        "cluster_size AS n_customers",
        "n_accounts",
        *_MERGED_FIELDS,
        balance_expr,
    )


def _to_decimal_cents(balance: Column) -> Column:
    """Convert to whole cents as a decimal: 0 for null, null beyond 38 digits. Casting via bigint preserves precision."""
    cents = coalesce(to_cents(balance), lit(0.0))
    return when(F.abs(cents) < 2.0**63, cents.cast("bigint")).otherwise(
        cents.try_cast("decimal(38)")
    )


def _extract_match_keys(
    customers: DataFrame, placeholder_emails: Sequence[str]
) -> DataFrame:
    normalized = customers.withColumns(
        {"email": normalize_email("email"), "mobile": extract_digits("mobile")}
    )
    valid_contact_exprs = {
        "email": when(
            is_valid_email("email") & ~col("email").isin(*placeholder_emails),
            col("email"),
        ),
        "mobile": when(is_valid_phone("mobile"), col("mobile")),
    }
    return unpivot_cells(
        with_valid_tax_id(normalized.withColumns(valid_contact_exprs)),
        ["src_row"],
        ["tax_id", *valid_contact_exprs],
    )
