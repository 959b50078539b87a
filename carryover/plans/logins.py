"""Derive logins from usernames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, lag, last, lit, rtrim, struct

from carryover.operators.joins import lookup, materialize_with_join_hint
from carryover.operators.ordering import assign_ids
from carryover.operators.reshape import aggregate
from carryover.runtime.session import get_max_group_rows
from carryover.schema import NAME_COLUMNS

# The target system reserves this login; matching usernames get RESERVED_SUFFIX appended.
RESERVED_LOGIN = "ADMIN"
RESERVED_SUFFIX = "_1"
# Appended to a login that would otherwise equal the previous one.
DUPLICATE_SUFFIX = "*"


def final_logins(customers: DataFrame) -> DataFrame:
    """Return (src_row, username, first_name, last_name, login_order, login) for each customer."""
    return suffix_duplicates(
        order_by_username(customers.selectExpr("src_row", "username", *NAME_COLUMNS))
    )


def order_by_username(customers: DataFrame) -> DataFrame:
    """Add `login_order`, the downstream tie-breaker: sorted by username (code point order), then source row."""
    return assign_ids(customers, ["username", "src_row"], "login_order")


def rename_reserved(username_col: str) -> Column:
    """Return the username, suffixed if it matches the reserved login case-insensitively."""
    is_reserved = f"length({username_col}) = {len(RESERVED_LOGIN)} AND upper({username_col}) = '{RESERVED_LOGIN}'"
    return expr(
        f"if({is_reserved}, {username_col} || '{RESERVED_SUFFIX}', {username_col})"
    )


def suffix_duplicates(ordered_customers: DataFrame) -> DataFrame:
    """Add `login`: the requested name, suffixed if it equals the previous customer's login.

    Duplicates therefore alternate (a, a*, a), and a row's suffix depends on its offset within its
    run of identical usernames. The only dependency between runs is whether the first row is
    suffixed, which happens when its requested name equals the last login of the previous run.
    """
    runs = aggregate(
        ordered_customers, ["username"], start="min(login_order)", size="count(*)"
    )
    runs = runs.withColumn("wanted", rename_reserved("username")).filter(
        f"size > 1 OR wanted = '' OR endswith(wanted, '{DUPLICATE_SUFFIX}') OR endswith(wanted, '{RESERVED_SUFFIX}')"
    )
    # Runs can only affect each other if their names differ solely in trailing suffixes. Each window
    # partition has one run per suffix count, so it stays small regardless of the number of customers.
    runs = runs.withColumn("stem", rtrim("wanted", lit(DUPLICATE_SUFFIX)))
    stem_window = Window.partitionBy("stem").orderBy("start")
    linked_runs = runs.withColumn(
        "before", lag(struct("wanted", "start", "size")).over(stem_window)
    ).selectExpr(
        "*",
        # Number of times the suffix toggles between the start of the previous run and the start of this one.
        f"""CASE WHEN before.start + before.size <> start THEN NULL
                 WHEN wanted = before.wanted THEN before.size
                 WHEN wanted = before.wanted || '{DUPLICATE_SUFFIX}' THEN before.size - 1 END AS flips""",
    )
    # An unlinked run starts without a suffix, except for the empty name: the first customer is compared to ''.
    runs_with_totals = linked_runs.withColumn(
        "flipped", F.sum(expr("coalesce(flips, 0)")).over(stem_window)
    )
    total_at_last_reset = last(
        expr("if(flips IS NULL, flipped - int(wanted = ''), NULL)"), True
    ).over(stem_window)
    # Salt the join key with a row-range bucket, so a long run isn't processed by a single task.
    bucket_size = get_max_group_rows(ordered_customers.sparkSession)
    parity_offsets = runs_with_totals.select(
        "username",
        expr(
            f"explode(sequence(start div {bucket_size}, (start + size - 1) div {bucket_size})) AS stretch"
        ),
        (expr("flipped - start") - total_at_last_reset).alias("phase"),
    )
    parity_offsets, join_hint = materialize_with_join_hint(parity_offsets)

    suffix = expr(f"if(pmod(login_order + phase, 2) = 1, '{DUPLICATE_SUFFIX}', '')")
    salted = ordered_customers.selectExpr(
        "*", f"login_order div {bucket_size} AS stretch"
    )
    joined = lookup(salted, parity_offsets.hint(join_hint), ["username", "stretch"])
    return joined.withColumn("login", concat(rename_reserved("username"), suffix)).drop(
        "phase", "stretch"
    )
