"""Generate unique logins. The migration's alternating suffixes do not guarantee uniqueness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_extract, rlike

from carryover.operators.joins import lookup
from carryover.operators.reshape import aggregate
from carryover.plans.logins import rename_reserved

# Suffix of a renamed login: `*`, a series number (omitted if 0), `r`, and the row number in base 36.
_SUFFIX_PATTERN = r"\*([0-9]{0,10})r[0-9A-Z]+\z"


def unique_logins(customers: DataFrame, existing_logins: DataFrame) -> DataFrame:
    """Assign each customer a `login` that is unique across all customers and existing target logins.

    The first customer to request an available login keeps it. All others are `renamed` with a suffix
    containing their row number, so they cannot collide with each other. Suffixes use a series number that
    no requested or existing login uses, so one pass is enough even if some logins already look suffixed.
    """
    requested_logins = customers.select(
        "src_row", rename_reserved("username").alias("wanted")
    )
    all_logins = requested_logins.unionByName(
        existing_logins.selectExpr("login AS wanted"), allowMissingColumns=True
    )
    collisions = aggregate(
        all_logins,
        ["wanted"],
        n_rivals="count(*)",
        keeper="if(count(*) = count(src_row), min(src_row), NULL)",
    ).filter("n_rivals > 1")
    suffix_expr = (
        f"'*{_find_unused_series(all_logins) or ''}r' || conv(string(src_row), 10, 36)"
    )
    return (
        lookup(requested_logins, collisions, ["wanted"])
        .selectExpr(
            "*",
            "wanted = '' OR (n_rivals IS NOT NULL AND NOT keeper <=> src_row) AS renamed",
        )
        .selectExpr(
            "src_row",
            "wanted",
            f"if(renamed, wanted || {suffix_expr}, wanted) AS login",
            "renamed",
        )
    )


def _find_unused_series(logins: DataFrame) -> int:
    series = concat(lit("0"), regexp_extract("wanted", _SUFFIX_PATTERN, 1)).cast("long")
    used_series = (
        logins.filter(rlike("wanted", lit(_SUFFIX_PATTERN)))
        .select(series.alias("series"))
        .distinct()
    )
    candidates = used_series.selectExpr("series + 1 AS series").union(
        logins.sparkSession.sql("SELECT 0L")
    )
    return (
        candidates.join(used_series, "series", "left_anti")
        .agg(F.min("series"))
        .first()[0]
    )
