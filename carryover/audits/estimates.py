"""Approximate export statistics in a single scan. Only fixed-size sketches are shuffled, never the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carryover.operators.filters import keep_present
from carryover.operators.reshape import aggregate, alias_columns, union_all
from carryover.plans.documents import get_existing_documents
from carryover.plans.people import select_existing_people

MATCHING_FIELDS = ("name", "username", "cpf", "city", "neighbourhood")

# A theta sketch keeps the 2^15 lowest hashes: exact below that cardinality, about 0.6% error above it.
_SKETCH_BITS = 15
# Sketches are merged in two stages, first per bucket of this many scan tasks, so no task receives them all.
_TASKS_PER_BUCKET = 512


def approx_distinct_cells(customers: DataFrame) -> DataFrame:
    """Estimate distinct counts of usernames, names and taxpayer numbers, per state and overall."""
    hashes = {
        "n_usernames": _hash_sql("username"),
        "n_names": _hash_sql("first_name", "last_name"),
        "n_tax_ids": _hash_sql("cpf"),
    }
    sketch_aggs = {
        name: _sketch_agg_sql(hash_expr) for name, hash_expr in hashes.items()
    }
    partials = _aggregate_per_bucket(
        customers, ["state"], n_customers="count(*)", **sketch_aggs
    )
    sketches = aggregate(
        partials,
        ["state"],
        n_customers="sum(n_customers)",
        **{name: _sketch_union_sql(name) for name in hashes},
    )
    by_state = sketches.selectExpr(
        "'state' AS scope",
        "state",
        "n_customers",
        *(f"theta_sketch_estimate({name}) AS {name}" for name in hashes),
    )
    overall = sketches.selectExpr(
        "'all'",
        "''",
        "coalesce(sum(n_customers), 0)",
        *(f"theta_sketch_estimate({_sketch_union_sql(name)})" for name in hashes),
    )
    return by_state.union(overall)


def approx_balance_quantiles(valued: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median and upper quantiles of the parseable opening balances, per state and overall."""
    # A KLL sketch of size k has a normalized rank error below 3 / k with 99% confidence.
    sketch_size = math.ceil(3 / rank_error)
    partials = _aggregate_per_bucket(
        keep_present(valued, "balance"),
        ["state"],
        n="count(*)",
        low="min(balance)",
        high="max(balance)",
        sketch=f"kll_sketch_agg_double(balance, {sketch_size})",
    )
    aggregations = {
        "n_balances": "sum(n)",
        "min_balance": "min(low)",
        "max_balance": "max(high)",
        "quantiles": f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {sketch_size}), array(0.5D, 0.9D, 0.99D))",
    }
    return (
        partials.rollup("state")
        .agg(*alias_columns(aggregations))
        .filter("n_balances > 0")
        .selectExpr(
            "if(state IS NULL, 'all', 'state') AS scope",
            "coalesce(state, '') AS state",
            "n_balances",
            "min_balance",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_balance",
        )
    )


def approx_hot_keys(customers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find values of `MATCHING_FIELDS` that occur in at least `min_share` of the customer rows.

    Values below half of `min_share` are never returned. The frequent-items sketch is sized to keep
    the count error below a quarter of `min_share`, and the cutoff is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(15 / min_share)
    sketch_aggs = {
        field: f"approx_top_k_accumulate({field}, {max_items_tracked})"
        for field in MATCHING_FIELDS
    }
    partials = _aggregate_per_bucket(
        customers, [], n_customers="count(*)", **sketch_aggs
    )
    merged = aggregate(
        partials.unpivot("n_customers", list(sketch_aggs), "field", "sketch"),
        ["field"],
        n_customers="sum(n_customers)",
        top=f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})",
    )
    counts = merged.selectExpr(
        "field", "inline(top) AS (cell, est_count)", "n_customers"
    )
    return keep_present(counts, "cell").filter(
        col("est_count") >= col("n_customers") * (0.75 * min_share)
    )


def approx_target_overlap(
    customers: DataFrame, target: Mapping[str, DataFrame]
) -> DataFrame:
    """Estimate distinct counts of logins, names and taxpayer numbers in the export, the target and both."""
    hashes = {
        "login": _hash_sql("login"),
        "name": _hash_sql("first_name", "last_name"),
        "cpf": _hash_sql("cpf"),
    }
    target_by_field = {
        "login": target["login"],
        "name": select_existing_people(target["pessoa"]),
        "cpf": get_existing_documents(target["identfpess"], "cpf"),
    }
    sketch_aggs = {
        field: _sketch_agg_sql(hash_expr) for field, hash_expr in hashes.items()
    }
    export_sketches = _aggregate_per_bucket(
        customers.withColumnRenamed("username", "login"), [], **sketch_aggs
    )
    export_sketches = aggregate(
        export_sketches,
        [],
        **{field: _sketch_union_sql(field) for field in sketch_aggs},
    )
    export_sketches = export_sketches.unpivot(
        [], list(sketch_aggs), "field", "exported"
    )
    target_sketches = union_all(
        _aggregate_per_bucket(df, [], held=sketch_aggs[field]).selectExpr(
            f"'{field}' AS field", f"{_sketch_union_sql('held')} AS held"
        )
        for field, df in target_by_field.items()
    )
    return export_sketches.join(target_sketches, "field").selectExpr(
        "field",
        "theta_sketch_estimate(exported) AS n_export",
        "theta_sketch_estimate(held) AS n_target",
        "least(theta_sketch_estimate(theta_intersection(exported, held)), n_export, n_target) AS n_both",
    )


def _aggregate_per_bucket(
    df: DataFrame, keys: list[str], **aggregations: str
) -> DataFrame:
    bucketed = df.withColumn(
        "lane", expr(f"spark_partition_id() div {_TASKS_PER_BUCKET}")
    )
    return aggregate(bucketed, [*keys, "lane"], **aggregations)


def _sketch_union_sql(sketch: str) -> str:
    return f"theta_union_agg({sketch}, {_SKETCH_BITS})"


def _hash_sql(*columns: str) -> str:
    """Return SQL that hashes the columns, or yields null if any is null. Sketches would skip unhashed empty strings."""
    return f"if({' OR '.join(f'{column} IS NULL' for column in columns)}, NULL, xxhash64({', '.join(columns)}))"


def _sketch_agg_sql(value: str) -> str:
    return f"theta_sketch_agg({value}, {_SKETCH_BITS})"
