"""Order-dependent operations that avoid sending a whole table or a hot key through a single task.

Every `order` argument is a list of ascending sort columns that must be unique within a key. This
keeps results deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from carryover.operators.crowding import KeySkew
from carryover.operators.reshape import alias_columns, quoted
from carryover.runtime.scratch import materialize, materialize_measuring
from carryover.runtime.session import get_max_group_rows
from carryover.runtime.threads import run_concurrently

# monotonically_increasing_id() stores the row number within the partition in the low 33 bits.
_ROW_BITS = 33
# Capacity of the frequent-items sketch that counts rows per range partition. Counts are exact while all items fit.
_TALLIED_RANGES = 100_000
# with_prefix_fold copies its array of partial results at each row, so it splits large groups into small blocks.
_MAX_UNBLOCKED_FOLD_ROWS = 1024
_FOLD_BLOCK_SIZE = 64


def assign_ids(
    df: DataFrame, order: Sequence[str], output_col: str, base: int = 0
) -> DataFrame:
    """Assign consecutive IDs `base` + 1, `base` + 2, ... to the rows, sorted by `order`.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Each
    partition is then offset by the row count of those before it, which needs one number per partition
    and no second shuffle. Pass an empty `order` if `df` is already range-partitioned and sorted.
    """
    sorted_df = (
        df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    )
    partition_id_sql = f"int(shiftright({output_col}, {_ROW_BITS}))"
    indexed, row_counts = _materialize_ranges(
        sorted_df.withColumn(output_col, monotonically_increasing_id()),
        partition_id_sql,
    )
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=base + 1,
        )
    )
    offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), expr(partition_id_sql)
    )
    return indexed.withColumn(
        output_col, offset + expr(f"{output_col} & {2**_ROW_BITS - 1}")
    )


def _materialize_ranges(
    df: DataFrame, partition_id_sql: str
) -> tuple[DataFrame, dict[int, int]]:
    """Materialize `df`, counting rows per partition during the write. Rescan only if the sketch capacity is exceeded."""
    row_counts = expr(
        f"approx_top_k({partition_id_sql}, {_TALLIED_RANGES}, {_TALLIED_RANGES})"
    )
    materialized, metrics = materialize_measuring(
        df, sizes=row_counts, last=expr(f"coalesce(max({partition_id_sql}), 0)")
    )
    if metrics["last"] < _TALLIED_RANGES:
        return materialized, dict(metrics["sizes"])
    return materialized, dict(
        materialized.groupBy(expr(partition_id_sql)).count().collect()
    )


def get_max_id(table: DataFrame) -> int:
    """Return the maximum of the table's first column, or 0 if it is empty. Uses a per-task top-1 to avoid a shuffle."""
    key = table.columns[0]
    max_row = table.select(key).orderBy(desc(key)).first()
    return (max_row and max_row[0]) or 0


def get_min_id(table: DataFrame, key: str) -> int:
    """Return the minimum of the `key` column, or 0 if it has no non-null values."""
    min_row = table.select(key).orderBy(asc_nulls_last(key)).first()
    return (min_row and min_row[0]) or 0


def assign_next_ids(
    table: DataFrame, new_rows: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Assign `new_rows` consecutive IDs after the table's maximum, in a column named after the table's key."""
    key = table.columns[0]
    max_id, numbered = run_concurrently(
        new_rows.sparkSession,
        lambda: get_max_id(table),
        lambda: assign_ids(new_rows, order, key),
    )
    return numbered.withColumn(key, col(key) + max_id)


def distinct_first_seen(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return each distinct key with its minimum `order` as `first_row` and its row count as `n_rows`."""
    return df.groupBy(*keys).agg(
        F.min(order).alias("first_row"), count("*").alias("n_rows")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, with all its columns and any extra aggregates. Nulls sort first."""
    return _pick_row_per_key(df, keys, order, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key, with all its columns and any extra aggregates. Nulls sort first."""
    return _pick_row_per_key(df, keys, order, max_by, aggregates)


def _pick_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    row_struct = struct(
        *(quoted(column) for column in df.columns if column not in keys)
    )
    aggregated = df.groupBy(*keys).agg(
        agg_func(row_struct, struct(*order)).alias("_row"), *alias_columns(aggregates)
    )
    return aggregated.selectExpr(*keys, "_row.*", *aggregates)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first `k` rows per key, numbered from 1.

    Spark also applies the limit before the shuffle, so each task sends at most `k` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(f"{output_col} <= {k}")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    crowding: KeySkew | None = None,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over each key's preceding rows. The first row gets 0 and null, respectively.

    Non-skewed keys use a plain window. If the key skew is known, pass it as `crowding` to skip measuring it.
    """

    def add_aggregates(rows: DataFrame, crowding: KeySkew) -> DataFrame:
        return (
            _running_aggregates_by_range
            if crowding.any
            else _running_aggregates_by_window
        )(rows, keys, order, sums or {}, maxima or {})

    return (crowding or KeySkew.measure(df, keys)).apart(keys, add_aggregates, df)


def _running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Compute running aggregates, range-partitioning by key and order to spread hot keys across tasks.

    Each partition runs its own window, then merges in the aggregates carried over from earlier
    partitions for its first key, the only key it can share with them.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    local_aggregates = materialize(
        _running_aggregates_by_window(
            partitioned, ["_range", *keys], order, sums, maxima
        )
    )

    def merge_aggregates(values: Mapping[str, Column]) -> dict[str, Column]:
        merged_sums = {
            name: col(name) + coalesce(values[name], lit(0)) for name in sums
        }
        return merged_sums | {name: greatest(name, values[name]) for name in maxima}

    key = struct(*keys)
    end_state = struct(
        key.alias("_key"), *alias_columns(merge_aggregates({**sums, **maxima}))
    )
    boundaries = local_aggregates.groupBy("_range").agg(
        F.min(key).alias("_key"),
        max_by(end_state, struct(*keys, *order)).alias("_closing"),
    )
    partition_starts = boundaries.selectExpr("_range", "_key", "false AS _closes")
    partition_ends = boundaries.selectExpr("_range", "_closing.*", "true AS _closes")
    boundary_aggregates = _running_aggregates_by_window(
        partition_ends.unionByName(partition_starts, allowMissingColumns=True),
        ["_key"],
        ["_range", "_closes"],
        {name: col(name) for name in sums},
        {name: col(name) for name in maxima},
    )
    carry_df = boundary_aggregates.filter("NOT _closes").select(
        col("_range").alias("_into"), "_key", struct(*sums, *maxima).alias("_carry")
    )
    # Safe to broadcast: carry_df has one row per partition, regardless of table size.
    joined = local_aggregates.join(
        broadcast(carry_df),
        expr("_range = _into") & key.eqNullSafe(col("_key")),
        "left",
    )
    merged = joined.withColumns(
        merge_aggregates({name: col(f"_carry.{name}") for name in (*sums, *maxima)})
    )
    return merged.drop("_range", "_into", "_key", "_carry")


def _running_aggregates_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        name: coalesce(F.sum(value).over(preceding_window), lit(0))
        for name, value in sums.items()
    }
    return df.withColumns(
        running_sums
        | {name: F.max(value).over(preceding_window) for name, value in maxima.items()}
    )


def with_running_totals(
    df: DataFrame, order: Sequence[str], **sums: Column
) -> DataFrame:
    """Add the named running sums over all preceding rows in the table, excluding the current row."""
    return _running_aggregates_by_range(
        df.withColumn("_all", lit(0)), ["_all"], order, sums, {}
    ).drop("_all")


def rank_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    crowding: KeySkew | None = None,
) -> DataFrame:
    """Add a 1-based row number within each key, sorted by `order`."""
    return with_running_aggregates(
        df, keys, order, crowding, sums={output_col: lit(1)}
    ).withColumn(output_col, expr(f"{output_col} + 1"))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    crowding: KeySkew | None = None,
) -> DataFrame:
    """Add a `previous` struct with the `order` and `columns` values of the key's preceding row, or null if none."""
    return with_running_aggregates(
        df, keys, order, crowding, maxima={"previous": struct(*order, *columns)}
    )


def with_prefix_fold(
    df: DataFrame,
    key: str,
    combine: Callable[[Column, Column], Column],
    identity: Column,
    max_rows_per_key: int,
    needed_if: str | None = None,
) -> DataFrame:
    """Add `folded`, the left fold of `step` over each key's preceding rows (an exclusive prefix scan).

    This generalizes `with_running_aggregates` to any associative `combine`. The `position` column must
    number each key's rows from 0, and no key may exceed `max_rows_per_key` rows. Rows are folded in
    small blocks, and the block results are folded recursively. If the boolean column `needed_if` is
    not true for any of a key's rows, the fold may be skipped and return nulls for that key.
    """
    block_size = max(
        2,
        min(
            (
                _MAX_UNBLOCKED_FOLD_ROWS
                if max_rows_per_key <= _MAX_UNBLOCKED_FOLD_ROWS
                else _FOLD_BLOCK_SIZE
            ),
            get_max_group_rows(df.sparkSession),
        ),
    )
    row_struct = struct(
        "position",
        *(column for column in df.columns if column not in (key, "position")),
    )
    blocks = df.groupBy(key, expr(f"position div {block_size} AS position")).agg(
        sort_array(collect_list(row_struct)).alias("rows")
    )
    if max_rows_per_key <= block_size:
        blocks = blocks.withColumn("folded", identity)
    else:
        blocks = materialize(blocks)
        # Only a full block can be followed by another, so keys with few rows skip the recursion.
        full_blocks = blocks.filter(f"size(rows) = {block_size}")
        block_totals = full_blocks.select(
            key, "position", aggregate("rows.step", identity, combine).alias("step")
        )
        block_prefixes = with_prefix_fold(
            block_totals, key, combine, identity, max_rows_per_key // block_size
        ).select(
            key,
            expr("position + 1 AS position"),
            combine(col("folded"), col("step")).alias("folded"),
        )
        blocks = blocks.join(block_prefixes, [key, "position"], "left").withColumn(
            "folded", coalesce("folded", identity)
        )

    partial_results = aggregate(
        "rows.step",
        array("folded"),
        lambda acc, step: array_append(acc, combine(element_at(acc, -1), step)),
    )
    if needed_if is not None:
        is_only_block = expr(f"position = 0 AND size(rows) < {block_size}")
        needs_fold = ~is_only_block | array_contains(f"rows.{needed_if}", True)
        partial_results = when(needs_fold, partial_results).otherwise(array())
    exploded = blocks.select(
        key, inline(arrays_zip("rows", partial_results.alias("folded")))
    )
    return exploded.filter("rows IS NOT NULL").selectExpr(key, "rows.*", "folded")
