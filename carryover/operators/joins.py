"""Equi-joins that never fan out rows. Null join keys never match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    struct,
    upper,
)

from carryover.operators.crowding import KeySkew
from carryover.operators.ordering import rank_within_key
from carryover.operators.reshape import aggregate
from carryover.runtime.scratch import materialize_measuring
from carryover.runtime.session import get_broadcast_threshold

_BLOOM_FILTER_WORDS = 1 << 19
# SQL templates for the size in bytes of variable-length types.
_BYTE_SIZE_SQL = {
    "string": "octet_length({})",
    "binary": "octet_length({})",
    "array<int>": "4 * array_size({})",
}


def lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a lookup table with one row per key.

    Spark broadcasts the table if it is small at runtime, and otherwise splits the skewed partitions
    of `df`. Skew join optimization requires both sides to come directly from a shuffle, which is not
    the case after an aggregation on the same keys. Null-safe equality gives the join different key
    expressions, which forces that shuffle.
    """
    value_cols = [column for column in table.columns if column not in on]
    lookup_df = table.filter(_all_not_null_sql(on)).selectExpr(
        *(f"{key} AS _other_{key}" for key in on), *value_cols
    )
    joined = df.join(
        lookup_df, expr(" AND ".join(f"{key} <=> _other_{key}" for key in on)), how
    )
    return joined.drop(*(f"_other_{key}" for key in on))


def materialize_with_join_hint(table: DataFrame) -> tuple[DataFrame, str]:
    """Materialize a flat table and return it with a join hint: 'broadcast' if it is small, else 'merge'.

    Use this for joins to exploded rows. Spark estimates their size from before the explode, so
    without a hint it might broadcast the exploded side instead.
    """
    size_exprs = (
        f"16 + coalesce({_BYTE_SIZE_SQL.get(dtype, '0').format(name)}, 0)"
        for name, dtype in table.dtypes
    )
    materialized, metrics = materialize_measuring(
        table, size=expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
    )
    return materialized, (
        "broadcast"
        if metrics["size"] <= get_broadcast_threshold(table.sparkSession)
        else "merge"
    )


def lookup_by_id(
    df: DataFrame, table: DataFrame, key: str, first_new_id: int, how: str = "left"
) -> DataFrame:
    """Run a `lookup` optimized for mostly new IDs (>= `first_new_id`) in `df` and mostly old IDs in `table`.

    If the table's rows with new IDs are small enough to broadcast, only rows with old IDs are shuffled.
    """
    is_old = col(key) < first_new_id
    new_table_rows, join_hint = materialize_with_join_hint(table.filter(~is_old))
    joined_new = df.filter(~is_old | isnull(key)).join(
        new_table_rows.hint(join_hint), key, how
    )
    return lookup(df.filter(is_old), table.filter(is_old), [key], how).unionByName(
        joined_new
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Use this before a selective join on wide rows. The Bloom filter has at most 2^19 64-bit words,
    regardless of the size of `keys_df`. It drops about 90% of non-matching rows for up to roughly
    five million keys, and degrades beyond that. Key types must match on both sides.
    """
    hash_sql = f"xxhash64({', '.join(on)})"
    word_index = f"shiftrightunsigned({hash_sql}, 18) % {_BLOOM_FILTER_WORDS}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = aggregate(
        keys_df.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits"),
        ["_word"],
        _bits="bit_or(_bits)",
    )
    return df.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        "left_semi",
    )


def exclude_existing(
    df: DataFrame, existing: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `existing` (left anti join)."""
    return lookup(df, existing.selectExpr(*on).distinct(), on, "left_anti")


def keep_members(df: DataFrame, members: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `members` (left semi join)."""
    return lookup(df, members.selectExpr(*on).distinct(), on, "left_semi")


def flag_members(
    df: DataFrame, members: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key is in `members`."""
    joined = lookup(
        df,
        members.selectExpr(*on).distinct().selectExpr(*on, f"true AS {output_col}"),
        on,
    )
    return joined.withColumn(output_col, isnotnull(output_col))


def lookup_by_name(
    df: DataFrame,
    column: str,
    dimension: DataFrame,
    name: str,
    id_column: str,
    ignore_case: bool = False,
) -> DataFrame:
    """Add the minimum `id_column` of the dimension rows whose `name` equals `column`, or null if none match."""
    normalize = upper if ignore_case else col
    min_ids = dimension.groupBy(normalize(name).alias("_name")).agg(
        F.min(id_column).alias(id_column)
    )
    return lookup(df.withColumn("_name", normalize(column)), min_ids, ["_name"]).drop(
        "_name"
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
    having: str = "true",
    **aggregates: Column | str,
) -> DataFrame:
    """Add per-key aggregates to each row, or nulls if the group does not satisfy `having`.

    The aggregates are computed map-side and joined back, which reads `df` twice. The join is salted:
    each row gets one of 64 salts derived from `row_id`. Each aggregate row is replicated only for the
    salts its key uses, so hot keys are spread across tasks at no extra cost for rare keys.
    """
    salted = df.withColumn(
        "_salt", expr(f"shiftleft(1L, pmod(hash({', '.join(row_id)}), 64))")
    )
    groups = aggregate(salted, keys, _salts="bit_or(_salt)", **aggregates).filter(
        having
    )
    used_salts_sql = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), salt -> (_salts & salt) <> 0)"
    explode_salts_sql = (
        f"explode(if(bit_count(_salts) = 1, array(_salts), {used_salts_sql})) AS _salt"
    )
    return lookup(
        salted,
        groups.selectExpr(*keys, *aggregates, explode_salts_sql),
        [*keys, "_salt"],
    ).drop("_salt")


def with_key_count(
    df: DataFrame, keys: Sequence[str], row_id: Sequence[str], output_col: str
) -> DataFrame:
    """Add the row count for each row's key. Only duplicate keys are joined back."""
    return with_group_aggregates(
        df, keys, row_id, f"{output_col} > 1", **{output_col: "count(*)"}
    ).fillna(1, output_col)


def pair_by_rank(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
    how: str = "inner",
    crowding: KeySkew | None = None,
) -> DataFrame:
    """Join the k-th left row of each key to the k-th right row (FIFO matching).

    `how` is 'inner' or 'left'. The two sides must share no columns other than `on`. They are ranked
    together, so non-skewed keys are shuffled once and remain partitioned by `on`.
    """
    right_cols = [column for column in right.columns if column not in on]
    unioned = left.selectExpr("*", "true AS _left").unionByName(
        right.filter(_all_not_null_sql(on)).selectExpr("*", "false AS _left"),
        allowMissingColumns=True,
    )

    def pair_rows(rows: DataFrame, crowding: KeySkew) -> DataFrame:
        rows = crowding.gather(rows, on)
        ranked = rank_within_key(
            rows, [*on, "_left"], [*left_order, *right_order], "_rank", crowding
        )
        right_match = lag(struct(*right_cols)).over(
            Window.partitionBy(*on, "_rank").orderBy("_left")
        )
        filter_sql = {"left": "_left", "inner": "_partner IS NOT NULL"}[how]
        return (
            ranked.withColumn("_partner", right_match)
            .filter(filter_sql)
            .selectExpr(*left.columns, "_partner.*")
        )

    return (crowding or KeySkew.measure(unioned, on)).apart(on, pair_rows, unioned)


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)
