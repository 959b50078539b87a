"""Pair each document with the next one by id, without a single-partition window."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    from_json,
    lead,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from carryover.llm.corpus import text_or_empty
from carryover.llm.sharding import with_interval_index
from carryover.runtime.session import get_shuffle_partitions

_RANGES_PER_PARTITION = 8


def with_next_row(docs: DataFrame, **derived: Column) -> DataFrame:
    """Return `doc_id`, `text`, the `derived` columns, and a `next` struct of the next row's text and derived columns.

    Rows are ordered by id (nulls last) and then text, wrapping around from the last row to the first. Null
    texts are treated as empty, duplicate rows are kept, and other columns are ignored. A single row is paired
    with itself, and empty input gives empty output. Texts of any length are shuffled once, by id range, so
    rows with the same id stay together.
    """
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    rows = docs.select("doc_id", text_or_empty().alias("text"), sort_key.alias("rank"))
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    probabilities = from_json(
        lit(json.dumps([index / n_ranges for index in range(1, n_ranges)])),
        "array<double>",
    )
    min_key, quantiles = rows.agg(
        F.min("rank"), percentile_approx("rank", probabilities, 10 * n_ranges)
    ).first()
    # Each range must start at an existing id. Quantiles are computed as doubles, so drop any that may be rounded.
    range_starts = (
        sorted({min_key, *(start for start in quantiles if abs(start) < 2**53)})
        if quantiles
        else [0]
    )

    # Copy the first rows of each range into the previous range, so that lead() works across range boundaries.
    overlap_flags = when(
        col("rank").isin(range_starts), array(lit(False), lit(True))
    ).otherwise(array(lit(False)))
    bucketed = with_interval_index(rows, "rank", range_starts, "range").withColumn(
        "borrowed", explode(overlap_flags)
    )
    bucketed = bucketed.withColumn(
        "range",
        pmod(col("range") - col("borrowed").cast("int"), lit(len(range_starts))),
    )
    sort_cols = ("borrowed", asc_nulls_last("doc_id"), "text")
    sorted_rows = (
        bucketed.repartition("range")
        .sortWithinPartitions("range", *sort_cols)
        .withColumns(derived)
    )
    next_row = lead(struct("text", *derived)).over(
        Window.partitionBy("range").orderBy(*sort_cols)
    )
    return (
        sorted_rows.withColumn("next", next_row)
        .filter("NOT borrowed")
        .select("doc_id", "text", *derived, "next")
    )
