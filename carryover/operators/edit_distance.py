"""Edit-distance similarity self-join that avoids comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and at nearly
the same position in the other string (Li, Deng, Wang and Feng, "Pass-Join", 2011). Strings are
therefore only compared within buckets that share a segment. When a bucket is large, such as for a
common first name, the remaining substrings are still within k edits, so it is split recursively.

Nearly all segments occur in only one string. To avoid shuffling them, rows are partitioned by group
before the first split. Only the segments of skewed groups are shuffled across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, count, expr

from carryover.operators.crowding import KeySkew
from carryover.operators.joins import lookup, materialize_with_join_hint
from carryover.operators.reshape import aggregate, union_all
from carryover.runtime.scratch import materialize, materialize_measuring
from carryover.runtime.session import get_shuffle_partitions

# Each row expands to about 15 entries, which a task should be able to sort without spilling.
_ROWS_PER_TASK = 100_000
_BUCKET_AGGREGATES = {
    "n_entries": "count(*)",
    "n_probes": "count(gap)",
    "first_id": "min(id)",
    "last_id": "max(id)",
}
_CANDIDATE_BUCKET_FILTER = "first_id < last_id AND n_probes BETWEEN 1 AND n_entries - 1"


def find_similar_pairs(
    df: DataFrame,
    on: Sequence[str],
    text_col: str,
    max_edits: int,
    max_bucket_size: int = 64,
) -> DataFrame:
    """Return all row pairs that match on `on` and whose `text_col` values are 1 to `max_edits` edits apart.

    Rows must be unique by `on` and `text_col`. The result holds the two rows as structs `a` and `b`,
    where `a` has the text that sorts first, and their `distance`. `max_bucket_size` only affects performance.
    """
    with_ids = df.selectExpr("struct(*) AS row", "monotonically_increasing_id() AS id")
    materialized, metrics = materialize_measuring(with_ids, n_rows=count("*"))
    n_tasks = max(
        get_shuffle_partitions(df.sparkSession), metrics["n_rows"] // _ROWS_PER_TASK
    )
    group_cols_sql = ", ".join(f"row.{key}" for key in on)
    rows = materialized.selectExpr("*", f"xxhash64({group_cols_sql}) AS group_key")
    # Each string is indexed at its own length (null gap) and probes strings 0 to k characters longer.
    gaps_sql = ", ".join(["NULL", *map(str, range(max_edits + 1))])

    def build_initial_buckets(rows: DataFrame, skew: KeySkew) -> DataFrame:
        rows = rows if skew.any else rows.repartition(n_tasks, "group_key")
        entries = rows.selectExpr(
            "*",
            "group_key AS bucket",
            f"row.{text_col} AS rest",
            f"explode(array({gaps_sql})) AS gap",
        )
        return (
            _filter_candidate_buckets if skew.any else _filter_candidate_buckets_locally
        )(_split_by_segment(entries, max_edits)).drop("group_key")

    pair_dfs, entries = [], KeySkew.measure(rows, ["group_key"]).apart(
        ["group_key"], build_initial_buckets, rows
    )
    while True:
        # Stop splitting once at most k characters remain, as every pair in the bucket is then a match.
        too_large = expr(
            f"n_entries > {max_bucket_size} AND length(rest) + coalesce(gap, 0) > {max_edits}"
        )
        candidates = entries.withColumn("too_large", too_large)
        candidates, metrics = materialize_measuring(
            candidates.drop("n_entries"), again=bool_or("too_large")
        )
        pair_dfs.append(
            _compare(candidates.filter("NOT too_large"), on, text_col, max_edits)
        )
        if not metrics["again"]:
            return union_all(pair_dfs).distinct()
        entries = _filter_candidate_buckets(
            _split_by_segment(
                _strip_common_affixes(candidates.filter("too_large")), max_edits
            )
        )


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets that can produce a candidate pair, and add the bucket size as `n_entries`."""
    bucket_stats = aggregate(entries, ["bucket"], **_BUCKET_AGGREGATES)
    buckets, join_hint = materialize_with_join_hint(
        bucket_stats.filter(_CANDIDATE_BUCKET_FILTER).select("bucket", "n_entries")
    )
    return lookup(entries, buckets.hint(join_hint), ["bucket"], "inner")


def _filter_candidate_buckets_locally(entries: DataFrame) -> DataFrame:
    """Apply `_filter_candidate_buckets` logic without a shuffle to entries already partitioned by `group_key`."""
    bucket_window = Window.partitionBy("bucket", "group_key")
    with_stats = entries.withColumns(
        {
            name: expr(agg_sql).over(bucket_window)
            for name, agg_sql in _BUCKET_AGGREGATES.items()
        }
    )
    return with_stats.filter(_CANDIDATE_BUCKET_FILTER).select(
        *entries.columns, "n_entries"
    )


def _split_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one bucket per segment, removing that segment from `rest`."""
    n_segments = max_edits + 1

    def build_segments_sql(gap: int | None) -> str:
        # Segment i can be the unchanged one, with at most i edits before it and k - i after it.
        segment_structs = [
            f"named_struct('segment', {i}, 'shift', {shift})"
            for i in range(n_segments)
            for shift in range(-i, i + 1)
            if (shift == 0 if gap is None else abs(shift + gap) <= max_edits - i)
        ]
        return f"array({', '.join(segment_structs)})"

    when_clauses = " ".join(
        f"WHEN {gap} THEN {build_segments_sql(gap)}" for gap in range(n_segments)
    )
    return (
        entries.selectExpr(
            "*",
            "length(rest) + coalesce(gap, 0) AS size",
            f"inline(CASE gap {when_clauses} ELSE {build_segments_sql(None)} END)",
        )
        .selectExpr(
            "*",
            f"int(size * segment div {n_segments}) + shift AS start",
            f"int(size * (segment + 1) div {n_segments}) + shift AS stop",
        )
        .filter("start >= 0 AND stop <= size - coalesce(gap, 0)")
        .selectExpr(
            *(column for column in entries.columns if column not in ("bucket", "rest")),
            "xxhash64(bucket, size, segment, substr(rest, start + 1, stop - start)) AS bucket",
            "left(rest, start) || substr(rest, stop + 1) AS rest",
        )
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all entries in a bucket, which preserves edit distances.

    Splitting on a common affix would only duplicate the bucket. A bucket's common prefix is the
    common prefix of its minimum and maximum strings.
    """

    def common_prefix_length_sql(text_sql: str) -> str:
        min_text = f"min({text_sql})"
        max_text = f"max({text_sql})"
        return f"array_max(filter(sequence(0, length({min_text})), n -> startswith({max_text}, left({min_text}, n))))"

    prefix_length = common_prefix_length_sql("rest")
    suffix_length = common_prefix_length_sql("reverse(rest)")
    affix_lengths = aggregate(
        entries,
        ["bucket"],
        head=prefix_length,
        tail=suffix_length,
        shortest="min(length(rest))",
    )
    stripped_sql = (
        "substr(rest, head + 1, length(rest) - least(head + tail, shortest)) AS rest"
    )
    return materialize(
        lookup(entries, affix_lengths, ["bucket"]).selectExpr(
            "row", "id", "gap", "bucket", stripped_sql
        )
    )


def _compare(
    entries: DataFrame, on: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    index_entries = entries.filter("gap IS NULL").selectExpr("bucket", "row AS x")
    probe_entries = entries.filter("gap IS NOT NULL").selectExpr("bucket", "row AS y")
    return (
        index_entries.join(probe_entries, "bucket")
        .filter(
            " AND ".join(
                [f"x.{text_col} <> y.{text_col}", *(f"x.{key} = y.{key}" for key in on)]
            )
        )
        .selectExpr(
            f"if(x.{text_col} < y.{text_col}, x, y) AS a",
            f"if(x.{text_col} < y.{text_col}, y, x) AS b",
            f"levenshtein(x.{text_col}, y.{text_col}, {max_edits}) AS distance",
        )
        .filter("distance > 0")
    )
