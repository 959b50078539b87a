"""Partition a corpus into shards, minimizing the size of the largest shard.

Documents are ordered by text hash, which shuffles them and makes identical texts adjacent. A shard
may only end at a boundary between two groups of identical texts. The minimum feasible capacity is
found by binary search, testing each candidate with greedy packing, and the corpus is then split
within that capacity.

Sizes, offsets and boundaries are computed with Spark built-in functions only. The search collects a
coarse sample of the boundaries and refines it only where a split can fall, until the capacity is exact.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    floor,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from carryover.llm.corpus import materialize, text_bytes, unwrap_row, wrap_row
from carryover.operators.ordering import rank_within_key, with_running_totals
from carryover.operators.reshape import aggregate
from carryover.runtime.session import get_shuffle_partitions

_GROUP_KEY = ["text_hash", "text_crc32"]
_SHARD_SLOT_COLUMNS = ["shard", "slot"]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    row_bytes: int = 16,
    tolerance: int = 0,
    resolution: int = 8_192,
) -> DataFrame:
    """Return one row (doc_id, size, text_crc32, shard, slot) per document, with zero-based slots.

    A document's size is the UTF-8 byte length of its text plus `row_bytes`. Null text is treated as
    empty. Null ids and duplicate rows are assigned slots like any other row, identical texts are
    ordered by id, and other columns are ignored. Shards are only left empty if there are fewer groups
    than shards. Texts are never truncated, and empty input produces empty output.

    The largest shard exceeds the optimum by at most `tolerance` bytes. Each refinement pass collects
    about `resolution` rows. The number of passes grows with the square of `n_shards` and the logarithm
    of the corpus size, so allow some tolerance for many thousands of shards.
    """
    if n_shards < 1 or row_bytes < 1:
        raise ValueError("n_shards and row_bytes must be positive")
    text = text_bytes()
    doc_sizes = docs.select(
        "doc_id",
        (length(text).cast("bigint") + row_bytes).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
        monotonically_increasing_id().alias("arrival"),
    )
    doc_offsets = with_running_totals(
        materialize(doc_sizes),
        [*_GROUP_KEY, "doc_id", "arrival"],
        position=col("size"),
        place=lit(1),
    )
    groups = aggregate(
        doc_offsets,
        _GROUP_KEY,
        position="min(position)",
        place="min(place)",
        size="sum(size)",
        n_rows="count(*)",
    )

    boundaries = _GroupBoundaries.of(materialize(groups.drop(*_GROUP_KEY)), resolution)
    starts = boundaries.even_starts(
        n_shards, boundaries.least_capacity(n_shards, tolerance)
    )
    assigned = with_interval_index(doc_offsets, "position", starts, "shard")
    slot = col("place") - get(
        _array_literal([boundaries.places[start] for start in starts]), "shard"
    )
    return assigned.select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents as Parquet to the new directory `path`, partitioned by `shard`.

    Each task writes a range of slots, so a large shard is spread over many tasks. Reading a shard's files
    in name order yields its rows in `slot` order. Existing `shard` and `slot` columns are overwritten, and
    empty input creates no partition directories. Rows with the same id and text fill their slots in any order.
    """
    key = ["doc_id", "text_crc32"]
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    row_id = monotonically_increasing_id().alias("arrival")
    rows = materialize(
        wrap_row(docs, col("doc_id"), crc32(text_bytes()).alias("text_crc32"), row_id)
    )
    join_key = struct(*key, "repeat").alias("identity")
    rows = rank_within_key(rows, key, ["arrival"], "repeat").select(join_key, "row")
    slots = rank_within_key(assignment, key, _SHARD_SLOT_COLUMNS, "repeat").select(
        join_key, *_SHARD_SLOT_COLUMNS
    )
    # Range-partition the narrow slots table, since sampling range bounds after the join would run the join twice.
    slots = materialize(
        slots.repartitionByRange(n_tasks, *_SHARD_SLOT_COLUMNS).withColumn(
            "task", spark_partition_id()
        )
    )
    partitioned = rows.join(slots, "identity").repartitionById(n_tasks, "task")
    sharded = unwrap_row(partitioned, shard=col("shard"), slot=col("slot"))
    sharded.sortWithinPartitions(*_SHARD_SLOT_COLUMNS).write.partitionBy(
        "shard"
    ).parquet(path)


@dataclass
class _GroupBoundaries:
    """The group boundaries collected so far, as byte offsets.

    `places` maps each known boundary to the number of rows before it, and `seen` lists them in order.
    `blurred` holds the unresolved intervals: it maps a known boundary to the next one wherever
    uncollected boundaries lie between the two.
    """

    groups: DataFrame
    resolution: int
    places: dict[int, int]
    seen: list[int]
    blurred: dict[int, int]

    @classmethod
    def of(cls, groups: DataFrame, resolution: int) -> _GroupBoundaries:
        total_bytes, n_rows = groups.selectExpr(
            "coalesce(sum(size), 0)", "coalesce(sum(n_rows), 0)"
        ).first()
        boundaries = cls(
            groups, resolution, {0: 0, total_bytes: n_rows}, [], {0: total_bytes}
        )
        boundaries._zoom([0])
        return boundaries

    def least_capacity(self, n_shards: int, tolerance: int) -> int:
        """Return the minimum feasible capacity, within `tolerance`, by tightening an upper and a lower bound.

        The upper bound splits only at known boundaries. The lower bound may also split anywhere in an
        unresolved interval.
        """
        while True:
            upper_bound = self._search(n_shards, self._surely_reach)
            lower_bound = self._search(n_shards, self._maybe_reach)
            if upper_bound - lower_bound <= tolerance:
                return upper_bound
            earliest = self._fill(n_shards, lower_bound, self._surely_reach)
            latest = self._fill(n_shards, upper_bound, self._maybe_reach)
            starts_to_refine = [
                start
                for start, end in sorted(self.blurred.items())
                if (split := bisect_right(latest, start)) < len(latest)
                and earliest[split] < end
            ]
            self._zoom(starts_to_refine[: max(self.resolution // 4, 1)])

    def even_starts(self, n_shards: int, capacity: int) -> list[int]:
        """Return each shard's start offset, spreading the slack since greedy packing would underfill the last shard."""
        offsets, last = self.seen, len(self.seen) - 1
        earliest = [last]
        for _ in range(n_shards - 1):
            earliest.append(bisect_left(offsets, offsets[earliest[-1]] - capacity))
        splits = [0]
        for remaining_shards in range(n_shards - 1, 0, -1):
            start = offsets[splits[-1]]
            target = start + (offsets[last] - start) // (remaining_shards + 1)
            above = bisect_left(offsets, target)
            nearest = min(
                max(above - 1, 0), above, key=lambda index: abs(offsets[index] - target)
            )
            non_empty_split = min(
                max(min(nearest, last - remaining_shards), splits[-1] + 1), last
            )
            splits.append(
                min(
                    max(non_empty_split, earliest[remaining_shards]),
                    bisect_right(offsets, start + capacity) - 1,
                )
            )
        return [offsets[split] for split in splits]

    def _surely_reach(self, position: int) -> int:
        return self.seen[bisect_right(self.seen, position) - 1]

    def _maybe_reach(self, position: int) -> int:
        boundary = self._surely_reach(position)
        return position if boundary in self.blurred else boundary

    def _fill(
        self, n_shards: int, capacity: int, floor_boundary: Callable[[int], int]
    ) -> list[int]:
        """Return the shard boundaries produced by greedily packing each shard up to `capacity`."""
        splits = [0]
        for _ in range(n_shards):
            splits.append(floor_boundary(splits[-1] + capacity))
        return splits

    def _search(self, n_shards: int, floor_boundary: Callable[[int], int]) -> int:
        total_bytes = self.seen[-1]
        return bisect_left(
            range(total_bytes),
            total_bytes,
            key=lambda capacity: self._fill(n_shards, capacity, floor_boundary)[-1],
        )

    def _zoom(self, starts: Sequence[int]) -> None:
        """Split the unresolved intervals at `starts` into bins, and collect each bin's first and last boundary."""
        ends = [self.blurred.pop(start) for start in starts]
        n_bins = max(self.resolution // len(starts), 4)
        start = get(_array_literal(starts), "blur")
        end = get(_array_literal(ends), "blur")
        position = col("position")
        inner_groups = with_interval_index(
            self.groups, "position", starts, "blur"
        ).filter((position > start) & (position < end))
        bins = aggregate(
            inner_groups.withColumn(
                "cell", floor((position - start) / (end - start) * n_bins)
            ),
            ["blur", "cell"],
            first="min(position)",
            last="max(position)",
            first_place="min(place)",
            last_place="max(place)",
            n_borders="count(*)",
        )
        for row in bins.collect():
            self.places |= {row.first: row.first_place, row.last: row.last_place}
            if row.n_borders > 2:
                self.blurred[row.first] = row.last
        self.seen = sorted(self.places)


def with_interval_index(
    df: DataFrame, column: str, starts: Sequence[int], output_col: str
) -> DataFrame:
    """Add the index of the last value in the ascending `starts` that is at most `column`, or 0 if there is none.

    The binary search is a single expression. If it were a chain of projections, a filter pushed down
    through it would grow exponentially.
    """
    starts_array = _array_literal(starts)
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        candidate = (index + step).cast("int")
        return when(get(starts_array, candidate) <= col(column), candidate).otherwise(
            index
        )

    return df.withColumn(output_col, F.aggregate(steps, lit(0), advance))


def _array_literal(values: Sequence[int]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<bigint>")
