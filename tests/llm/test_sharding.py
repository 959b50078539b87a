from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import pyarrow.parquet as pq
import pytest

from carryover.llm import queries
from carryover.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    uses_python_worker,
    assert_same_multiset,
    with_clashing_columns,
)


def least_capacity(sizes: list[int], n_shards: int) -> int:
    """Return the smallest possible maximum shard size, using dynamic programming over all contiguous splits."""
    prefix_sums = best = [0, *accumulate(sizes)]
    for _ in range(n_shards - 1):
        best = [
            min(
                max(best[split], total - prefix_sums[split])
                for split in range(stop + 1)
            )
            for stop, total in enumerate(prefix_sums)
        ]
    return best[-1]


def check_shard_assignment(spark, rows, n_shards, tolerance=0, **options) -> list[int]:
    """Assign shards, assert the assignment invariants, and return the shard sizes."""
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    assignments = []
    assert not uses_python_worker(
        spark,
        lambda: assignments.extend(
            assign_shards(docs_df, n_shards, tolerance=tolerance, **options).collect()
        ),
    )
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_multiset(
        (row[:3] for row in assignments),
        ((doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_rows),
    )

    assignments.sort(key=lambda row: (row.shard, row.slot))
    slots_by_shard = defaultdict(list)
    size_by_shard = Counter()
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
        size_by_shard[row.shard] += row.size
    groups = [
        list(group)
        for _, group in groupby(assignments, lambda row: (row.shard, row.text_crc32))
    ]
    assert len(groups) == len({data for _, data in encoded_rows})
    assert list(slots_by_shard) == list(range(min(n_shards, len(groups))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    excess = max(size_by_shard.values()) - least_capacity(
        [sum(row.size for row in group) for group in groups], n_shards
    )
    assert 0 <= excess <= tolerance
    return list(size_by_shard.values())


def random_rows(count: int) -> list[tuple[int, str]]:
    rng = random.Random(count)
    return [(index, f"{index} " + "é" * rng.randrange(200)) for index in range(count)]


@pytest.mark.parametrize(("n_shards", "resolution"), [(1, 8_192), (7, 8), (12, 8_192)])
def test_minimizes_largest_shard_and_balances_sizes(
    either_session, n_shards, resolution
):
    shard_sizes = check_shard_assignment(
        either_session,
        random_rows(500) + EDGE_CASE_ROWS,
        n_shards,
        resolution=resolution,
    )
    assert max(shard_sizes) - min(shard_sizes) <= 2 * 420


def test_largest_shard_is_within_tolerance_of_optimum(spark):
    check_shard_assignment(spark, random_rows(400), 5, tolerance=3_000, resolution=8)


def test_skewed_duplicate_group_and_very_long_text_are_not_split(cramped):
    check_shard_assignment(
        cramped,
        random_rows(200)
        + [(1_000 + index, "copy " * 40) for index in range(100)]
        + [(0, "x" * 10**6)],
        6,
    )


def test_handles_fewer_groups_than_shards_and_empty_input(spark):
    check_shard_assignment(spark, EDGE_CASE_ROWS, 40)
    assert assign_shards(make_corpus_df(spark, []), 40).collect() == []


def test_each_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    rows = random_rows(200) + [(7, "copy")] * 100 + EDGE_CASE_ROWS
    docs_df = make_corpus_df(spark, rows)
    write_shards(docs_df, assign_shards(docs_df, 2), f"{tmp_path}/shards")
    written_rows = []
    for shard_dir in tmp_path.glob("shards/shard=*"):
        rows_per_file = [
            pq.read_table(path).to_pylist()
            for path in sorted(shard_dir.glob("*.parquet"))
        ]
        shard_rows = [row for file_rows in rows_per_file for row in file_rows]
        assert len(rows_per_file) > 1 and max(map(len, rows_per_file)) < len(rows) / 5
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += shard_rows
    assert_same_multiset(((row["doc_id"], row["text"]) for row in written_rows), rows)


def test_empty_input_writes_no_shards(spark, tmp_path):
    docs_df = make_corpus_df(spark, [])
    write_shards(docs_df, assign_shards(docs_df, 2), f"{tmp_path}/shards")
    assert not list(tmp_path.glob("shards/shard=*"))


def test_balanced_shards_query_splits_documents_into_forty_optimal_contiguous_shards(
    spark, small_dir
):
    text_by_id = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = (
        queries.balanced_shards(spark, small_dir).orderBy("shard", "slot").collect()
    )
    expected = (
        (doc_id, len(text.encode()) + 16, "bytes", None)
        for doc_id, text in text_by_id.items()
    )
    assert_same_multiset(
        ((row.doc_id, row.size, row.law, row.grown_shard) for row in actual), expected
    )
    group_sizes, shard_sizes = (
        [
            sum(row.size for row in rows)
            for _, rows in groupby(actual, lambda row: row[column])
        ]
        for column in ("text_crc32", "shard")
    )
    assert (len(shard_sizes), max(shard_sizes)) == (40, least_capacity(group_sizes, 40))
