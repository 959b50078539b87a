from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from carryover.errors import DeliveryError
from carryover.sources.snapshot import (
    SnapshotDraft,
    get_current_snapshot,
    publish_snapshot,
    read_snapshot,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import make_df


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "published")


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, list(pairs), "id long, cell string")


def test_publish_replaces_all_tables_and_keeps_previous_version_readable(
    spark, folder, rows, tmp_path
):
    first_snapshot = publish_snapshot({"a": rows((1, "x")), "b": rows((2, ""))}, folder)
    publish_snapshot({"a": rows((3, None)), "empty": rows()}, folder, note="second")
    current = read_snapshot(spark, folder)
    assert (current.version, sorted(current), current.properties) == (
        2,
        ["a", "empty"],
        {"note": "second"},
    )
    assert (
        collect_sorted_tuples(current["a"]) == [(3, None)]
        and current["empty"].schema == rows().schema
    )
    assert collect_sorted_tuples(first_snapshot["b"]) == [(2, "")]
    footers = [pq.ParquetFile(path).metadata for path in tmp_path.rglob("*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_failed_or_uncommitted_version_is_not_visible(spark, folder, rows):
    failing_tables = {
        "a": rows((2, "y")),
        "b": rows((2, "y")).selectExpr("id", "string(raise_error(cell)) AS cell"),
    }
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish_snapshot(failing_tables, folder)
    assert get_current_snapshot(spark, folder) is None
    publish_snapshot({"a": rows((1, "x"))}, folder)
    SnapshotDraft(spark, folder).replace("a", rows((2, "y")))
    assert collect_sorted_tuples(read_snapshot(spark, folder)["a"]) == [(1, "x")]


def test_conflicting_commit_of_same_version_is_rejected(spark, folder, rows):
    first_draft = SnapshotDraft(spark, folder)
    second_draft = SnapshotDraft(spark, folder)
    first_draft.replace("a", rows((1, "x")))
    first_draft.commit()
    with pytest.raises(DeliveryError, match="Another job"):
        second_draft.commit()
    assert list(read_snapshot(spark, folder)) == ["a"]


def test_staged_tables_are_reused_only_when_resuming_the_same_run(spark, folder, rows):
    SnapshotDraft(spark, folder, "run").replace("a", rows((1, "x")))
    assert SnapshotDraft(spark, folder, "other").reused == []
    assert collect_sorted_tuples(SnapshotDraft(spark, folder, "run").commit()["a"]) == [
        (1, "x")
    ]
    assert SnapshotDraft(spark, folder, "run").reused == []


def test_appends_and_upserts_accumulate_across_compaction(spark, folder, rows):
    expected = {}
    for version in range(11):
        changes = {
            version % 4: f"v{version}" if version % 3 else None,
            100 + version: "new",
        }
        expected |= changes
        draft = SnapshotDraft(spark, folder)
        draft.upsert("keyed", rows(*changes.items()), ["id"])
        draft.append("log", rows((0, "again")))
        snapshot = draft.commit()
        if version in (1, 7, 10):
            assert collect_sorted_tuples(snapshot["keyed"]) == sorted(expected.items())
    assert snapshot["log"].count() == 11
    assert (len(snapshot.stored["keyed"].parts), len(snapshot.stored["log"].parts)) == (
        4,
        4,
    )


def test_appends_use_tiered_compaction_and_unchanged_tables_are_not_rewritten(
    spark, folder, rows, monkeypatch
):
    monkeypatch.setattr("carryover.sources.snapshot._PARTS_PER_MERGE", 2)
    first_snapshot = publish_snapshot(
        {"fixed": rows((1, "x")), "keyed": rows((0, "x"), (1, "x"), (7, "x"))}, folder
    )
    for count in range(1, 10):
        draft = SnapshotDraft(spark, folder)
        draft.keep("fixed")
        draft.append("log", rows((count, None)))
        draft.upsert("keyed", rows((count % 3, f"v{count}")), ["id"])
        snapshot = draft.commit()
        assert len(snapshot.stored["log"].parts) == count.bit_count()
    assert collect_sorted_tuples(snapshot["log"], "id") == [
        (count,) for count in range(1, 10)
    ]
    assert snapshot.stored["fixed"] == first_snapshot.stored["fixed"]
    assert collect_sorted_tuples(snapshot["keyed"]) == [
        (0, "v9"),
        (1, "v7"),
        (2, "v8"),
        (7, "x"),
    ]
    assert snapshot.stored["keyed"].parts[0] == first_snapshot.stored["keyed"].parts[0]
    assert collect_sorted_tuples(read_snapshot(spark, folder, 2)["log"], "id") == [(1,)]
