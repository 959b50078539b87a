"""Tests for appending rows to a delivery and reading them back."""

from __future__ import annotations

from carryover.sources.snapshot import SnapshotDraft
from tests.support.compare import collect_sorted_tuples
from tests.support.metrics import stage_figures


def test_append_and_read_writes_once_and_returns_only_new_rows_across_compaction(
    spark, tmp_path
):
    rows_written = []
    for n in range(9):
        draft = SnapshotDraft(spark, str(tmp_path))
        with stage_figures(
            spark, lambda stage: stage.outputRecords()
        ) as rows_per_stage:
            appended_df = draft.append_and_read("ids", spark.range(n, n + 1, 1, 1))
        rows_written.append(sum(rows_per_stage))
        assert collect_sorted_tuples(appended_df) == [(n,)]
        assert collect_sorted_tuples(draft.commit()["ids"]) == [
            (i,) for i in range(n + 1)
        ]
    assert rows_written == [1] * 7 + [1 + 8, 1]
