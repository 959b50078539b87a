"""Snapshot tables compress so well that broadcast decisions must not be based on their file size."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from carryover import migrate_csv_files
from carryover.operators.reshape import append_rows
from carryover.plans.rehearsals import build_person_summary
from carryover.repairs.rollback import roll_back_load
from carryover.runtime.session import get_broadcast_threshold, measured_broadcasts
from carryover.schema import get_key_column
from carryover.sources.snapshot import publish_snapshot, read_snapshot
from carryover.sources.target import Target
from tests.support.folders import RECEIVED_AT, to_csv_line
from tests.test_scaling import get_executed_plan

BROADCAST_LIMIT = 200_000
# At 16 bytes or more per row, this many ids far exceed the broadcast threshold in memory but stay below it on disk.
N_PEOPLE = 30_000


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_LIMIT))
    session.conf.set("spark.sql.sources.fileCompressionFactor", "1")
    return session


@pytest.fixture(scope="module")
def folder(session, tmp_path_factory):
    tables = Target.of(session, {}).open()
    path = str(tmp_path_factory.mktemp("delivery"))
    for name in ("pessoa", "pessoafisica", "cli", "login"):
        tables[name] = append_rows(
            tables[name],
            session.range(1, N_PEOPLE + 1, 1, 1).toDF(get_key_column(name)),
        )
    publish_snapshot(tables, path)
    return path


def test_person_summary_does_not_broadcast_snapshot_tables(session, folder):
    summary_df = build_person_summary(read_snapshot(session, folder))
    assert "BroadcastExchange" not in get_executed_plan(summary_df)
    assert summary_df.count() == N_PEOPLE


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Record the row count of each broadcast in a write's initial plan, before AQE has runtime statistics."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def record_broadcasts(node) -> None:
        if (
            node.nodeName() == "BroadcastExchange"
            and "Exchange" not in node.child().toString()
        ):
            scans = node.child().collectLeaves()
            row_counts.extend(
                count_scan_rows(scans.apply(i)) for i in range(scans.size())
            )
        elif "BroadcastExchange" in node.toString():
            for i in range(node.children().size()):
                record_broadcasts(node.children().apply(i))

    def count_scan_rows(scan) -> int:
        files = (
            scan.relation().inputFiles()
            if scan.nodeName().startswith("Scan parquet")
            else []
        )
        return sum(pq.read_metadata(urlparse(file).path).num_rows for file in files)

    def record_and_write(writer: DataFrameWriter, *args, **options):
        plan = writer._df._jdf.queryExecution().executedPlan()
        if plan.nodeName() == "AdaptiveSparkPlan":
            record_broadcasts(plan.initialPlan())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return row_counts


def test_load_does_not_broadcast_target_snapshot(
    session, folder, tmp_path, broadcast_rows
):
    (tmp_path / "csv").mkdir()
    # The customer is synthetic test data.
    (tmp_path / "csv/a.csv").write_text(
        to_csv_line(name="Ana Lima", username="ana") + "\n"
    )
    snapshot = migrate_csv_files(
        session, str(tmp_path / "csv"), folder, str(tmp_path / "out"), 2.5, RECEIVED_AT
    )
    assert max(broadcast_rows, default=0) < N_PEOPLE
    assert snapshot["cli"].count() == N_PEOPLE + 1


def test_overlapping_jobs_preserve_broadcast_threshold_and_restore_config(session):
    original_conf = session.conf.getAll
    first_context = measured_broadcasts(session)
    second_context = measured_broadcasts(session)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert (
            int(session.conf.get("spark.sql.autoBroadcastJoinThreshold"))
            < BROADCAST_LIMIT
        )
        assert (
            int(session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold"))
            == BROADCAST_LIMIT
        )
        assert get_broadcast_threshold(session) == BROADCAST_LIMIT
    assert session.conf.getAll == original_conf


def test_rollback_does_not_broadcast_snapshots(
    session, folder, tmp_path, broadcast_rows
):
    snapshot = read_snapshot(session, folder)
    rolled_back = roll_back_load(
        Target.of(session, {}), snapshot, snapshot, str(tmp_path)
    )
    assert max(broadcast_rows, default=0) < N_PEOPLE
    assert (
        rolled_back["rolled_back_rows"].filter("outcome = 'removed'").count()
        == 4 * N_PEOPLE
    )
