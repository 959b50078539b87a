"""End-to-end job tests, from input files to a snapshot, compared row by row with the reference SQL."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carryover import migrate_csv_files, migrate_export, read_snapshot
from carryover.cli import main
from carryover.errors import DeliveryError, SchemaMismatchError, RejectedInputError
from carryover.plans import rehearsals
from carryover.schema import EXPORT_SCHEMA, TARGET_TABLES
from carryover.settings import STANDARD_LOAD
from carryover.sources.snapshot import get_current_snapshot
from tests.support.brute_force import read_tables, expected_tables_after_load
from tests.support.compare import (
    assert_same_rows,
    assert_same_tables,
    collect_dicts,
    run_named_sql,
    collect_sorted_tuples,
)
from tests.support.folders import (
    to_csv_line,
    make_export_rows,
    write_data_dir,
    write_table,
)

RUN_TIME = STANDARD_LOAD.run_time


class SimulatedFailure(Exception):
    pass


def make_failure_hook(*allowed_tables: str):
    requested_tables = []

    def hook(table: str) -> None:
        requested_tables.append(table)
        if table not in allowed_tables:
            raise SimulatedFailure

    hook.asked = requested_tables
    return hook


def get_max_id(rows: list[dict]) -> int:
    return max((next(iter(row.values())) for row in rows), default=0)


@pytest.fixture(scope="module")
def first_installation(small_dir, tmp_path_factory):
    inputs = read_tables(small_dir)
    seed_tables = {
        name: inputs[name] for name in ("customer_export", "base_vrfxtabhora")
    }
    return expected_tables_after_load(
        write_data_dir(tmp_path_factory.mktemp("installation"), **seed_tables)
    )


def test_resumed_run_matches_uninterrupted_run(spark, small_dir, tmp_path):
    job_args = (
        spark,
        f"{small_dir}/customer_export.parquet",
        small_dir,
        str(tmp_path),
        2.5,
        RUN_TIME,
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    with pytest.raises(SimulatedFailure):
        migrate_export(*job_args, before_storing=make_failure_hook("login", "uf"))
    assert get_current_snapshot(spark, str(tmp_path)) is None

    snapshot = migrate_export(*job_args)
    assert snapshot.properties["reused"] == ["login", "uf"]
    assert_same_tables(snapshot, expected_tables_after_load(small_dir))
    expected_bad_amounts = [
        (row["src_row"], row["field"])
        for row in run_named_sql(small_dir, "validate_export")
        if row["issue"] == "bad_amount"
    ]
    assert collect_sorted_tuples(
        snapshot["unreadable_amounts"], "src_row", "field"
    ) == sorted(expected_bad_amounts)
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


def test_changed_input_or_rate_invalidates_staged_tables(spark, tmp_path):
    def builds_person_table(rate: float) -> bool:
        hook = make_failure_hook("pessoa")
        with pytest.raises(SimulatedFailure):
            migrate_export(
                spark,
                export_path,
                None,
                str(tmp_path / "out"),
                rate,
                RUN_TIME,
                before_storing=hook,
            )
        return "pessoa" in hook.asked

    export_path = write_table(
        tmp_path / "export.parquet", make_export_rows({"username": "a"}), EXPORT_SCHEMA
    )
    assert [
        builds_person_table(2.5),
        builds_person_table(2.5),
        builds_person_table(3),
    ] == [True, False, True]
    write_table(
        tmp_path / "export.parquet", make_export_rows({"username": "b"}), EXPORT_SCHEMA
    )
    assert builds_person_table(2.5)


def test_rejected_input_writes_no_output(spark, tmp_path):
    common_args = (None, str(tmp_path / "out"), "2,5", RUN_TIME)
    pq.write_table(pa.table({"name": ["x"]}), tmp_path / "narrow.parquet")
    with pytest.raises(SchemaMismatchError):
        migrate_export(spark, str(tmp_path / "narrow.parquet"), *common_args)
    bad_amount_path = write_table(
        tmp_path / "bad.parquet",
        make_export_rows({"username": "a", "debit": "1,50"}),
        EXPORT_SCHEMA,
    )
    with pytest.raises(RejectedInputError):
        migrate_export(spark, bad_amount_path, *common_args, strict=True)
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text("too,short")
    with pytest.raises(RejectedInputError):
        migrate_csv_files(spark, str(tmp_path / "csv"), *common_args, strict=True)
    with pytest.raises(ValueError, match="must be a number"):
        migrate_csv_files(
            spark, str(tmp_path / "csv"), None, str(tmp_path / "out"), "two", RUN_TIME
        )
    with pytest.raises(DeliveryError, match="twice"):
        migrate_export(
            spark, bad_amount_path, f"file:{tmp_path}/csv/../out/", *common_args[1:]
        )
    assert not (tmp_path / "out").exists()


def test_cli_migrates_csv_files(spark, tmp_path, capsys):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        to_csv_line(name="Ana Lima", username="ana", time_credit="90") + "\ncut,short\n"
    )
    command = [
        "migrate-csv",
        str(tmp_path / "csv"),
        "--output",
        str(tmp_path / "out"),
        "--rate",
        "3,0",
    ]
    assert main([*command, "--strict"]) == 1
    assert "a.csv has an unsound line" in capsys.readouterr().err
    assert main(command) == 0
    snapshot = read_snapshot(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(snapshot["mov"], "idcli", "valor") == [(1, 4.5)]
    assert collect_sorted_tuples(snapshot["quarantined_lines"]) == [
        ("a.csv", "wrong_width", "cut,short")
    ]


def test_cli_reads_brazilian_csv_dialect(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    record = (
        to_csv_line(name="João Só", username="joão", money_credit="1.50")
        .replace(",", ";")
        .replace(".", ",")
    )
    (tmp_path / "csv" / "_loja.csv").write_bytes(record.encode("cp1252"))
    options = [
        "--output",
        f"{tmp_path}/out",
        "--rate",
        "2,5",
        "--brazilian",
        "--strict",
    ]
    assert main(["migrate-csv", f"{tmp_path}/csv", *options]) == 0
    snapshot = read_snapshot(spark, f"{tmp_path}/out")
    assert (
        collect_sorted_tuples(snapshot["login"], "login"),
        collect_sorted_tuples(snapshot["mov"], "valor"),
    ) == ([("joão",)], [(1.5,)])


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "set_hourly_rate" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "set_hourly_rate",
                small_dir,
                "--output",
                str(tmp_path / "tariffs"),
            ]
        )
        == 0
    )
    assert set(
        collect_sorted_tuples(spark.read.parquet(str(tmp_path / "tariffs")), "valor")
    ) == {(2.5,)}


def test_cli_reports_invalid_rate(capsys):
    with pytest.raises(SystemExit):
        main(["migrate", "export", "--output", "out", "--rate", "two"])
    assert "must be a number" in capsys.readouterr().err


def test_resume_migration_matches_reference(spark, small_dir):
    result = collect_dicts(rehearsals.resume_migration(spark, small_dir))
    assert 0 < sum(row.pop("reused") for row in result) < len(TARGET_TABLES)
    expected = [
        dict(
            table_name=row["table_name"],
            visible_after_stop=False,
            n_rows=row["n_rows"],
            n_ids=row["n_rows"],
            max_id=row["max_id"],
        )
        for row in run_named_sql(small_dir, "migrate_export")
    ]
    assert_same_rows(result, expected)


def test_migrate_to_database_matches_reference(spark, small_dir, first_installation):
    expected = []
    for name, rows in first_installation.items():
        values = [value for row in rows for value in row.values()]
        n_chars = sum(len(value) for value in values if isinstance(value, str))
        expected.append(
            dict(
                table_name=name,
                n_rows=len(rows),
                max_id=get_max_id(rows),
                n_nulls=values.count(None),
                n_chars=n_chars,
            )
        )
    assert_same_rows(rehearsals.migrate_to_database(spark, small_dir), expected)
