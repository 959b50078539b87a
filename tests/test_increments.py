"""Incremental loads onto a snapshot produce the same tables as full loads, at a fraction of the cost."""

from __future__ import annotations

import pytest

from carryover import Dataset, top_up
from carryover.cli import main
from carryover.errors import DeliveryError
from carryover.operators.reshape import append_rows
from carryover.plans.directory import INDEX_FILE_ROWS_KEY
from carryover.schema import EXPORT_SCHEMA
from carryover.settings import STANDARD_LOAD
from carryover.sources.export import nullify_missing_values, scan_export
from carryover.sources.snapshot import SnapshotDraft, read_snapshot
from carryover.sources.sorted_files import (
    prune_files_by_keys,
    read_by_keys,
    write_sorted,
)
from carryover.sources.target import Target
from tests.support.brute_force import read_tables
from tests.support.compare import (
    assert_same_tables,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.folders import make_export_df, make_df, make_export_rows, write_table
from tests.support.metrics import stage_figures
from tests.support.sequential import SequentialLoad

RATE_AND_TIME = (STANDARD_LOAD.rate, STANDARD_LOAD.run_time)


def test_key_lookup_prunes_files_by_key_range(either_session, tmp_path):
    df = either_session.range(9_000).selectExpr(
        "if(id % 3 = 0, 7, id * 10) AS key", "id"
    )
    paths = [str(tmp_path / name) for name in ("all", "some", "none")]
    for path, condition in zip(paths, ("true", "id < 50", "false")):
        write_sorted(df.filter(condition), path, ["id"], rows_per_file=200)

    def make_keys_df(*values: int):
        return make_df(either_session, [(value,) for value in values], "key long")

    assert len(prune_files_by_keys(paths, make_keys_df(-5, 20, 89_990, 10**9))) == 3
    assert collect_sorted_tuples(
        read_by_keys(paths, df.schema, make_keys_df(20, 21, 89_990))
    ) == [(20, 2), (20, 2), (89_990, 8_999)]
    assert read_by_keys(paths, df.schema, make_keys_df(7)).count() == 3_017
    assert read_by_keys(paths, df.schema, make_keys_df(-5)).isEmpty()


def test_incremental_loads_match_sequential_full_loads(spark, tangled_dir, tmp_path):
    rows = read_tables(tangled_dir)["customer_export"]
    target = Dataset(spark, tangled_dir).target
    expected_tables = {name: collect_dicts(df) for name, df in target.items()}
    # The first batch is small enough that orphan rows still have no matching person when the second is loaded.
    for batch in (rows[:1], rows[1:150], rows[100:]):
        snapshot = top_up(
            nullify_missing_values(make_df(spark, batch, EXPORT_SCHEMA)),
            str(tmp_path),
            *RATE_AND_TIME,
            target=target,
        )
        SequentialLoad(expected_tables).load(batch)
    assert_same_tables(snapshot, expected_tables)


def test_io_scales_with_batch_size_not_target_size(spark, tmp_path):
    session = spark.newSession()
    empty_target = Target.of(spark, {})
    n_people = 600_000
    session.conf.set(INDEX_FILE_ROWS_KEY, "20000")
    people_df = session.range(1, n_people + 1)
    exprs_by_table = {
        "pessoa": (
            "id AS idpessoa",
            "md5(string(id)) AS nomecompleto",
            "'Ana' AS nomefantasia",
        ),
        "login": ("id AS idlogin", "'ana' || id AS login"),
    }
    target = {
        name: append_rows(empty_target[name], people_df.selectExpr(*exprs))
        for name, exprs in exprs_by_table.items()
    }
    with stage_figures(session, lambda stage: stage.outputBytes()) as full_load_bytes:
        first_snapshot = top_up(
            make_export_df(session), str(tmp_path), *RATE_AND_TIME, target=target
        )

    existing_last_name = (
        first_snapshot["pessoa"].filter("idpessoa = 777").first().nomecompleto
    )
    export_df = make_export_df(
        session,
        {
            "name": f"Ana {existing_last_name}",
            "username": "ana777",
            "money_credit": "5",
            "debit_limit": "9",
        },
    )
    with stage_figures(
        session, lambda stage: (stage.inputBytes(), stage.outputBytes())
    ) as incremental_bytes:
        second_snapshot = top_up(export_df, str(tmp_path), *RATE_AND_TIME)
    bytes_read, bytes_written = map(sum, zip(*incremental_bytes))
    assert (
        bytes_read < sum(full_load_bytes) / 15
        and bytes_written < sum(full_load_bytes) / 200
    )
    assert collect_sorted_tuples(second_snapshot["mov"], "idcli", "valor") == [
        (777, 5.0)
    ]
    assert collect_sorted_tuples(
        second_snapshot["cli"], "count(*)", "sum(limdeb * idcli)"
    ) == [(n_people + 1, 9.0 * 777)]


def test_incremental_load_is_idempotent_and_sees_rows_from_other_jobs(
    spark, tmp_path, capsys
):
    snapshot_dir = str(tmp_path / "delivery")
    customer = {"name": "Ana Lima", "username": "ana"}
    export_path = write_table(
        tmp_path / "export.parquet", make_export_rows(customer), EXPORT_SCHEMA
    )
    with pytest.raises(DeliveryError, match="no delivery"):
        top_up(scan_export(spark, export_path), snapshot_dir, *RATE_AND_TIME)
    first_snapshot = top_up(
        scan_export(spark, export_path), snapshot_dir, *RATE_AND_TIME, target={}
    )
    assert main(["top-up", export_path, snapshot_dir, "--rate", "2,5"]) == 0
    assert (
        main(["top-up", export_path, snapshot_dir, "--rate", "3"]) == 1
        and "at a rate of 2.5" in capsys.readouterr().err
    )
    assert read_snapshot(spark, snapshot_dir).version == 1

    draft = SnapshotDraft(spark, snapshot_dir)
    draft.keep(*first_snapshot)
    draft.append(
        "mov",
        append_rows(
            first_snapshot["mov"],
            make_df(spark, [(40, 1, 2)], "idmov long, idcli long, sitpopmov int"),
        ),
    )
    draft.commit(**first_snapshot.properties)
    latest_snapshot = top_up(
        make_export_df(spark, customer | {"money_credit": "5"}),
        snapshot_dir,
        *RATE_AND_TIME,
    )
    assert collect_sorted_tuples(latest_snapshot["mov"], "idmov", "idcli", "valor") == [
        (40, 1, None),
        (41, 2, 5.0),
    ]
