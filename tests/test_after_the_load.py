"""Tests for the post-load jobs on stored deliveries: acceptance checks, orphan quarantine and rollback."""

from __future__ import annotations

import math
from copy import deepcopy

import pytest

from carryover import Dataset
from carryover.audits.acceptance import verify_delivery
from carryover.audits.integrity import check_target_integrity
from carryover.cli import main
from carryover.errors import DeliveryError
from carryover.plans.rehearsals import top_up_delivery
from carryover.repairs import queries
from carryover.repairs.orphans import split_orphans
from carryover.repairs.rollback import roll_back_load, summarize_rollback, undo_load
from carryover.schema import (
    FOREIGN_KEYS,
    PERSON_ID_COLUMNS,
    PLACE_SUBTYPE_FOREIGN_KEYS,
    TARGET_SCHEMAS,
    TARGET_TABLES,
    get_key_column,
)
from carryover.sources.snapshot import publish_snapshot, read_snapshot
from carryover.sources.target import Target
from tests.support.brute_force import Tables, read_tables
from tests.support.compare import (
    assert_same_tables,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.support.folders import make_export_df, make_df
from tests.support.sequential import SequentialLoad

DRY_RUN_QUERIES = (queries.roll_back_load, top_up_delivery)


def make_target(spark, **tables: list) -> Target:
    return Target.of(
        spark,
        {
            name: make_df(spark, rows, TARGET_SCHEMAS[name])
            for name, rows in tables.items()
        },
    )


def test_verify_delivery_checks_export_against_stored_tables(spark, tmp_path):
    target = make_target(
        spark,
        pessoa=[(1, "Ana", "Lima"), (2, "Ana", "Lima")],
        login=[(1, "ana"), (2, "ana")],
        pessoafisica=[(1, "f"), (2, "F")],
        cli=[(1, 1, 2, None, 0.0)],
        mov=[(7, 1, None, 5.0, 1), (8, 1, None, 2.5, 6)],
        pessxformacntt=[
            (1, 1, 1, "other"),
            (2, 1, 1, "123"),
            (3, 1, 3, None),
            (4, 1, 4, "a@b"),
        ],
    )
    delivery_dir = str(tmp_path / "delivery")
    report_dir = str(tmp_path / "report")
    publish_snapshot(target, delivery_dir, last_earlier_entry=7)
    fields = {
        "sex": "F",
        "debit_limit": "-0",
        "money_credit": "5",
        "promo_credit": "1h",
        "phone": "123",
        "email": "a@b",
    }
    export_df = make_export_df(
        spark,
        {"name": "Ana Lima", "username": "ana", **fields},
        {"username": "bia", "debit": "1"},
    )
    report = verify_delivery(export_df, "2,5", delivery_dir, report_dir)

    arrived_df = report["outcomes"].filter("outcome = 'arrived'")
    assert collect_sorted_tuples(arrived_df, "field") == [
        ("courtesy",),
        ("debit_limit",),
        ("phone",),
    ]
    assert collect_sorted_tuples(
        report["not_arrived"], "src_row", "field", "value", "outcome"
    ) == [
        (1, "balance", "5.0", "missing"),
        (1, "email", "a@b", "missing"),
        (1, "sex", "F", "differs"),
        (2, "balance", "-1.0", "no_person"),
    ]
    with pytest.raises(DeliveryError):
        verify_delivery(export_df, 2.5, delivery_dir, delivery_dir)
    assert read_snapshot(spark, delivery_dir).version == 1


def test_orphan_quarantine_cascades_to_child_rows_and_preserves_values(spark):
    target = make_target(
        spark,
        pessoa=[(1,)],
        cli=[(1,), (2, 7)],
        mov=[(1, 1), (2, 2, None, 4.0), (3, 3), (4, None)],
        locd=[(10, 99)],
        pessxformacntt=[(1, 1, 2, "a", 11), (2, 2, 2, "b", 11), (3, None, 2, "c", 10)],
        endereco=[(1, 12, "x"), (2, 12), (5,)],
    )
    with_extra_column = Target.of(
        spark, {**target, "cli": target["cli"].selectExpr("*", "'kept' AS `a.note`")}
    )
    repaired = split_orphans(with_extra_column)
    columns = (
        "table_name",
        "column_name",
        "missing_id",
        "indirect",
        "cli.`a.note`",
        "pessxformacntt.idlocd",
    )
    assert collect_sorted_tuples(repaired["quarantined_rows"], *columns) == [
        ("cli", "idcli", 2, False, "kept", None),
        ("endereco", "idpessxformacntt", 2, True, None, None),
        ("endereco", "idpessxformacntt", 5, False, None, None),
        ("mov", "idcli", 2, True, None, None),
        ("mov", "idcli", 3, False, None, None),
        ("pessxformacntt", "idpessoa", 2, False, None, 11),
    ]
    expected_cleared = [
        ("endereco", 1, "idbairro", 12),
        ("locd", 10, "iduf", 99),
        ("pessxformacntt", 1, "idlocd", 11),
    ]
    assert collect_sorted_tuples(repaired["cleared_references"]) == expected_cleared
    assert collect_sorted_tuples(repaired["endereco"]) == [
        (1, None, "x")
    ] and collect_sorted_tuples(repaired["mov"], "idmov") == [(1,), (4,)]


def test_orphan_quarantine_restores_integrity_and_is_idempotent(
    spark, tangled_dir, tmp_path
):
    assert main(["quarantine-orphans", tangled_dir, "--output", str(tmp_path)]) == 0
    first_run = read_snapshot(spark, str(tmp_path))
    assert (
        check_target_integrity(first_run).isEmpty()
        and not first_run["quarantined_rows"].isEmpty()
    )
    second_run = split_orphans(Target.of(spark, first_run))
    assert (
        second_run["quarantined_rows"].isEmpty()
        and second_run["cleared_references"].isEmpty()
    )


def reference_rollback(
    before: Tables, loaded: Tables, current: Tables
) -> tuple[Tables, list[tuple]]:
    """Return the rolled-back tables and each loaded row's outcome, traversing foreign keys one at a time."""
    before_rows, loaded_rows, current_rows = (
        {
            (name, row[get_key_column(name)]): row
            for name, rows in tables.items()
            for row in rows
        }
        for tables in (before, loaded, current)
    )

    def get_person_id(table: str, row_id: int) -> int | None:
        table = "pessxformacntt" if table == "endereco" else table
        return (
            current_rows[table, row_id][PERSON_ID_COLUMNS[table]]
            if table in PERSON_ID_COLUMNS
            else None
        )

    changed_keys = {
        key
        for key, row in current_rows.items()
        if repr(row) != repr(loaded_rows.get(key))
    }
    changed_person_ids = {get_person_id(*key) for key in changed_keys} - {None}
    protected = set()
    pending = [
        *changed_keys,
        *(key for key in current_rows if get_person_id(*key) in changed_person_ids),
    ]
    while pending:
        if (key := pending.pop()) in current_rows and key not in protected:
            protected.add(key)
            pending += [
                (fk.parent, current_rows[key][fk.column])
                for fk in (*FOREIGN_KEYS, *PLACE_SUBTYPE_FOREIGN_KEYS)
                if fk.table == key[0]
            ]

    tables = {name: [] for name in TARGET_TABLES}
    outcomes = []
    for key, row in current_rows.items():
        if key in loaded_rows and repr(loaded_rows[key]) != repr(before_rows.get(key)):
            outcomes.append(
                (
                    *key,
                    (
                        "held"
                        if key in protected
                        else "restored" if key in before_rows else "removed"
                    ),
                )
            )
        if key in protected or key in before_rows:
            tables[key[0]].append(row if key in protected else before_rows[key])
    return tables, sorted(outcomes)


def test_rollback_preserves_later_changes_and_their_dependencies(
    spark, tangled_dir, tmp_path
):
    rows = read_tables(tangled_dir)["customer_export"]
    target = Dataset(spark, tangled_dir).target
    states = [{name: collect_dicts(df) for name, df in target.items()}]
    delivery_dir = str(tmp_path)
    for batch in (rows[12:], rows[:12]):
        states.append(deepcopy(states[-1]))
        SequentialLoad(states[-1]).load(batch)
    loaded, current = (
        publish_snapshot(make_target(spark, **tables), delivery_dir)
        for tables in states[1:]
    )
    expected, outcomes = reference_rollback(*states)
    assert {outcome for _, _, outcome in outcomes} == {"removed", "restored", "held"}

    rolled_back = roll_back_load(target, loaded, current, delivery_dir)
    assert_same_tables(rolled_back, expected)
    assert collect_sorted_tuples(
        summarize_rollback(rolled_back), "sum(n_removed + n_restored + n_held)"
    ) == [(len(outcomes),)]
    command = [
        "roll-back",
        delivery_dir,
        "--version",
        "1",
        "--target",
        tangled_dir,
        "--output",
        f"{delivery_dir}/again",
    ]
    assert main(command) == 0
    assert (
        collect_sorted_tuples(
            read_snapshot(spark, f"{delivery_dir}/again")["rolled_back_rows"]
        )
        == outcomes
    )


def test_rollback_ignores_unchanged_values_and_does_not_restore_deleted_rows(spark):
    before = make_target(
        spark, cli=[(1, 1, 2, None, math.nan), (2, 1, 2, None, 1.0), (3,)]
    )
    loaded = make_target(
        spark,
        cli=[(1, 1, 2, None, math.nan), (2, 1, 2, 1, math.nan), (3, 1), (4,), (5,)],
    )
    current = make_target(
        spark,
        cli=[(1, 1, 2, None, math.nan), (2, 1, 2, 1, math.nan), (4,), (5,)],
        mov=[(1, 5), (2,)],
    )
    rolled_back = undo_load(before, loaded, current)
    assert collect_sorted_tuples(rolled_back["rolled_back_rows"]) == [
        ("cli", 2, "restored"),
        ("cli", 4, "removed"),
        ("cli", 5, "held"),
    ]
    clients = collect_sorted_tuples(
        rolled_back["cli"], "idcli", "bfree", "string(limdeb)"
    )
    assert clients == [(1, None, "NaN"), (2, None, "1.0"), (5, None, None)]
