"""Roll back a bad load while preserving later changes.

The load's changes and all later changes are detected by joining stored tables on their primary keys and
comparing rows. A row is *protected* if it was inserted or updated after the load, belongs to the same person
as such a row, or is referenced by a protected row. Protected rows are kept; the rest of the load is reverted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from carryover.operators.joins import flag_members
from carryover.operators.reshape import aggregate, quoted, union_all
from carryover.runtime.scratch import materialize, scratch_scope
from carryover.runtime.session import measured_broadcasts
from carryover.runtime.threads import map_concurrently
from carryover.schema import (
    FOREIGN_KEYS,
    PERSON_ID_COLUMNS,
    PLACE_SUBTYPE_FOREIGN_KEYS,
    TARGET_TABLES,
    get_key_column,
)
from carryover.sources.snapshot import Snapshot, publish_snapshot
from carryover.sources.target import Target, summarize_tables

_OUTCOMES = ("removed", "restored", "held")
_MARKER_COLUMNS = ("_added", "_earlier", "_later", "_protected")


def roll_back_load(
    before: Target, loaded: Snapshot, current: Snapshot, output_folder: str
) -> Snapshot:
    """Publish `current` after reverting the load that turned the target `before` into the snapshot `loaded`.

    The audit table `rolled_back_rows` (table_name, id, outcome) records whether each row the load inserted or
    updated was 'removed', 'restored', or 'held' to preserve later changes. Ids never change. If `current` is
    already the result of rolling back this load, it is republished unchanged.
    """
    if current.properties.get("rolled_back") == loaded.manifest_path:
        return publish_snapshot(
            current, output_folder, rolled_back=loaded.manifest_path
        )
    with scratch_scope(before.spark), measured_broadcasts(before.spark):
        tables = undo_load(
            before, Target.of(before.spark, loaded), Target.of(before.spark, current)
        )
        return publish_snapshot(tables, output_folder, rolled_back=loaded.manifest_path)


def undo_load(before: Target, loaded: Target, current: Target) -> dict[str, DataFrame]:
    """Return the 14 reverted tables and `rolled_back_rows`. Rows deleted after the load stay deleted."""
    diffs = map_concurrently(
        current.spark,
        lambda name: materialize(_compare(before[name], loaded[name], current[name])),
        TARGET_TABLES,
    )
    tables, audit_dfs = {}, []
    for name, df in _flag_protected_rows(diffs).open().items():
        outcome = "CASE WHEN _protected THEN 'held' WHEN _added THEN 'removed' ELSE 'restored' END AS outcome"
        affected_df = df.filter("_added OR _earlier IS NOT NULL")
        audit_dfs.append(
            affected_df.selectExpr(
                f"'{name}' AS table_name", f"{get_key_column(name)} AS id", outcome
            )
        )
        should_restore = expr("_earlier IS NOT NULL AND NOT _protected")
        restored_columns = {
            column: when(should_restore, col("_earlier")[column]).otherwise(
                col(quoted(column))
            )
            for column in df.schema["_earlier"].dataType.names
        }
        tables[name] = (
            df.filter("_protected OR NOT _added")
            .withColumns(restored_columns)
            .drop(*_MARKER_COLUMNS)
        )
    return tables | {"rolled_back_rows": union_all(audit_dfs)}


def summarize_rollback(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the removed, restored and held row counts for each table, along with its control totals."""
    count_exprs = {
        f"n_{outcome}": f"count_if(outcome = '{outcome}')" for outcome in _OUTCOMES
    }
    outcome_counts = aggregate(
        tables["rolled_back_rows"], ["table_name"], **count_exprs
    )
    summary_df = (
        summarize_tables(tables)
        .join(outcome_counts, "table_name", "left")
        .fillna(0, list(count_exprs))
    )
    return summary_df.select(
        "table_name", *count_exprs, "n_rows", "max_id", "valor_total"
    )


def _compare(before: DataFrame, loaded: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current rows with the change-tracking columns `_added`, `_earlier` and `_later`.

    `_added` flags rows the load inserted, `_earlier` holds the previous values of rows it updated, and `_later`
    flags rows inserted or updated since. Rows are compared as structs, so null equals null and NaN equals NaN.
    """
    key = current.columns[0]
    common_columns = [
        column
        for column in current.columns
        if column in before.columns and column in loaded.columns
    ]
    row_struct = struct(*map(quoted, common_columns))
    history_df = loaded.select(key, row_struct.alias("_loaded")).join(
        before.select(key, row_struct.alias("_before")), key, "left"
    )
    change_columns = {
        "_added": expr("_loaded IS NOT NULL AND _before IS NULL"),
        "_earlier": expr("if(_before <=> _loaded, NULL, _before)"),
        "_later": ~row_struct.eqNullSafe(col("_loaded")),
    }
    return (
        current.join(history_df, key, "left")
        .withColumns(change_columns)
        .drop("_loaded", "_before")
    )


def _flag_protected_rows(diffs: Mapping[str, DataFrame]) -> Target:
    """Add a `_protected` flag to every table. Foreign keys are acyclic, so each table is resolved once."""
    later_changes = {name: df.filter("_later") for name, df in diffs.items()}
    person_id_dfs = [
        later_changes[name].selectExpr(f"{column} AS id")
        for name, column in PERSON_ID_COLUMNS.items()
    ]
    address_contacts = diffs["pessxformacntt"].join(
        later_changes["endereco"], "idpessxformacntt", "left_semi"
    )
    protected_person_ids = materialize(
        union_all(
            [*person_id_dfs, address_contacts.selectExpr("idpessoa AS id")]
        ).distinct()
    )

    def get_referenced_ids(table: str, column: str) -> DataFrame:
        return flagged_tables[table].filter("_protected").selectExpr(f"{column} AS id")

    def flag_table(name: str) -> DataFrame:
        column = PERSON_ID_COLUMNS.get(name, get_key_column(name))
        if name in PERSON_ID_COLUMNS:
            protected_id_dfs = [protected_person_ids]
        elif name == "endereco":
            protected_id_dfs = [get_referenced_ids("pessxformacntt", column)]
        else:
            protected_id_dfs = [
                get_referenced_ids(fk.table, fk.column)
                for fk in (*FOREIGN_KEYS, *PLACE_SUBTYPE_FOREIGN_KEYS)
                if fk.parent == name
            ]
        if not protected_id_dfs:
            return diffs[name].withColumn("_protected", col("_later"))
        flagged_df = flag_members(
            diffs[name],
            union_all(protected_id_dfs).toDF(column),
            [column],
            "_protected",
        )
        return materialize(
            flagged_df.withColumn("_protected", expr("_protected OR _later"))
        )

    flagged_tables = Target(protected_person_ids.sparkSession, flag_table)
    return flagged_tables
