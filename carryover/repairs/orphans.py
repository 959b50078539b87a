"""Restore referential integrity so a target can be loaded into a database that enforces foreign keys.

A row that references a missing person, client or contact is an *orphan*. Orphans are quarantined, and this
cascades to their dependent rows. A dangling reference to a place is set to null and the row is kept.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from carryover.operators.joins import lookup
from carryover.operators.reshape import aggregate, union_all, union_with_missing_columns
from carryover.plans.jobs import require_distinct_folders
from carryover.runtime.scratch import materialize, scratch_scope
from carryover.schema import (
    CONTACT_DETAILS_FOREIGN_KEY,
    FOREIGN_KEYS,
    PERSON_ID_COLUMNS,
    get_key_column,
)
from carryover.sources.snapshot import Snapshot, publish_snapshot
from carryover.sources.target import Target, read_target, summarize_tables

# Each table has at most one foreign key of each kind.
_PERSON_FOREIGN_KEYS = {
    key.table: key
    for key in (*FOREIGN_KEYS, CONTACT_DETAILS_FOREIGN_KEY)
    if key.parent in PERSON_ID_COLUMNS
}
_PLACE_FOREIGN_KEYS = {
    key.table: key for key in FOREIGN_KEYS if key.parent not in PERSON_ID_COLUMNS
}


def quarantine_orphans(
    spark: SparkSession, target_folder: str, output_folder: str
) -> Snapshot:
    """Publish the target without its orphans (see `split_orphans`). The snapshot can be the target of a later load."""
    require_distinct_folders(spark, target_folder, output_folder)
    with scratch_scope(spark):
        return publish_snapshot(
            split_orphans(read_target(spark, target_folder)), output_folder
        )


def split_orphans(target: Target) -> dict[str, DataFrame]:
    """Return the 14 tables without dangling references, plus two audit tables. Null foreign keys are valid.

    `quarantined_rows` has each orphan's `table_name`, the violating `column_name` and its `missing_id`, whether
    the parent was itself quarantined (`indirect`), and the original row in a struct column named after its table.
    `cleared_references` has the `table_name`, `row_id`, `column_name` and `missing_id` of each reference set to null.
    """

    def flag_violations(table_name: str) -> DataFrame:
        """Return the table with `_indirect` (null unless the row is an orphan) and `_dead_link` (dangling place reference)."""
        df = target[table_name].withColumns(
            {"_indirect": lit(None).cast("boolean"), "_dead_link": lit(False)}
        )
        if person_fk := _PERSON_FOREIGN_KEYS.get(table_name):
            indirect_expr = f"CASE WHEN {person_fk.column} IS NOT NULL AND _stays IS NOT TRUE THEN _stays IS NOT NULL END"
            df = (
                with_parent_status(df, person_fk.column, person_fk.parent)
                .withColumn("_indirect", expr(indirect_expr))
                .drop("_stays")
            )
        if place_fk := _PLACE_FOREIGN_KEYS.get(table_name):
            is_dangling = expr(f"{place_fk.column} IS NOT NULL AND _stays IS NULL")
            df = (
                with_parent_status(df, place_fk.column, place_fk.parent)
                .withColumn("_dead_link", is_dangling)
                .drop("_stays")
            )
        return materialize(df) if person_fk or place_fk else df

    def with_parent_status(
        df: DataFrame, fk_column: str, parent_table: str
    ) -> DataFrame:
        parent_keys = flagged_tables[parent_table].selectExpr(
            f"{get_key_column(parent_table)} AS {fk_column}",
            "_indirect IS NULL AS _stays",
        )
        return lookup(df, parent_keys, [fk_column])

    flagged_tables = Target(target.spark, flag_violations)
    valid_tables, orphan_dfs, cleared_dfs = {}, [], []
    for table_name, df in flagged_tables.open().items():
        valid_df = df.filter("_indirect IS NULL")
        table_name_expr = f"'{table_name}' AS table_name"
        if person_fk := _PERSON_FOREIGN_KEYS.get(table_name):
            row_struct = (
                struct("*").dropFields("_indirect", "_dead_link").alias(table_name)
            )
            violation_exprs = (
                table_name_expr,
                f"'{person_fk.column}' AS column_name",
                f"{person_fk.column} AS missing_id",
                "_indirect indirect",
            )
            orphan_dfs.append(
                df.filter("_indirect IS NOT NULL").select(
                    *map(expr, violation_exprs), row_struct
                )
            )
        if place_fk := _PLACE_FOREIGN_KEYS.get(table_name):
            reference_exprs = (
                f"{get_key_column(table_name)} AS row_id",
                f"'{place_fk.column}' AS column_name",
                f"{place_fk.column} AS missing_id",
            )
            cleared_dfs.append(
                valid_df.filter("_dead_link").selectExpr(
                    table_name_expr, *reference_exprs
                )
            )
            valid_df = valid_df.withColumn(
                place_fk.column, expr(f"if(_dead_link, NULL, {place_fk.column})")
            )
        valid_tables[table_name] = valid_df.drop("_indirect", "_dead_link")
    return valid_tables | {
        "quarantined_rows": union_with_missing_columns(orphan_dfs),
        "cleared_references": union_all(cleared_dfs),
    }


def summarize_orphans(repaired_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count kept, quarantined and indirectly quarantined rows and cleared references per table, and sum the quarantined amount."""
    quarantine_stats = aggregate(
        repaired_tables["quarantined_rows"],
        ["table_name"],
        n_quarantined="count(*)",
        n_indirect="count_if(indirect)",
        valor="sum(mov.valor)",
    )
    cleared_counts = aggregate(
        repaired_tables["cleared_references"], ["table_name"], n_cleared="count(*)"
    )
    summary = (
        summarize_tables(repaired_tables)
        .join(quarantine_stats, "table_name", "left")
        .join(cleared_counts, "table_name", "left")
    )
    count_columns = ("n_quarantined", "n_indirect", "n_cleared")
    amount_expr = "if(table_name = 'mov', coalesce(valor, 0), NULL)"
    return summary.fillna(0, count_columns).selectExpr(
        "table_name",
        "n_rows AS n_kept",
        *count_columns,
        f"{amount_expr} valor_quarantined",
    )
