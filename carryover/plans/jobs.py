"""Batch jobs that load an export into a target and publish the result as a snapshot.

The snapshot contains the 14 tables and the rejected rows. It atomically replaces the folder's
previous snapshot, and inputs are never modified. An interrupted job can be restarted with the
same arguments and reuses the tables it has already written.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carryover.accounts.corrections import build_account_reports
from carryover.errors import DeliveryError
from carryover.operators.joins import exclude_existing
from carryover.plans.cleaning import clean_export
from carryover.plans.migration import Migration, stage_customers
from carryover.plans.valuation import require_parseable_amounts, unreadable_amounts
from carryover.runtime.files import Folder
from carryover.runtime.scratch import scratch_scope
from carryover.runtime.session import lean_listing, measured_broadcasts
from carryover.runtime.threads import run_concurrently
from carryover.schema import TARGET_TABLES
from carryover.settings import Load, parse_rate
from carryover.sources.csv_files import scan_export_csv
from carryover.sources.dialect import PLAIN, Dialect
from carryover.sources.export import scan_export
from carryover.sources.snapshot import SnapshotDraft, Snapshot
from carryover.sources.target import Target, read_target
from carryover.sources.text_files import hidden_files

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]


def migrate(
    export: DataFrame,
    rate: float | str,
    run_time: datetime,
    target: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Load a scanned export into the target (empty by default) and return the 14 resulting tables."""
    load = Load(parse_rate(rate), run_time)
    return Migration(clean_export(export), target or {}, load, stage=True).tables()


def migrate_export(
    spark: SparkSession,
    export_path: str,
    target_folder: str | None,
    output_folder: str,
    rate: float | str,
    run_time: datetime,
    *,
    strict: bool = False,
    list_accounts: bool = False,
    before_storing: ProgressCallback | None = None,
) -> Snapshot:
    """Load a Parquet export into a target and publish the result.

    `target_folder` holds a dump or a previous snapshot; None means an empty target. Unparseable
    amounts are written to the snapshot's `unreadable_amounts` table, or fail the job if `strict` is set.
    `list_accounts` adds the tables required by `post_corrections`.
    `before_storing` is called with each table's name before it is written, and may raise to abort the job.
    """
    load = Load(parse_rate(rate), run_time)
    with scratch_scope(spark):
        customers = clean_export(scan_export(spark, export_path))
        target = _open_target(spark, target_folder, output_folder)
        run_key = _compute_run_key(spark, [export_path], target, load)
        return publish_migration(
            Migration(customers, target, load, stage=True),
            output_folder,
            strict,
            list_accounts=list_accounts,
            run_key=run_key,
            before_storing=before_storing,
        )


def migrate_csv_files(
    spark: SparkSession,
    csv_folder: str,
    target_folder: str | None,
    output_folder: str,
    rate: float | str,
    run_time: datetime,
    *,
    strict: bool = False,
    dialect: Dialect = PLAIN,
    migrated_export: str | None = None,
    before_storing: ProgressCallback | None = None,
) -> Snapshot:
    """Load a folder of CSV files in the given `dialect` and publish the result, like `migrate_export`.

    Malformed lines are written to the snapshot's `quarantined_lines` table, or fail the job if `strict` is set.
    For a follow-up load, pass the previous snapshot as the target and its source export as
    `migrated_export`. Customers whose account code appears in that export are then skipped.
    """
    load = Load(parse_rate(rate), run_time)
    with scratch_scope(spark), measured_broadcasts(spark):
        target = _open_target(spark, target_folder, output_folder)
        scan = scan_export_csv(spark, csv_folder, strict, dialect)
        customers, input_paths = clean_export(scan.rows), [csv_folder]
        if migrated_export is not None:
            customers = exclude_existing(
                customers, clean_export(scan_export(spark, migrated_export)), ["code"]
            )
            input_paths.append(migrated_export)
        return publish_migration(
            Migration(stage_customers(customers), target, load),
            output_folder,
            strict,
            reports={"quarantined_lines": scan.quarantine},
            run_key=_compute_run_key(
                spark,
                input_paths,
                target,
                load,
                dialect,
                hidden_files(spark, csv_folder),
            ),
            before_storing=before_storing,
        )


def publish_migration(
    migration: Migration,
    output_folder: str,
    strict: bool = False,
    *,
    list_accounts: bool = False,
    reports: Mapping[str, DataFrame] | None = None,
    run_key: str | None = None,
    before_storing: ProgressCallback | None = None,
) -> Snapshot:
    """Build and write all tables of a migration concurrently, then commit them atomically.

    If `run_key` is given, tables already written by an interrupted run with the same key are reused.
    """
    if strict:
        require_parseable_amounts(migration.customers)
    draft = SnapshotDraft(migration.spark, output_folder, run_key)

    def write_table(name: str) -> None:
        if before_storing is not None:
            before_storing(name)
        if name == "unreadable_amounts":
            draft.replace(name, unreadable_amounts(migration.customers))
        else:
            draft.replace(
                name, reports[name] if name in reports else migration.table(name)
            )
        log.info("Stored %s for version %d of %s", name, draft.version, output_folder)

    with measured_broadcasts(migration.spark):
        reports = {
            **(reports or {}),
            **(build_account_reports(migration) if list_accounts else {}),
        }
        pending_tables = (
            name
            for name in (*TARGET_TABLES, "unreadable_amounts", *reports)
            if name not in draft.reused
        )
        run_concurrently(
            migration.spark,
            lambda: migration.properties,
            *(partial(write_table, name) for name in pending_tables),
        )
    return draft.commit(**migration.properties, reused=draft.reused)


def require_distinct_folders(
    spark: SparkSession, target_folder: str, output_folder: str
) -> None:
    """Raise `DeliveryError` if the target and output folders resolve to the same qualified path."""
    if (
        Folder(spark, target_folder).qualified_path()
        == Folder(spark, output_folder).qualified_path()
    ):
        raise DeliveryError(
            "Deliver to another folder than the target's, or a rerun would do everything twice"
        )


def _open_target(
    spark: SparkSession, target_folder: str | None, output_folder: str
) -> Target:
    """Open the target and validate all its tables, so an invalid one fails before anything is written."""
    if target_folder is not None:
        require_distinct_folders(spark, target_folder, output_folder)
    target = (
        Target.of(spark, {})
        if target_folder is None
        else read_target(spark, target_folder)
    )
    target.open()
    return target


def _compute_run_key(
    spark: SparkSession, input_paths: list[str], target: Target, *parameters: object
) -> str:
    """Hash the parameters together with the path, size and modification time of every input file."""
    with lean_listing(spark):
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load([*input_paths, *target.paths])
        )
    metadata_checksum = files.selectExpr(
        "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(20)))"
    ).first()[0]
    return hashlib.sha256(
        repr((input_paths, target.paths, parameters, metadata_checksum)).encode()
    ).hexdigest()[:16]
