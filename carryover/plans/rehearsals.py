"""End-to-end dry runs of the jobs on a data directory, to be run before the production cutover.

Each dry run publishes to scratch storage and returns a summary of the published output.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carryover.dataset import Dataset
from carryover.operators.reshape import aggregate
from carryover.plans import jobs
from carryover.plans.increments import top_up
from carryover.plans.migration import Migration
from carryover.runtime.scratch import new_scratch_path, scratch_scope
from carryover.runtime.threads import run_concurrently
from carryover.schema import DOCUMENT_TYPES, ENTRY_TYPES
from carryover.sources.csv_files import (
    scan_export_csv,
    write_csv_files,
    write_quarantine,
)
from carryover.sources.database import Database, embedded_database
from carryover.sources.jdbc import write_jdbc
from carryover.sources.snapshot import Snapshot, get_current_snapshot
from carryover.sources.target import summarize_tables

DRY_RUN_DATABASE_KEY = "spark.carryover.rehearsalDatabase"

_TABLES_WRITTEN_BEFORE_FAILURE = ("pessoa", "vrfxtabhora", "unidgeo")


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt in `resume_migration`."""


def migrate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the target and return control totals for the 14 published tables."""
    data = Dataset(spark, data_dir)
    output = new_scratch_path(spark, "delivery")
    snapshot = jobs.migrate_export(
        spark, data.export_path, data_dir, output, data.load.rate, data.load.run_time
    )
    return summarize_tables(snapshot, before=data.target.open())


def migrate_to_empty_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load into a target containing only tariffs and return one summary row per person."""
    return build_person_summary(
        run_initial_load(Dataset(spark, data_dir), new_scratch_path(spark, "delivery"))
    )


def migrate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the follow-up CSV files into the target, passing the rate with a Brazilian decimal comma."""
    data = Dataset(spark, data_dir)
    rate = str(data.load.rate).replace(".", ",")
    output = new_scratch_path(spark, "delivery")
    snapshot = jobs.migrate_csv_files(
        spark, restore_csv_files(data), data_dir, output, rate, data.load.run_time
    )
    return summarize_tables(snapshot, before=data.target.open())


def migrate_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, then load new accounts from the follow-up files on top of that snapshot."""
    data = Dataset(spark, data_dir)
    initial_output = new_scratch_path(spark, "delivery")
    output = new_scratch_path(spark, "delivery")
    initial_snapshot, csv_dir = run_concurrently(
        spark,
        lambda: run_initial_load(data, initial_output),
        lambda: restore_csv_files(data),
    )
    follow_up_snapshot = jobs.migrate_csv_files(
        spark,
        csv_dir,
        initial_output,
        output,
        data.load.rate,
        data.load.run_time,
        migrated_export=data.export_path,
    )
    return summarize_tables(follow_up_snapshot, before=initial_snapshot)


def top_up_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, then apply the follow-up files incrementally, reading and writing only affected data."""
    data = Dataset(spark, data_dir)
    load_args = (
        new_scratch_path(spark, "delivery"),
        data.load.rate,
        data.load.run_time,
    )
    initial_snapshot, follow_ups = run_concurrently(
        spark,
        lambda: top_up(data.export, *load_args, target=data.target),
        lambda: scan_export_csv(spark, restore_csv_files(data)),
    )
    write_quarantine(
        follow_ups.quarantine, new_scratch_path(spark, "quarantined-lines")
    )
    return summarize_tables(
        top_up(follow_ups.rows, *load_args), before=initial_snapshot
    )


def resume_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load midway, rerun it, and report which tables were visible after the failure and which were reused."""
    data = Dataset(spark, data_dir)
    output = new_scratch_path(spark, "delivery")
    job_args = (
        spark,
        data.export_path,
        data_dir,
        output,
        data.load.rate,
        data.load.run_time,
    )

    def inject_failure(table: str) -> None:
        if table not in _TABLES_WRITTEN_BEFORE_FAILURE:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        jobs.migrate_export(*job_args, before_storing=inject_failure)
    visible_tables = list(get_current_snapshot(spark, output) or ())
    snapshot = jobs.migrate_export(*job_args)

    table_name = col("table_name")
    return summarize_tables(snapshot, n_ids="count(DISTINCT id)").select(
        table_name,
        table_name.isin(visible_tables).alias("visible_after_stop"),
        "n_rows",
        "n_ids",
        "max_id",
        table_name.isin(snapshot.properties["reused"]).alias("reused"),
    )


def migrate_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an initial load to the dry-run database and return control totals for the data read back."""
    snapshot = run_initial_load(
        Dataset(spark, data_dir), new_scratch_path(spark, "delivery")
    )
    with open_dry_run_database(spark) as database:
        return write_jdbc(snapshot, database).drop("checksum")


def open_dry_run_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database at the JDBC URL configured in `spark.carryover.rehearsalDatabase`.

    If unset, fall back to an embedded database, which tasks can only reach in local mode.
    """
    url = spark.conf.get(DRY_RUN_DATABASE_KEY, None)
    return nullcontext(Database(url)) if url else embedded_database(spark)


def build_person_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the tables of an initial load into one row per person.

    Every input grows with the number of people, so all joins are hinted as sort-merge joins on id. The files
    take about one byte per id, so Spark's size estimate would otherwise lead it to broadcast many millions of rows.
    """
    credit_aggs = {
        kind: f"max(valor) FILTER (WHERE sitpopmov = {code})"
        for kind, code in ENTRY_TYPES.items()
    }
    document_aggs = {
        kind: f"max(referencia) FILTER (WHERE sitpidentf = {code})"
        for kind, code in DOCUMENT_TYPES.items()
    }
    address_details = tables["endereco"].selectExpr(
        "idpessxformacntt", "true AS has_details"
    )
    contacts = tables["pessxformacntt"].join(
        address_details.hint("merge"), "idpessxformacntt", "left"
    )
    attribute_dfs = (
        tables["pessoafisica"],
        tables["login"].selectExpr("idlogin AS idpessoa", "login"),
        tables["cli"].selectExpr("idcli AS idpessoa", "bfree", "limdeb"),
        aggregate(
            tables["mov"].withColumnRenamed("idcli", "idpessoa"),
            ["idpessoa"],
            **credit_aggs,
        ),
        tables["datapessoa"].selectExpr("idpessoa", "data AS birth_date"),
        aggregate(tables["identfpess"], ["idpessoa"], **document_aggs),
        aggregate(
            contacts,
            ["idpessoa"],
            n_contacts="count(*)",
            n_addresses="count(has_details)",
        ),
    )
    people = tables["pessoa"].selectExpr("idpessoa", "nomefantasia", "nomecompleto")
    for attribute_df in attribute_dfs:
        people = people.join(attribute_df.hint("merge"), "idpessoa", "left")
    return people.fillna(0, ["n_contacts", "n_addresses"])


def run_initial_load(
    data: Dataset, output: str, list_accounts: bool = False
) -> Snapshot:
    """Migrate the export into a target containing only tariffs and publish the snapshot."""
    with scratch_scope(data.spark):
        migration = Migration(
            data.customers, data.target.only("vrfxtabhora"), data.load, stage=True
        )
        return jobs.publish_migration(migration, output, list_accounts=list_accounts)


def restore_csv_files(data: Dataset) -> str:
    """Write the archived follow-up lines to scratch storage as CSV files and return their directory."""
    csv_dir = new_scratch_path(data.spark, "csv")
    write_quarantine(
        write_csv_files(data.lines, csv_dir),
        new_scratch_path(data.spark, "quarantined-lines"),
    )
    return csv_dir
