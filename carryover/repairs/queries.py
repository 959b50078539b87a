"""Predefined repair queries for the export and target in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.dataset import Dataset
from carryover.operators import claims
from carryover.plans import jobs
from carryover.plans.rehearsals import restore_csv_files
from carryover.repairs import (
    duplicates,
    identifiers,
    logins,
    orphans,
    people,
    places,
    rollback,
)
from carryover.runtime.scratch import new_scratch_path
from carryover.schema import NAME_COLUMNS

# Hourly rate of the second load in the rollback scenario.
LATER_RATE = 3.0


def unique_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a login that is unique across the export and target, renaming as few as possible."""
    dataset = Dataset(spark, data_dir)
    return logins.unique_logins(dataset.customers, dataset.target["login"])


def canonical_place_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case- and accent-insensitive hierarchy of states, cities and neighbourhoods."""
    return places.canonical_place_tree(Dataset(spark, data_dir).customers)


def normalize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize phone numbers and email addresses, flagging invalid and shared values."""
    return identifiers.normalize_contacts(Dataset(spark, data_dir).customers)


def check_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the length and check digits of every tax ID, which the migration itself does not do."""
    return identifiers.check_tax_ids(Dataset(spark, data_dir).customers)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked transitively by shared tax IDs, email addresses or mobile numbers."""
    return duplicates.with_clusters(Dataset(spark, data_dir).customers).select(
        "src_row", "cluster_id", "cluster_size"
    )


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per duplicate cluster, counting each account's balance once."""
    return duplicates.golden_records(
        duplicates.with_clusters(Dataset(spark, data_dir).valued)
    )


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: names with an edit distance of at most two and the same birth date."""
    return duplicates.similar_names(Dataset(spark, data_dir).customers)


def first_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the earliest row for each customer so that a load does not create duplicates."""
    columns = (
        *NAME_COLUMNS,
        "username",
        "src_row",
        "code",
        "cpf",
        "birth_date",
        "balance",
    )
    return duplicates.first_per_customer(
        Dataset(spark, data_dir).valued.selectExpr(*columns)
    )


def claim_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match usernames and tax IDs one-to-one within the export on a first-come, first-served basis."""
    df = Dataset(spark, data_dir).customers.selectExpr("username", "cpf", "src_row")
    return claims.claim_unique(df, "username", "cpf", ["username", "src_row"])


def merge_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, merge the resulting duplicate people, and return row counts per remaining person."""
    dataset = Dataset(spark, data_dir)
    loaded_path = new_scratch_path(spark, "delivery")
    merged_path = new_scratch_path(spark, "delivery")
    jobs.migrate_export(
        spark,
        dataset.export_path,
        data_dir,
        loaded_path,
        dataset.load.rate,
        dataset.load.run_time,
    )
    return people.count_rows_per_person(
        people.merge_duplicate_people(spark, loaded_path, merged_path)
    )


def quarantine_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the target's orphaned rows, clear dangling place references, and return counts per table."""
    return orphans.summarize_orphans(
        orphans.quarantine_orphans(spark, data_dir, new_scratch_path(spark, "delivery"))
    )


def roll_back_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and then the follow-up files, roll back only the first load, and return counts per table."""
    dataset = Dataset(spark, data_dir)
    first_path, second_path, rollback_path = (
        new_scratch_path(spark, "delivery") for _ in range(3)
    )
    loaded = jobs.migrate_export(
        spark,
        dataset.export_path,
        data_dir,
        first_path,
        dataset.load.rate,
        dataset.load.run_time,
    )
    current = jobs.migrate_csv_files(
        spark,
        restore_csv_files(dataset),
        first_path,
        second_path,
        LATER_RATE,
        dataset.load.run_time,
    )
    return rollback.summarize_rollback(
        rollback.roll_back_load(dataset.target, loaded, current, rollback_path)
    )
