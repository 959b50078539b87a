"""Predefined account queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.accounts import history
from carryover.accounts.corrections import post_corrections
from carryover.accounts.staging import merge_follow_ups, stage_accounts
from carryover.dataset import Dataset
from carryover.plans.rehearsals import run_initial_load
from carryover.runtime.scratch import new_scratch_path


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the export's accounts, upsert the follow-up lines, and return the stored table."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "accounts")
    stage_accounts(dataset.export, folder, dataset.load.rate)
    return merge_follow_ups(dataset.lines, folder, dataset.load.rate)["accounts"]


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level account changes between the initial export and the follow-up exports."""
    dataset = Dataset(spark, data_dir)
    return history.export_changes(dataset.export, dataset.lines)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each account's status, type, debit limit and city."""
    dataset = Dataset(spark, data_dir)
    return history.account_history(dataset.export, dataset.lines)


def post_cutover_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and return the entries that adjust each account to its latest version."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "delivery")
    run_initial_load(dataset, folder, list_accounts=True)
    return post_corrections(
        dataset.export, dataset.lines, folder, dataset.load.rate, dataset.load.run_time
    )["corrections"]
