"""Built-in queries that replay a data folder through the streaming jobs and return the committed result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from carryover.dataset import Dataset
from carryover.sources.target import summarize_tables
from carryover.streaming import lines, loading, monitors
from carryover.streaming.replay import replay


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and value the follow-up lines, loading each into a staging table exactly once."""
    data = Dataset(spark, data_dir)
    return replay(data.lines, partial(lines.ingest_lines, rate=data.load.rate))[
        "staging"
    ]


def stream_upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest version from the follow-up lines, ignoring stale and duplicate versions."""
    data = Dataset(spark, data_dir)
    return replay(data.lines, partial(lines.upsert_accounts, rate=data.load.rate))[
        "accounts"
    ]


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and customer counts and credit and debt totals for each day on which sheets arrived."""
    data = Dataset(spark, data_dir)
    return replay(data.raw_export, partial(monitors.daily_totals, rate=data.load.rate))[
        "daily_totals"
    ]


def stream_first_seen_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct states, cities and neighbourhoods in the sheets, and where each first appears."""
    return replay(Dataset(spark, data_dir).raw_export, monitors.first_seen_places)[
        "places"
    ]


def stream_tax_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax ids that are used by multiple usernames or already exist in the target."""
    data = Dataset(spark, data_dir)
    job = partial(monitors.tax_id_conflicts, identfpess=data.target["identfpess"])
    return replay(data.raw_export, job)["conflicts"]


def stream_load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one new person per customer, with ids that stay gapless across batches and restarts."""
    data = Dataset(spark, data_dir)
    return replay(
        data.raw_export, partial(loading.load_people, pessoa=data.target["pessoa"])
    )["people"]


def stream_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the sheets in two batches with a restart in between, and return the 14 tables' control totals."""
    data = Dataset(spark, data_dir)
    job = partial(
        loading.migrate_continuously,
        target=data.target,
        rate=data.load.rate,
        run_time=data.load.run_time,
    )
    delivery = replay(data.raw_export, job, waves=2)
    return summarize_tables(delivery, before=data.target).selectExpr(
        "*", f"{delivery.version} AS n_batches"
    )
