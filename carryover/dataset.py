"""Access to a migration's data directory, used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carryover.plans.cleaning import clean_export
from carryover.plans.migration import Migration
from carryover.plans.valuation import value_credits
from carryover.runtime.threads import shared_step
from carryover.schema import LINES_SCHEMA
from carryover.settings import STANDARD_LOAD, Load
from carryover.sources.export import nullify_missing_values, read_export
from carryover.sources.target import Target, read_target


class Dataset:
    """Lazily loaded inputs from a data directory.

    The directory contains the export as `customer_export.parquet`, the archived lines of follow-up
    exports as `export_lines.parquet`, and a dump of the target as `base_<table>.parquet`.
    """

    def __init__(self, spark: SparkSession, folder: str, load: Load = STANDARD_LOAD):
        self.spark = spark
        self.folder = folder
        self.load = load
        self.export_path = f"{folder}/customer_export.parquet"

    @shared_step
    def raw_export(self) -> DataFrame:
        """The raw export rows."""
        return read_export(self.spark, self.export_path)

    @shared_step
    def export(self) -> DataFrame:
        """The export rows with missing-value markers replaced by null."""
        return nullify_missing_values(self.raw_export)

    @shared_step
    def customers(self) -> DataFrame:
        """The cleaned customers."""
        return clean_export(self.export)

    @shared_step
    def valued(self) -> DataFrame:
        """The customers with their balance and courtesy credit."""
        return value_credits(self.customers, self.load.rate)

    @shared_step
    def lines(self) -> DataFrame:
        """The lines received in follow-up exports. Rows with the same `line_id` are duplicates."""
        return self.spark.read.schema(LINES_SCHEMA).parquet(
            f"{self.folder}/export_lines.parquet"
        )

    @shared_step
    def target(self) -> Target:
        """The target tables before the load."""
        return read_target(self.spark, self.folder)

    @shared_step
    def migration(self) -> Migration:
        """The migration that loads the export into the target."""
        return Migration(self.customers, self.target, self.load)
