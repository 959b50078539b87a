"""Read Parquet schemas independently of the session configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from carryover.schema import TIME


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the table's schema with all timestamp columns typed as TIMESTAMP_NTZ.

    The timestamp type Spark infers depends on the session. Reading as TIMESTAMP_NTZ avoids time zone conversion.
    """
    inferred_schema = spark.read.parquet(path).schema
    return StructType(
        [
            StructField(f.name, TIME if f.dataType == TimestampType() else f.dataType)
            for f in inferred_schema
        ]
    )
