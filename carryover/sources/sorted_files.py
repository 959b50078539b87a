"""Parquet files sorted by an integer `key` column, so that lookups can skip files by key range.

A small index of each file's min and max key is stored alongside the data. Ordinary Parquet reads ignore it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from carryover.operators.joins import bloom_prefilter, materialize_with_join_hint
from carryover.operators.ordering import with_running_aggregates
from carryover.operators.reshape import aggregate, union_all
from carryover.sources.snapshot import COMPRESSION

_KEY_RANGES_PATH = "_key_ranges/all"


def write_sorted(
    rows: DataFrame, path: str, then_by: Sequence[str], rows_per_file: int
) -> None:
    """Write `rows` to a new folder, sorted by `key`. The secondary sort, `then_by`, spreads hot keys across tasks."""
    sorted_df = rows.repartitionByRange("key", *then_by).sortWithinPartitions(
        "key", *then_by
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, compression=COMPRESSION
    )
    keys = (
        rows.sparkSession.read.schema("key bigint")
        .parquet(path)
        .selectExpr("key", "_metadata.file_name")
    )
    aggregate(keys, ["file_name"], low="min(key)", high="max(key)").write.parquet(
        f"{path}/{_KEY_RANGES_PATH}"
    )


def read_by_keys(
    paths: Sequence[str], schema: StructType, keys: DataFrame
) -> DataFrame:
    """Read the rows that match `keys` from folders written by `write_sorted`."""
    keys, join_hint = materialize_with_join_hint(keys.select("key").distinct())
    rows = keys.sparkSession.read.schema(schema).parquet(
        *prune_files_by_keys(paths, keys)
    )
    if join_hint != "broadcast":
        rows = bloom_prefilter(rows, keys, ["key"])
    return rows.join(keys.hint(join_hint), "key", "left_semi")


def prune_files_by_keys(paths: Sequence[str], keys: DataFrame) -> list[str]:
    """Return the files whose key range contains any of `keys`. As in any scan, only file names reach the driver.

    The lookup keys are sorted together with each file's max key. A file matches if the nearest preceding
    lookup key is at least its min key.
    """
    reader = keys.sparkSession.read.schema("file_name string, low bigint, high bigint")
    ranges = union_all(
        reader.parquet(f"{path}/{_KEY_RANGES_PATH}").withColumn("folder", lit(path))
        for path in paths
    )
    combined = ranges.unionByName(
        keys.selectExpr("key", "key AS high"), allowMissingColumns=True
    )
    with_last_key = with_running_aggregates(
        combined.withColumn("one", lit(1)),
        ["one"],
        ["high", "file_name"],
        maxima={"last": col("key")},
    )
    return [
        f"{folder}/{name}"
        for folder, name in with_last_key.filter("last >= low")
        .select("folder", "file_name")
        .collect()
    ]
