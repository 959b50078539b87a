"""A file stream source, and sinks that commit each micro-batch as one snapshot version."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carryover.runtime.scratch import scratch_scope
from carryover.runtime.session import (
    CODEGEN_SETTINGS,
    session_settings,
    get_conf_with_defaults,
)
from carryover.sources.snapshot import SnapshotDraft

# State keys never expire, because arbitrarily late rows must still count. Keep state on disk in RocksDB
# rather than on the executor heap, and upload only the changelog for each batch.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # An executor may host hundreds of state stores, so share one memory budget and don't preallocate disk.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state options for a streaming job.

    `every` is a trigger interval such as '5 minutes'; without it, the job processes all available data and stops.
    `state_partitions` is fixed when the job first starts, and defaults to the number of shuffle partitions.
    """

    every: str | None = None
    state_partitions: int | None = None


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: StructType, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Stream the Parquet files that arrive in `inbox`, in micro-batches limited by `batch_bytes`."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(inbox)
    )


def start_snapshot_sink(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, SnapshotDraft], None],
    output_mode: str = "append",
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft with `write_batch`, then commits the draft.

    Each version records its batch id. If Spark replays a batch after a crash, the id shows whether it
    was already committed, so every batch is applied exactly once and atomically across its tables.
    The stream's checkpoint is stored in the same folder to keep it in sync with the snapshot.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = SnapshotDraft(spark, folder)
        if (
            draft.base is not None
            and draft.base.properties.get("batch_id", -1) >= batch_id
        ):
            # Already committed, but the batch must still be consumed so that stateful operators update their state.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            write_batch(batch, draft)
        draft.commit(batch_id=batch_id)

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=options.every)
        if options.every
        else writer.trigger(availableNow=True)
    )
    with _apply_state_settings(spark, options):
        return writer.option("checkpointLocation", f"{folder}/_stream").start()


def start_upsert_sink(
    aggregated: DataFrame,
    folder: str,
    table: str,
    key: list[str],
    options: StreamOptions,
) -> StreamingQuery:
    """Upsert a streaming aggregation into `table`, writing only the rows that each batch updates."""
    return start_snapshot_sink(
        aggregated,
        folder,
        lambda updates, draft: draft.upsert(table, updates, key),
        "update",
        options,
    )


@contextmanager
def _apply_state_settings(
    spark: SparkSession, options: StreamOptions
) -> Iterator[None]:
    """Temporarily set the session configs a query copies at startup, keeping any state store already configured."""
    with _query_start_lock:
        settings = get_conf_with_defaults(
            spark, _ROCKSDB_STATE_SETTINGS | CODEGEN_SETTINGS
        )
        if options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
        with session_settings(spark, settings):
            yield
