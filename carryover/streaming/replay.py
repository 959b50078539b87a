"""Replay archived rows through a streaming job, as a dry run in scratch storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from carryover.functions.dates import timestamp_ntz_literal
from carryover.runtime.files import Folder
from carryover.runtime.scratch import new_scratch_path
from carryover.runtime.session import get_shuffle_partitions
from carryover.sources.snapshot import Snapshot, read_snapshot
from carryover.streaming.sink import StreamOptions, read_inbox_stream

_ROWS_PER_STATE_PARTITION = 1_000_000
_SAMPLED_ARRIVALS = 1_000


def replay(
    archive: DataFrame, job: Callable[..., StreamingQuery], waves: int = 3
) -> Snapshot:
    """Feed all rows to `job(stream, folder, options=...)` in `waves` batches of roughly equal size.

    Rows are batched in order of `received_at`, then of the first column, which is an id. The job stops
    after each batch and restarts from its checkpoint for the next.
    """
    spark = archive.sparkSession
    output_path = new_scratch_path(spark, "stream")
    staging_dir = Folder(spark, new_scratch_path(spark, "replay"))
    n_rows = archive.count()
    n_partitions = max(
        n_rows // _ROWS_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    options = StreamOptions(
        state_partitions=min(n_partitions, get_shuffle_partitions(spark))
    )

    archive.withColumn("wave", _wave_number(archive, waves)).write.partitionBy(
        "wave"
    ).parquet(staging_dir.path_of("waiting"))
    pending_dirs = [
        name for n in range(waves) if staging_dir.exists(name := f"waiting/wave={n}")
    ]
    if not pending_dirs:
        # Run one batch even for an empty archive, so that the job creates its tables.
        archive.limit(0).write.parquet(staging_dir.path_of("nothing"))
        pending_dirs = ["nothing"]

    for i, name in enumerate(pending_dirs):
        staging_dir.move(name, f"inbox/{i}")
        stream = read_inbox_stream(
            spark, staging_dir.path_of("inbox/*"), archive.schema
        )
        job(stream, output_path, options=options).awaitTermination()
    return read_snapshot(spark, output_path)


def _wave_number(archive: DataFrame, waves: int) -> Column:
    """Return each row's batch index. Batch boundaries are quantiles of a sample of (`received_at`, id) pairs."""
    id_col = archive.columns[0]
    sample = (
        archive.select("received_at", id_col)
        .orderBy(xxhash64(id_col))
        .take(_SAMPLED_ARRIVALS)
    )
    sorted_sample = sorted(set(sample))
    boundaries = [
        sorted_sample[len(sorted_sample) * wave // waves]
        for wave in range(1, waves)
        if sorted_sample
    ]
    received_at = col("received_at")
    boundary_checks = (
        (received_at > timestamp_ntz_literal(ts))
        | ((received_at == timestamp_ntz_literal(ts)) & (col(id_col) >= row_id))
        for ts, row_id in boundaries
    )
    return sum((condition.cast("int") for condition in boundary_checks), lit(0))
