"""Intermediate tables, kept on the shared storage that `spark.checkpoint.dir` names.

They cut lineage, outlive any executor, and let later steps read only the columns they need.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from carryover.runtime.files import TempFolder
from carryover.runtime.session import uses_measured_broadcasts

_scope: ContextVar[TempFolder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], TempFolder] = {}
_lock = threading.Lock()


def get_shared_storage_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch folder for a job and delete it when the job ends.

    Outside a scope, scratch tables are kept until the application exits, since a returned DataFrame
    may still read them.
    """
    folder = TempFolder(spark, get_shared_storage_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch folder."""
    folder = _scope.get() or get_application_folder(spark)
    return folder.path_of(f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    Pass `spark` to move a micro-batch out of its streaming session, where AQE may be disabled.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    # When broadcasts are planned from file sizes, stronger compression would make large tables look small.
    codec = "zstd" if uses_measured_broadcasts(spark) else None
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path, compression=codec
    )
    return spark.read.schema(df.schema).parquet(path)


def materialize_measuring(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and also return aggregate metrics observed during the write, with no extra pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in measures.items())
        )
    )
    return materialized_df, observation.get


def get_application_folder(spark: SparkSession) -> TempFolder:
    """Return the application-scoped scratch folder, creating it on first use."""
    parent = get_shared_storage_root(spark)
    key = (spark.sparkContext.applicationId, parent)
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = TempFolder(spark, parent)
            _application_folders[key].remove_at_exit()
        return _application_folders[key]
