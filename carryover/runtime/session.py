"""Spark session defaults and settings that limit the work per task."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

GROUP_ROWS_KEY = "spark.carryover.groupRows"

# The JVM does not JIT-compile larger methods, and a stage over all 36 export columns would exceed this size.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Base broadcast decisions on a Parquet table's estimated in-memory size, not its size on disk.
    "spark.sql.sources.fileCompressionFactor": "5",
    # A migration compiles more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **CODEGEN_SETTINGS,
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
# Ratio of in-memory size to Spark's estimate from compressed files, for a column of consecutive ids.
_EXPANSION_FACTOR = 32

_LISTING_TASKS_PER_CORE = 4

_listing_lock = threading.Lock()
_guard_lock = threading.Lock()
_guarded_jobs: Counter[SparkSession] = Counter()
# Per session under `measured_broadcasts`: its original broadcast threshold and the stack that restores its settings.
_guards: dict[SparkSession, tuple[int, ExitStack]] = {}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. They produce the same results on any other session."""
    builder = SparkSession.builder.appName("carryover").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_conf_with_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the session's value for each key in `defaults`, falling back to the default if unset."""
    return {key: spark.conf.get(key, None) or value for key, value in defaults.items()}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Apply the session's broadcast threshold to a table's runtime size instead of its compressed file size.

    Ten million ids fit under the default threshold on disk but take hundreds of megabytes on the driver, so
    the static threshold is lowered and AQE decides on larger tables from runtime statistics. Codegen settings
    are also applied to keep wide stages JIT-compilable. Jobs may overlap; the last to exit restores the settings.
    """
    with _guard_lock:
        if not _guarded_jobs[spark]:
            threshold = get_broadcast_threshold(spark)
            exit_stack = ExitStack()
            aqe_threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_KEY, None) or str(
                threshold
            )
            settings = {
                _AQE_BROADCAST_THRESHOLD_KEY: aqe_threshold,
                _BROADCAST_THRESHOLD_KEY: str(threshold // _EXPANSION_FACTOR),
            }
            exit_stack.enter_context(
                session_settings(
                    spark, settings | get_conf_with_defaults(spark, CODEGEN_SETTINGS)
                )
            )
            _guards[spark] = threshold, exit_stack
        _guarded_jobs[spark] += 1
    try:
        yield
    finally:
        with _guard_lock:
            _guarded_jobs[spark] -= 1
            if not _guarded_jobs[spark]:
                del _guarded_jobs[spark]
                _guards.pop(spark)[1].close()


@contextmanager
def lean_listing(spark: SparkSession) -> Iterator[None]:
    """Limit driver memory use while listing a large directory tree.

    By default Spark launches one task per directory, retains each task's history, and caches the listing indefinitely.
    """
    n_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks),
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }
    with _listing_lock, session_settings(spark, settings):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    if guard := _guards.get(spark):
        return guard[0]
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def uses_measured_broadcasts(spark: SparkSession) -> bool:
    """Return whether any job in the session is running under `measured_broadcasts`."""
    return spark in _guards


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count per key up to which a group is not worth splitting across tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "10000"))
