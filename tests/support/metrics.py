"""Helpers for collecting stage metrics from Spark's status store during a test."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def track_shuffle_read_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track the number of shuffle records read by each stage run inside the `with` block."""
    return stage_figures(spark, lambda stage: stage.shuffleReadRecords())


@contextmanager
def stage_figures(spark: SparkSession, figure: Callable) -> Iterator[list]:
    """Yield a list that is populated on exit with the metric `figure(stage)` for each stage run inside the `with` block."""
    jvm_context, stage_metrics = spark.sparkContext._jsc.sc(), []

    def run_marker_stage() -> int:
        spark.sparkContext.setJobGroup(job_group := f"marker{id(stage_metrics)}", "")
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
        )

    tracker = spark.sparkContext.statusTracker()
    first_stage_id = run_marker_stage()
    yield stage_metrics
    tracked_stage_ids = filter(
        tracker.getStageInfo, range(first_stage_id, run_marker_stage())
    )
    stage_metrics += (
        figure(jvm_context.statusStore().lastStageAttempt(stage_id))
        for stage_id in tracked_stage_ids
    )
