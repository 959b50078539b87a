from __future__ import annotations

import time

import pytest

from carryover.runtime.threads import run_concurrently, shared_step


class Steps:
    def __init__(self):
        self.runs = 0

    @shared_step
    def slow(self) -> int:
        self.runs += 1
        time.sleep(0.2)
        return self.runs

    @shared_step
    def failing(self) -> int:
        self.runs += 1
        raise ValueError("failed")


def test_shared_step_runs_once_across_threads(spark):
    steps = Steps()
    assert run_concurrently(spark, *[lambda: steps.slow] * 4) == [1] * 4


def test_failed_step_is_not_retried_and_other_actions_finish_before_raising(spark):
    failing_steps = Steps()
    passing_steps = Steps()
    results = []
    with pytest.raises(ValueError, match="failed"):
        run_concurrently(
            spark,
            lambda: failing_steps.failing,
            lambda: failing_steps.failing,
            lambda: results.append(passing_steps.slow),
        )
    assert (failing_steps.runs, results) == (1, [1])


def test_actions_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("carryover.test", "inherited")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("carryover.test")
        ) == ["inherited"]
    finally:
        sc.setLocalProperty("carryover.test", None)
