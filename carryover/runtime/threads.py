"""Submitting independent Spark jobs side by side, so that one job's tail doesn't idle the cluster."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial, wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions at once and return their results in order.

    Each inherits the caller's job group and scratch scope. If one fails, the others still finish
    before its error is raised, so nothing keeps writing behind the caller's back.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[K], V], keys: Iterable[K]
) -> dict[K, V]:
    """Apply `action` to every key at once."""
    keys = list(keys)
    return dict(
        zip(keys, run_concurrently(spark, *(partial(action, key) for key in keys)))
    )


def shared_step(compute: Callable[[Any], V]) -> V:
    """A cached property that is computed once even when several threads ask for it together.

    A failure is shared too, so that the threads waiting for a long step don't each try it again.
    """

    @wraps(compute)
    def get(self: Any) -> V:
        offered: Future[V] = Future()
        outcome = vars(self).setdefault(compute.__name__, offered)
        if outcome is offered:
            try:
                outcome.set_result(compute(self))
            except BaseException as error:
                outcome.set_exception(error)
        return outcome.result()

    return property(get)
