"""Registry of the built-in queries from all packages. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carryover.accounts import queries as accounts
from carryover.audits import queries as audits
from carryover.models import queries as models
from carryover.plans import queries as plans
from carryover.plans import rehearsals, step_queries
from carryover.repairs import queries as repairs
from carryover.sources import queries as sources
from carryover.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        sources,
        plans,
        rehearsals,
        audits,
        accounts,
        repairs,
        models,
        streaming,
        step_queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
