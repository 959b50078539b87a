"""Tests that every query with a SQL equivalent returns the same rows as its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from carryover.catalog import QUERIES
from carryover.dataset import Dataset
from carryover.statements import has_statement
from tests.support.compare import assert_same_rows, collect_dicts, run_named_sql

CASES = [
    (folder, name)
    for folder in ("small_dir", "tangled_dir")
    for name in QUERIES
    if has_statement(name)
]


@pytest.fixture(scope="module")
def results(request, spark, small_dir, tangled_dir):
    """Run the selected queries in a thread pool. Queries on the same folder share one migration's steps."""
    migrations = {
        folder: Dataset(spark, folder).migration for folder in (small_dir, tangled_dir)
    }

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_dicts(QUERIES[name](spark, data_dir))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            Dataset, "migration", property(lambda dataset: migrations[dataset.folder])
        )
        yield {
            (case["folder"], case["name"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_query_matches_reference_sql(request, results, folder, name):
    # The sample data may not contain every kind of data quality issue, but the messy data does.
    expected = run_named_sql(request.getfixturevalue(folder), name)
    assert_same_rows(
        results[folder, name].result(), expected, may_be_empty=folder == "small_dir"
    )
