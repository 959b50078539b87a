"""Estimates and samples stay within their documented error bounds of the exact values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from carryover.audits import estimates, queries, sign_off
from carryover.dataset import Dataset
from tests.support.brute_force import read_tables
from tests.support.compare import assert_same_rows, run_named_sql, collect_sorted_tuples


@pytest.fixture(scope="module", params=["medium_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def customers(data_dir):
    return sorted(run_named_sql(data_dir, "customers"), key=lambda row: row["src_row"])


def group_by_scope(customers: list[dict]) -> dict[tuple, list[dict]]:
    rows_by_scope = defaultdict(list, {("all", ""): customers})
    for customer in customers:
        rows_by_scope["state", customer["state"]].append(customer)
    return rows_by_scope


def distinct(rows: list[dict], *columns: str) -> set[tuple]:
    return {
        values
        for row in rows
        if None not in (values := tuple(row[column] for column in columns))
    }


def test_distinct_counts(spark, data_dir, customers):
    rows_by_scope = group_by_scope(customers)
    result = collect_sorted_tuples(queries.approx_distinct_cells(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*scope, len(rows)) for scope, rows in sorted(rows_by_scope.items())
    ]
    for row in result:
        exact_counts = [
            len(distinct(rows_by_scope[row[:2]], *key))
            for key in (["username"], ["first_name", "last_name"], ["cpf"])
        ]
        assert row[3:] == pytest.approx(exact_counts, rel=0.05)


def test_distinct_counts_beyond_sketch_size_ignore_duplicates(spark):
    source_df = spark.range(400_000).selectExpr(
        "'AA' AS state",
        "string(id) AS username",
        "string(id % 7) AS first_name",
        "'' AS last_name",
        "string(NULL) AS cpf",
    )
    baseline, with_duplicates = (
        collect_sorted_tuples(estimates.approx_distinct_cells(df))
        for df in (source_df, source_df.union(source_df).repartition(3))
    )
    assert [row[3:] for row in baseline] == [row[3:] for row in with_duplicates]
    assert baseline[0][3:] == (pytest.approx(400_000, rel=0.02), 7, 0)


def test_balance_quantiles_are_within_rank_error(spark, data_dir, customers):
    rows_by_scope = group_by_scope(
        [row for row in customers if row["balance"] is not None]
    )
    result = collect_sorted_tuples(queries.approx_balance_quantiles(spark, data_dir))
    assert [row[:2] for row in result] == sorted(rows_by_scope)
    for scope, state, n, min_balance, *quantiles, max_balance in result:
        balances = sorted(row["balance"] for row in rows_by_scope[scope, state])
        assert (n, min_balance, max_balance) == (
            len(balances),
            balances[0],
            balances[-1],
        )
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                estimate
                in balances[
                    max(math.floor((q - 0.005) * n) - 1, 0) : math.ceil((q + 0.005) * n)
                ]
            )


def test_hot_keys(spark, data_dir, customers):
    n = len(customers)
    exact_counts = Counter(
        (field, row[field])
        for row in customers
        for field in estimates.MATCHING_FIELDS
        if row[field] is not None
    )
    result = collect_sorted_tuples(queries.approx_hot_keys(spark, data_dir))
    assert {row[:2] for row in result} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * n
    }
    for field, value, estimate, n_customers in result:
        assert n_customers == n and exact_counts[field, value] >= 0.005 * n
        assert abs(estimate - exact_counts[field, value]) <= 0.005 * n


def test_target_overlap(spark, data_dir, customers):
    tables = read_tables(data_dir)
    tax_id_rows = [row for row in tables["base_identfpess"] if row["sitpidentf"] == 2]
    keys_by_field = {
        "cpf": (distinct(customers, "cpf"), distinct(tax_id_rows, "referencia")),
        "login": (
            distinct(customers, "username"),
            distinct(tables["base_login"], "login"),
        ),
        "name": (
            distinct(customers, "first_name", "last_name"),
            distinct(tables["base_pessoa"], "nomefantasia", "nomecompleto"),
        ),
    }
    result = collect_sorted_tuples(queries.approx_target_overlap(spark, data_dir))
    assert [row[0] for row in result] == list(keys_by_field)
    for field, n_export, n_target, n_both in result:
        export_keys, target_keys = keys_by_field[field]
        assert (n_export, n_target) == pytest.approx(
            (len(export_keys), len(target_keys)), rel=0.05
        )
        assert abs(n_both - len(export_keys & target_keys)) <= 0.02 * len(
            export_keys | target_keys
        )


def test_review_sample_is_unbiased_and_deterministic(spark, data_dir, customers):
    rows_by_file = defaultdict(list)
    for customer in customers:
        rows_by_file[customer["src_file"]].append(
            (customer["src_row"], customer["username"], customer["balance"])
        )
    sample = collect_sorted_tuples(queries.review_sample(spark, data_dir))
    assert sample == collect_sorted_tuples(
        sign_off.review_sample(Dataset(spark, data_dir).valued.repartition(5))
    )
    assert Counter(row[1] for row in set(sample)) == {
        file: min(10, len(rows)) for file, rows in rows_by_file.items()
    }
    assert sum(row[-1] for row in sample) == pytest.approx(len(customers))
    relative_positions = [
        (rows_by_file[file].index((row, name, balance)) + 0.5) / len(rows_by_file[file])
        for row, file, name, balance, _ in sample
    ]
    assert abs(mean(relative_positions) - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_rate_scenarios_cover_all_rates_across_batches(spark, tangled_dir):
    dataset = Dataset(spark, tangled_dir)
    scenarios_df = sign_off.rate_scenarios(
        dataset.customers, dataset.target["vrfxtabhora"], 2.5, rates_per_scan=2
    )
    assert_same_rows(scenarios_df, run_named_sql(tangled_dir, "rate_scenarios"))
