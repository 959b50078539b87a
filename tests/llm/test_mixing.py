from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from carryover.llm import queries
from carryover.llm.mixing import (
    count_copies,
    assign_sample_keys,
    mix_documents,
    plan_mix,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    uses_python_worker,
    assert_same_multiset,
    with_clashing_columns,
    words_of,
)
from tests.support.folders import make_df

DOCUMENTS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def reference_source_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Compute each source's target size, repeatedly redistributing any budget that exceeds a source's epoch cap."""
    targets, remaining_budget = dict.fromkeys(sizes, Fraction(0)), Fraction(budget)
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while active_weights:
        total_weight = sum(active_weights.values())
        targets |= {
            source: remaining_budget * weight / total_weight
            for source, weight in active_weights.items()
        }
        capped_sources = [
            source
            for source in active_weights
            if targets[source] > Fraction(max_epochs) * sizes[source]
        ]
        if not capped_sources:
            break
        for source in capped_sources:
            targets[source] = Fraction(max_epochs) * sizes[source]
            remaining_budget -= targets[source]
            del active_weights[source]
    return targets


def reference_sampled_words(rows: list, target: Fraction) -> Counter:
    """Count one source's sampled words per sample key, cycling in key order until the total is nearest the target."""
    sizes, sampled = Counter(), Counter()
    for row in rows:
        sizes[row.lot] += row.size
    for sample_key, size in cycle(sorted((+sizes).items())):
        if 2 * target < size:
            break
        sampled[sample_key] += size
        target -= size
    return sampled


def sum_by_column(rows: list, column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


def make_skewed_rows() -> list[tuple]:
    """Build a hot source (a third of the rows), a source with no words, and edge cases with null or empty sources."""
    rng = random.Random(1)
    sources = ["hot"] * 3 + ["a", "b", "B", "é", "unweighted", "c"]
    rows = [
        (index, "w " * rng.randrange(40), rng.choice(sources)) for index in range(600)
    ]
    rows += [(700, "long " * 300_000, "c"), (701, " ", "blank")]
    return rows + [
        (*row, source) for row, source in zip(EDGE_CASE_ROWS, cycle([None, None, ""]))
    ]


@pytest.mark.parametrize(("bucket_bits", "max_epochs"), [(10, 2), (3, 1.5)])
def test_threshold_sampling_matches_sorted_reference_and_mixes_are_nested(
    either_session, bucket_bits, max_epochs
):
    rows = make_skewed_rows()
    budgets = [0, 1_001, 9_001, 250_001, 10**7]
    weights = {
        "hot": 1,
        "a": 7,
        "b": 0.5,
        "B": 2,
        "é": 1,
        "c": 3,
        "blank": 4,
        None: 0.01,
        "": 0.02,
        "absent": 9,
    }
    invalid_weights = [("a", None), ("b", -1.0), ("B", float("nan"))]
    keyed_df = assign_sample_keys(
        with_clashing_columns(make_df(either_session, rows, DOCUMENTS))
    )
    weights_df = make_df(either_session, [*weights.items(), *invalid_weights], WEIGHTS)
    plan = plan_mix(keyed_df, weights_df, budgets, max_epochs, bucket_bits)
    actual = count_copies(keyed_df, plan).collect()
    previous_sampled = Counter()

    for budget in budgets:
        mix = [row for row in actual if row.budget == budget]
        assert_same_multiset(
            ((r.doc_id, r.size, r.source) for r in mix),
            ((i, len(words_of(text)), s) for i, text, s in rows),
        )
        sizes = sum_by_column(mix, "size")
        sampled = Counter()
        expected = Counter()
        targets = reference_source_targets(sizes, weights, budget, max_epochs)
        for row in mix:
            assert (row.source_size, row.target) == (
                sizes[row.source],
                pytest.approx(float(targets[row.source])),
            )
            assert row.copies <= 2
            sampled[row.lot] += row.size * row.copies
        for source, target in targets.items():
            expected += reference_sampled_words(
                [row for row in mix if row.source == source], target
            )
        assert +sampled == expected and sampled >= previous_sampled
        previous_sampled = sampled


def test_mix_upsamples_whole_rows_and_depends_on_seed_not_partitioning(spark):
    rows = [(index, f"text {index}", "ab"[index % 2]) for index in range(200)]
    docs = with_clashing_columns(make_df(spark, rows, DOCUMENTS))
    weights = make_df(spark, [("a", 5), ("b", 1)], WEIGHTS)
    mixed = mix_documents(docs, weights, budget=300, max_epochs=3, size=lit(1))
    actual = mixed.collect()
    assert mixed.columns == [*docs.columns, "epoch"] and {
        row[:-1] for row in actual
    } <= set(map(tuple, docs.collect()))
    assert Counter(f"{row.source}{row.epoch}" for row in actual) == {
        "a0": 100,
        "a1": 100,
        "a2": 50,
        "b0": 50,
    }
    assert_same_multiset(
        mix_documents(docs.repartition(7), weights, 300, 3, lit(1)).collect(), actual
    )
    assert set(mix_documents(docs, weights, 300, 3, lit(1), seed=1).collect()) != set(
        actual
    )


def test_query_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    make_df(spark, make_skewed_rows(), DOCUMENTS).filter(
        "NOT doc_id <=> 700"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = []
    assert not uses_python_worker(
        spark,
        lambda: actual.extend(queries.mixed_sources(spark, str(tmp_path)).collect()),
    )
    sizes = sum_by_column(actual, "size")
    sampled = sum_by_column(actual, "taken")
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle([5, 2, 1])))
    targets = reference_source_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert all(
        row.target == pytest.approx(float(targets[row.source]))
        and row.taken <= 2 * row.size
        for row in actual
    )
    assert all(
        abs(sampled[source] - target) <= 20 for source, target in targets.items()
    )


def test_handles_empty_input_and_rejects_negative_budget(spark):
    docs = make_df(spark, [], DOCUMENTS)
    weights = make_df(spark, [("a", 1)], WEIGHTS)
    assert mix_documents(docs, weights, 10).collect() == []
    with pytest.raises(ValueError, match="budgets"):
        mix_documents(docs, weights, -1)
