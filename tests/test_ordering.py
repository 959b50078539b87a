"""Compare ID assignment and running aggregates with plain Python, with and without splitting skewed keys."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from carryover.operators import ordering
from carryover.operators.crowding import KeySkew
from carryover.operators.ordering import (
    assign_ids,
    assign_next_ids,
    first_per_key,
    with_prefix_fold,
    last_per_key,
    with_running_aggregates,
)
from carryover.plans.logins import order_by_username, suffix_duplicates
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import make_df


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghijklmnopqrst")
    return [
        (rng.choice(keys), sort_key, rng.choice([None, *range(-5, 9)]))
        for sort_key in rng.sample(range(-(10**15), 10**15), count)
    ]


def test_ids_are_consecutive_and_follow_sort_order(either_session):
    rows = make_skewed_rows(500)
    numbered_df = assign_ids(
        make_df(either_session, rows, "key string, at long, n long").repartition(7),
        ["at"],
        "id",
        40,
    )
    assert collect_sorted_tuples(numbered_df, "id", "at") == list(
        enumerate(sorted(sort_key for _, sort_key, _ in rows), 41)
    )


@pytest.mark.parametrize("tallied_ranges", [4, 40])
def test_ids_are_exact_at_and_above_the_range_count_limit(
    spark, monkeypatch, tallied_ranges
):
    monkeypatch.setattr(ordering, "_TALLIED_RANGES", tallied_ranges)
    df = spark.range(2_000, numPartitions=40).filter("id % 50 <= id div 50")
    expected_ids = [i for i in range(2_000) if i % 50 <= i // 50]
    assert collect_sorted_tuples(assign_ids(df, [], "number"), "number", "id") == list(
        enumerate(expected_ids, 1)
    )


def test_max_id_ignores_nulls(spark):
    assert ordering.get_max_id(make_df(spark, [(None,), (-3,)], "id long")) == -3
    assert ordering.get_max_id(make_df(spark, [(None,)], "id long")) == 0


def test_ids_continue_after_max_id_even_if_negative(spark):
    new_df = make_df(spark, [("b",), ("a",)], "name string")
    for existing, first_id in (([], 1), ([(-7,), (-9,)], -6), ([(3,), (90,)], 91)):
        numbered_df = assign_next_ids(
            make_df(spark, existing, "id long"), new_df, ["name"]
        )
        assert collect_sorted_tuples(numbered_df) == [
            ("a", first_id),
            ("b", first_id + 1),
        ]
    assert assign_ids(new_df.limit(0), ["name"], "id").isEmpty()


def test_running_aggregates_cover_exactly_the_preceding_rows_per_key(either_session):
    rows = make_skewed_rows(400)
    values_by_key, expected = defaultdict(list), []
    for key, sort_key, value in sorted(rows, key=lambda row: row[1]):
        expected.append(
            (sort_key, sum(values_by_key[key]), max(values_by_key[key], default=None))
        )
        values_by_key[key] += [] if value is None else [value]
    df = make_df(either_session, rows, "key string, at long, n long")
    totals_df = with_running_aggregates(
        df, ["key"], ["at"], sums={"total": col("n")}, maxima={"peak": col("n")}
    )
    assert collect_sorted_tuples(totals_df, "at", "total", "peak") == expected


def test_only_the_hot_key_is_split_across_tasks(spark, cramped):
    rows = [("hot" if n % 3 == 0 else str(n), n) for n in range(3000)]
    assert not KeySkew.measure(make_df(spark, rows, "key string, n long"), ["key"]).any
    df = make_df(cramped, rows, "key string, n long")
    skew = KeySkew.measure(df, ["key"])
    assert len(skew.crowded_buckets) == 1 and 1000 <= skew.largest < 1100

    counts_df = with_running_aggregates(
        df, ["key"], ["n"], skew, sums={"before": lit(1)}
    )
    hot_key_df = cramped.read.parquet(*counts_df.inputFiles()).filter("key = 'hot'")
    assert (
        max(Counter(collect_sorted_tuples(hot_key_df, "_metadata.file_name")).values())
        < 700
    )


def test_prefix_fold_preserves_order_for_non_commutative_operation(either_session):
    lengths = [1, 3, 4, 5, 16, 17, 64, 70]
    rows = [
        (key, position, chr(65 + (position * 7) % 26))
        for key in lengths
        for position in range(key)
    ]
    steps_df = make_df(either_session, rows, "key int, position long, step string")
    folded_df = with_prefix_fold(
        steps_df, "key", lambda left, right: concat(left, right), lit(""), max(lengths)
    )
    expected = [
        (
            key,
            position,
            "".join(step for k, p, step in rows if k == key and p < position),
        )
        for key, position, _ in rows
    ]
    assert collect_sorted_tuples(folded_df, "key", "position", "folded") == expected


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    df = make_df(
        spark,
        [("a", None, None), ("a", 2, "x"), ("a", 3, None), (None, 1, "y")],
        "key string, at int, cell string",
    )
    assert collect_sorted_tuples(
        first_per_key(df, ["key"], ["at"], n=F.count("*"))
    ) == [(None, 1, "y", 1), ("a", None, None, 3)]
    assert collect_sorted_tuples(last_per_key(df, ["key"], ["at"])) == [
        (None, 1, "y"),
        ("a", 3, None),
    ]


def assign_unique_logins(spark, usernames: list[str]) -> list[str]:
    ordered_df = order_by_username(
        make_df(spark, list(enumerate(usernames)), "src_row long, username string")
    )
    return [
        login
        for _, login in collect_sorted_tuples(
            suffix_duplicates(ordered_df), "login_order", "login"
        )
    ]


def test_duplicate_logins_are_suffixed_alternately(spark):
    cases = {
        ("", "", ""): ["*", "", "*"],
        ("ADMIN",): ["ADMIN_1"],
        ("admin", "admin", "admin_1"): ["admin_1", "admin_1*", "admin_1"],
        ("ana",) * 4: ["ana", "ana*", "ana", "ana*"],
        ("b", "b", "b*", "b*"): ["b", "b*", "b**", "b*"],
        ("c", "c", "c d", "c*"): ["c", "c*", "c d", "c*"],
    }
    assert assign_unique_logins(
        spark, [name for names in cases for name in names]
    ) == sum(cases.values(), [])
    assert assign_unique_logins(spark, ["admin", "admin1", "admin_1"]) == [
        "admin_1",
        "admin1",
        "admin_1",
    ]
    assert assign_unique_logins(spark, ["", "*", "**", "admin", "admin_1"]) == [
        "*",
        "**",
        "***",
        "admin_1",
        "admin_1*",
    ]


def test_login_is_suffixed_iff_it_equals_the_previous_login(cramped):
    rng = random.Random(3)
    usernames = sorted(
        f"u{rng.randrange(150)}{rng.choice(['', '', '*', '*', '**', '***', '!'])}"
        for _ in range(1200)
    )
    logins = assign_unique_logins(cramped, usernames)
    assert logins == [
        name + "*" * (name == prev_login)
        for name, prev_login in zip(usernames, ["", *logins])
    ]
