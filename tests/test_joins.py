from __future__ import annotations

import math
import random

import pytest

from carryover.operators import filters, joins
from carryover.operators.reshape import append_rows
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import make_df


def test_null_keys_never_match_and_duplicate_keys_do_not_fan_out(either_session):
    df = make_df(either_session, [("a",), ("",), ("b",), (None,)], "key string")
    lookup_df = make_df(
        either_session, [("a", 5), ("a", 3), ("B", 4), (None, 1)], "key string, id long"
    )
    assert collect_sorted_tuples(joins.keep_members(df, lookup_df, ["key"])) == [("a",)]
    assert collect_sorted_tuples(joins.exclude_existing(df, lookup_df, ["key"])) == [
        (None,),
        ("",),
        ("b",),
    ]
    joined_df = joins.lookup_by_name(
        df, "key", lookup_df, "key", "id", ignore_case=True
    )
    assert collect_sorted_tuples(joined_df) == [
        (None, None),
        ("", None),
        ("a", 3),
        ("b", 4),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_pair_by_rank_joins_rows_of_equal_rank_per_key(either_session, how):
    rng = random.Random(5)
    keys = ["hot"] * 8 + [None, *"abcdefgh"]
    left_rows, right_rows = (
        [(rng.choice(keys), n) for n in range(120)] for _ in range(2)
    )
    right_ids_by_key = {
        key: [n for k, n in right_rows if k == key and k is not None] for key in keys
    }
    expected = [
        (n, right_ids_by_key[key].pop(0) if right_ids_by_key[key] else None)
        for key, n in left_rows
    ]

    left_df = make_df(either_session, left_rows, "key string, turn int")
    right_df = make_df(either_session, right_rows, "key string, id int")
    paired_df = joins.pair_by_rank(left_df, right_df, ["key"], ["turn"], ["id"], how)
    assert collect_sorted_tuples(paired_df, "turn", "id") == [
        pair for pair in expected if how == "left" or pair[1] is not None
    ]


def test_keep_positive_excludes_nan(spark):
    amounts_df = make_df(
        spark, [(0.01,), (0.0,), (-1.0,), (math.nan,), (None,)], "amount double"
    )
    assert collect_sorted_tuples(filters.keep_positive(amounts_df, "amount")) == [
        (0.01,)
    ]


def test_negated_filter_keeps_nulls(spark):
    cities_df = make_df(spark, [("",), ("a",), (None,)], "city string")
    assert collect_sorted_tuples(
        filters.filter_value(cities_df, "city", "", negate=True)
    ) == [(None,), ("a",)]


def test_append_rows_conforms_to_table_schema(spark):
    table_df = make_df(spark, [(1, "a")], "id long, name string")
    new_rows_df = make_df(spark, [("x", 2)], "extra string, id long")
    assert collect_sorted_tuples(append_rows(table_df, new_rows_df, table_df)) == [
        (1, "a"),
        (1, "a"),
        (2, None),
    ]
