"""Check repairs that have no SQL equivalent against their invariants or a brute-force implementation."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from carryover.repairs import queries
from carryover.repairs.logins import unique_logins
from carryover.schema import PLACE_COLUMNS
from tests.support.brute_force import edit_distance, read_tables
from tests.support.compare import assert_same_rows, run_named_sql, collect_sorted_tuples
from tests.support.folders import make_df


@pytest.fixture(params=["small_dir", "tangled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_logins_are_unique_and_renamed_only_on_collision(spark, data_dir):
    used_logins = {row["login"] for row in read_tables(data_dir)["base_login"]} | {""}
    requested_logins = sorted(
        (row["src_row"], row["wanted"])
        for row in run_named_sql(data_dir, "rename_reserved")
    )
    result = collect_sorted_tuples(queries.unique_logins(spark, data_dir))
    assert [row[:2] for row in result] == requested_logins
    assert len({login for _, _, login, _ in result} - used_logins) == len(result)
    for _, requested, login, is_renamed in result:
        assert is_renamed == (requested in used_logins)
        assert re.fullmatch(
            re.escape(requested) + r"\*[A-Za-z0-9*]{0,24}" * is_renamed, login
        )
        used_logins.add(requested)


def test_username_matching_a_generated_login_is_unchanged(spark):
    usernames = [(1, "ana"), (-(2**63), "ana")]
    for _ in range(3):
        customers = make_df(spark, usernames, "src_row long, username string")
        logins = dict(
            collect_sorted_tuples(
                unique_logins(customers, make_df(spark, [], "login string")),
                "src_row",
                "login",
            )
        )
        assert len(set(logins.values())) == len(usernames)
        assert all(logins[row] == name for row, name in usernames if row != 1)
        usernames.append((len(usernames), logins[1]))


def test_place_tree_merges_spelling_variants(spark, data_dir):
    def normalize(text: str) -> str:
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if not 0x300 <= ord(c) <= 0x36F
        )
        return " ".join(filter(None, unaccented.lower().split(" ")))

    spellings = defaultdict(Counter)
    for customer in run_named_sql(data_dir, "clean_export"):
        keys = [normalize(customer[level]) for level in PLACE_COLUMNS]
        for depth, level in enumerate(PLACE_COLUMNS, 1):
            spellings[(depth, *keys[:depth], *[""] * (3 - depth))][customer[level]] += 1
    expected = [
        (*key, max(sorted(counts), key=counts.get), len(counts), counts.total())
        for key, counts in spellings.items()
    ]
    assert collect_sorted_tuples(
        queries.canonical_place_tree(spark, data_dir)
    ) == sorted(expected)


def test_similar_names_returns_all_pairs_within_edit_distance_two(spark, data_dir):
    first_rows = defaultdict(dict)
    for customer in sorted(
        run_named_sql(data_dir, "clean_export"), key=lambda row: row["src_row"]
    ):
        if customer["birth_date"] and customer["name"]:
            first_rows[customer["birth_date"]].setdefault(
                customer["name"].lower(), customer["src_row"]
            )
    expected = [
        (birth_date, a, b, edit_distance(a, b), row_by_name[a], row_by_name[b])
        for birth_date, row_by_name in sorted(first_rows.items())
        for a, b in combinations(sorted(row_by_name), 2)
        if edit_distance(a, b) <= 2
    ]
    assert (
        expected
        and collect_sorted_tuples(queries.similar_names(spark, data_dir)) == expected
    )


def test_graph_contraction_does_not_change_clusters(cramped, tangled_dir):
    assert_same_rows(
        queries.duplicate_clusters(cramped, tangled_dir),
        run_named_sql(tangled_dir, "duplicate_clusters"),
    )
