"""Test wildcard joins, edit distance and connected components against brute-force results."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from carryover.operators.components import connected_components
from carryover.operators.edit_distance import find_similar_pairs
from carryover.operators.patterns import (
    match_pattern,
    join_on_literal_keys,
    aggregate_matches,
)
from tests.support.brute_force import edit_distance
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import make_df
from tests.support.metrics import track_shuffle_read_rows


def random_texts(
    rng: random.Random, alphabet: str, max_length: int, count: int
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(max_length + 1)))
        for _ in range(count)
    ]


def like(value: str | None, pattern: str | None) -> bool:
    if value is None or pattern is None:
        return False
    return bool(
        re.fullmatch(
            "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in pattern),
            value,
            re.DOTALL,
        )
    )


def test_pattern_join_returns_each_match_exactly_once(spark):
    rng = random.Random(4)

    def add_wildcards(value: str) -> str:
        return "".join(
            rng.choices([c, "_", "%", f"%{c}"], [20, 1, 1, 1])[0] for c in value
        )

    values = list(
        zip(
            random_texts(rng, "aab\\.$(\n🙂%", 4, 200),
            random_texts(rng, "aaab_", 22, 200),
        )
    )
    patterns = [
        (add_wildcards(a), rng.choice([b, add_wildcards(b), f"%{b[2:7]}%"]))
        for a, b in values
    ]
    patterns += [("%", "%"), ("_%", "___"), ("", "%"), (None, "%"), ("%\\%", "%b%b%")]
    patterns += [("a", f"long.common.start.{n}{rng.choice('_%')}") for n in range(120)]
    values += [
        ("a", None),
        *(("a", f"long.common.start.{n}") for n in range(0, 1200, 7)),
    ]

    patterns_df = make_df(
        spark,
        [(n, *pair) for n, pair in enumerate(patterns)],
        "p int, p1 string, p2 string",
    )
    values_df = make_df(
        spark,
        [(n, *pair) for n, pair in enumerate(values)],
        "v int, v1 string, v2 string",
    )
    expected = [
        (p, v)
        for p, ps in enumerate(patterns)
        for v, vs in enumerate(values)
        if all(map(like, vs, ps))
    ]
    assert (
        collect_sorted_tuples(
            match_pattern(patterns_df, values_df, {"p1": "v1", "p2": "v2"}), "p", "v"
        )
        == expected
    )

    totals_df = aggregate_matches(
        patterns_df,
        values_df.selectExpr("*", "1L AS n"),
        {"p1": "v1", "p2": "v2"},
        n="sum",
        v="min",
    )
    matches = {
        pattern: [v for v, vs in enumerate(values) if all(map(like, vs, pattern))]
        for pattern in patterns
    }
    assert collect_sorted_tuples(totals_df) == sorted(
        (*pattern, len(value_ids), value_ids[0])
        for pattern, value_ids in matches.items()
        if value_ids
    )


@pytest.mark.parametrize("count", [1_000, 8_000])
def test_patterns_differing_only_between_wildcards_yield_few_candidates(spark, count):
    patterns_df = spark.range(count).selectExpr("'%cliente' || id || 'x%' AS pattern")
    values_df = spark.range(count).selectExpr("'o cliente' || id || 'x novo' AS value")
    assert (
        count
        <= join_on_literal_keys(patterns_df, values_df, {"pattern": "value"}).count()
        < 2 * count
    )


@pytest.mark.parametrize("count", [2_000, 16_000])
def test_patterns_without_selective_ngrams_yield_few_candidates(spark, count):
    """Each digit occurs in about 75% of values, so only a combination of digits and positions is selective."""
    values_df = spark.range(count).selectExpr(
        "id", "lpad(pmod(xxhash64(id), 10000000000000), 13, '0') AS value"
    )
    masked_expr = "regexp_replace(value, '(.).', '$1_')"
    pattern_exprs = (
        f"{masked_expr}, '%' || substr({masked_expr}, 2), '%' || {masked_expr} || '%'"
    )
    patterns_df = values_df.selectExpr(
        f"elt(int(id % 3) + 1, {pattern_exprs}) AS pattern"
    )
    assert (
        count
        <= join_on_literal_keys(
            patterns_df, values_df.drop("id"), {"pattern": "value"}
        ).count()
        < 1.5 * count
    )


def test_extended_join_keys_preserve_all_matches(spark, monkeypatch):
    monkeypatch.setattr("carryover.operators.patterns._FEW", 1)
    monkeypatch.setattr("carryover.operators.patterns._FIRST_EXTENSION", 1)
    rng = random.Random(5)
    values = sorted(
        {*zip(random_texts(rng, "a🙂", 7, 500), random_texts(rng, "ab\x03", 3, 500))}
    )
    patterns = sorted(
        {*zip(random_texts(rng, "a🙂_%%", 6, 900), random_texts(rng, "ab_%%%", 3, 900))}
    )
    patterns_df = make_df(spark, patterns, "p1 string, p2 string")
    values_df = make_df(spark, values, "v1 string, v2 string")
    expected = [
        (*pattern, *value)
        for pattern in patterns
        for value in values
        if all(map(like, value, pattern))
    ]
    assert (
        collect_sorted_tuples(
            match_pattern(patterns_df, values_df, {"p1": "v1", "p2": "v2"})
        )
        == expected
    )


def test_wildcard_only_patterns_use_per_length_aggregates(spark):
    """Materializing their matches would produce two billion pairs."""
    patterns_df = spark.range(1, 4_001).selectExpr(
        "translate(bin(id), '01', '_%') AS pattern"
    )
    values_df = spark.range(500_000).selectExpr("lpad(id, 20, '0') AS value", "1L AS n")
    assert set(
        collect_sorted_tuples(
            aggregate_matches(patterns_df, values_df, {"pattern": "value"}, n="sum"),
            "n",
        )
    ) == {(500_000,)}


def test_patterns_with_long_common_prefix_avoid_cross_join(spark):
    """A cross join would require ten billion comparisons."""
    ids_df = spark.range(100_000)
    patterns_df = ids_df.selectExpr(
        "id AS p", "'guest.number.' || id || '_a' AS pattern"
    )
    values_df = ids_df.selectExpr("id AS v", "'guest.number.' || id || '-a' AS value")
    matches_df = match_pattern(patterns_df, values_df, {"pattern": "value"})
    assert collect_sorted_tuples(matches_df, "count(*)", "count_if(p = v)") == [
        (100_000, 100_000)
    ]


def test_patterns_with_unique_prefix_or_suffix_do_not_shuffle_all_value_ngrams(cramped):
    values_df = cramped.range(2_000).selectExpr("md5(string(id)) AS value", "1L AS n")
    patterns_df = cramped.range(200).selectExpr(
        "overlay(md5(string(id)) PLACING '_' FROM int(id % 32) + 1) AS pattern"
    )
    with track_shuffle_read_rows(cramped) as shuffle_rows:
        assert (
            collect_sorted_tuples(
                aggregate_matches(
                    patterns_df, values_df, {"pattern": "value"}, n="sum"
                ),
                "n",
            )
            == [(1,)] * 200
        )
    assert sum(shuffle_rows) < 5 * 2_000


def test_pattern_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    patterns_df = make_df(spark, [("%a" * 30 + "%_b%a",)], "p string")
    values_df = make_df(spark, [("b" + "a" * 200,)], "v string")
    assert match_pattern(patterns_df, values_df, {"p": "v"}).isEmpty()


@pytest.mark.parametrize(("max_edits", "bucket_rows"), [(2, 10_000), (2, 12), (1, 12)])
def test_finds_all_similar_pairs_regardless_of_bucket_size(
    spark, max_edits, bucket_rows
):
    rng = random.Random(6)
    texts = random_texts(rng, "ab🙂", 8, 150) + [
        f"loja 1{n}1 sul" for n in rng.sample(range(3000), 80)
    ]
    texts += ["c" * n for n in range(15)] + [
        f"cccc{middle}cccc" for middle in random_texts(rng, "cd", 5, 60)
    ]
    rows = sorted({(rng.choice([1, 1, 1, 2]), text) for text in texts})
    distances = [
        (day, a, b, edit_distance(a, b))
        for (day, a), (other_day, b) in combinations(rows, 2)
        if day == other_day
    ]

    pairs_df = find_similar_pairs(
        make_df(spark, rows, "day int, text string"),
        ["day"],
        "text",
        max_edits,
        bucket_rows,
    )
    assert collect_sorted_tuples(pairs_df, "a.day", "a.text", "b.text", "distance") == [
        row for row in distances if row[3] <= max_edits
    ]


def test_similarity_join_shuffles_rows_not_segments_for_unskewed_groups(spark):
    texts_df = spark.range(3_000).selectExpr(
        "id % 100 AS day", "md5(string(id)) AS text"
    )
    edited_df = spark.range(20).selectExpr(
        "id AS day", "substr(md5(string(id)), 2) AS text"
    )
    with track_shuffle_read_rows(spark) as shuffle_rows:
        assert (
            collect_sorted_tuples(
                find_similar_pairs(texts_df.union(edited_df), ["day"], "text", 2),
                "distance",
            )
            == [(1,)] * 20
        )
    assert sum(shuffle_rows) < 3 * 3_000


def test_finds_all_similar_pairs_in_skewed_and_unskewed_groups(cramped):
    rng = random.Random(7)
    rows = sorted(
        {
            (rng.choice([0, rng.randrange(30)]), text)
            for text in random_texts(rng, "abcd", 7, 200)
        }
    )
    distances = [
        (day, a, b, edit_distance(a, b))
        for (day, a), (other_day, b) in combinations(rows, 2)
        if day == other_day
    ]

    pairs_df = find_similar_pairs(
        make_df(cramped, rows, "day int, text string"), ["day"], "text", 2, 10_000
    )
    assert collect_sorted_tuples(pairs_df, "a.day", "a.text", "b.text", "distance") == [
        row for row in distances if row[3] <= 2
    ]


@pytest.mark.parametrize("sql_only", [False, True])
def test_connected_components_handles_chain_and_star_graphs(either_session, sql_only):
    rng = random.Random(8)
    nodes = rng.sample(range(-1000, 1000), 400)
    chain = nodes[:120]
    star = nodes[120:300]
    pairs = nodes[300:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
        (5000, 5000),
    ]

    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_tuples(
        connected_components(
            make_df(either_session, edges * 2, "a long, b long"), sql_only
        )
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *zip(pairs[::2], pairs[1::2])])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
