from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carryover.llm.arrays import TokenizedWords
from carryover.llm.grammar import build_re_pair_grammar
from carryover.llm.periodic_runs import RunFinder, collapse_runs
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    random_words,
    assert_same_multiset,
    with_clashing_columns,
    words_of,
)

# Generates texts with nested repetitions, interleaved with single words.
NESTED_REPEATS = st.recursive(
    st.sampled_from(["a ", "b\n", "c\t "]),
    lambda inner: st.builds(
        lambda parts, n: "".join(parts) * n,
        st.lists(inner, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=8,
).map(lambda text: text[:600])


def brute_force_runs(
    words: list[str], min_length: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run by checking each period at each position."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            group_size = len(list(group))
            if is_match and group_size + period >= max(
                min_length, min_repeats * period
            ):
                periods.setdefault((start, group_size + period), period)
            start += group_size
    return sorted(
        ((*interval, period) for interval, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def assert_matches_reference(
    texts: list[str], min_length: int = 6, min_repeats: int = 4
) -> None:
    results = (
        RunFinder(min_length, min_repeats)
        .collapse(TokenizedWords(pa.array(texts, pa.string())))
        .to_pylist()
    )
    for words, result in zip(map(words_of, texts), results, strict=True):
        expected_runs = brute_force_runs(words, min_length, min_repeats)
        assert [tuple(run.values()) for run in result["runs"]] == expected_runs
        assert words_of(result["kept"].decode()) == remove_repeated_words(
            words, expected_runs
        )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(NESTED_REPEATS | st.text("ab  ", max_size=90), min_size=1, max_size=4),
    st.integers(4, 7),
    st.integers(2, 4),
)
def test_runs_match_brute_force(texts, min_length, min_repeats):
    assert_matches_reference(texts, min_length, min_repeats)


@pytest.mark.parametrize("min_repeats", [2, 3, 4])
def test_handles_run_dense_and_rolling_hash_adversarial_inputs(min_repeats):
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 1_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = ["ab"[pos.bit_count() % 2] for pos in range(2_048)]
    growing_prefixes = [f"w{word}" for size in range(40) for word in range(size)] * 4
    assert_matches_reference(
        [" ".join(fibonacci), " ".join(thue_morse), " ".join(growing_prefixes)],
        4,
        min_repeats,
    )


def test_grammar_rules_expand_consistently_and_compress_repeats():
    symbols = np.concatenate([np.tile(np.arange(7), 3_000), np.zeros(5_000, int)])
    grammar = build_re_pair_grammar(symbols, np.array([21_000, 5_000]))
    rules, starts = grammar.uses(np.arange(len(grammar.length)))
    expansions = {
        (rule, symbols[start : start + grammar.length[rule]].tobytes())
        for rule, start in zip(rules, starts)
    }
    assert len(expansions) == len(grammar.length) < 70
    assert len(starts) == len(symbols) - 2 and {21_000, 5_000} <= set(grammar.length)


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (1, " so\n\nha ha\tha ha ha ha  ha\r\nend "),
        (2, "a b " * 4),
        (2, "a b a b a b a"),
        (None, "é " * 6),
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, rows + EDGE_CASE_ROWS))
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.columns == [*docs_df.columns, "n_removed"]
    expected = [
        (1, " so\n\nha end ", 9, 6, (1, 7, 1)),
        (2, "a b ", 8, 6, (0, 8, 2)),
        (2, "a b a b a b a", 7, 0),
    ]
    expected += [
        (None, "é ", 6, 5, (0, 6, 1)),
        *((*row, len(words_of(row[1])), 0) for row in EDGE_CASE_ROWS),
    ]
    actual = collapsed_df.collect()
    assert_same_multiset(
        (
            (row.doc_id, row.text, row.n_words, row.n_removed, *map(tuple, row.runs))
            for row in actual
        ),
        expected,
    )
    assert {(row.row, row.collapsed, row["a.b"]) for row in actual} == {
        ("row", "collapsed", "a.b")
    }


def test_scans_very_long_texts_without_truncation(spark):
    repeat_unit = [f"u{index}" for index in range(60_000)]
    unique_words = [
        f"{word}{pos}"
        for pos, word in enumerate(random_words(random.Random(1), 200_000))
    ]
    texts = [
        "ha " * 500_000,
        " ".join(repeat_unit * 4 + repeat_unit[:5]),
        " ".join((repeat_unit * 4)[:-1]),
        " ".join(unique_words + ["x"] * 6),
    ]
    actual = (
        collapse_runs(make_corpus_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .select("runs")
        .collect()
    )
    expected = [[(0, 500_000, 1)], [(0, 240_005, 60_000)], [], [(200_000, 6, 1)]]
    assert [list(map(tuple, row.runs)) for row in actual] == expected


def test_empty_input_avoids_shuffle_and_min_repeats_of_one_is_rejected(spark):
    collapsed_df = collapse_runs(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert (
        collapsed_df.collect() == []
        and "Exchange"
        not in collapsed_df._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="twice"):
        collapse_runs(make_corpus_df(spark, []), min_repeats=1)
