from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, permutations
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carryover.llm import spelling
from carryover.llm.spelling import (
    cluster_spelling_variants,
    extract_words,
    compute_letter_signatures,
    find_one_edit_pairs,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    assert_same_multiset,
    with_clashing_columns,
)
from tests.support.folders import make_df


def is_within_one_edit(left: str, right: str) -> bool:
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    pos = len(commonprefix([left, right]))
    return (
        left[pos + 1 :] == right[pos + 1 :]
        or left[pos:] == right[pos + 1 :]
        or left[pos + 1 :] == right[pos:]
    )


def brute_force_spelling_groups(
    counts: Counter, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> list[tuple]:
    """Compute the expected rows of `cluster_spelling_variants` by comparing all word pairs."""
    freq = {
        word: count
        for word, count in counts.items()
        if len(word) >= min_length and count >= min_count
    }
    neighbors = {
        word: [other for other in freq if is_within_one_edit(word, other)]
        for word in freq
    }
    top_neighbor = {
        word: min(others, key=lambda other: (-freq[other], other))
        for word, others in neighbors.items()
        if others
    }
    parent = {
        word: other
        for word, other in top_neighbor.items()
        if freq[other] >= dominance * freq[word]
    }

    def find_root(word: str) -> str:
        return find_root(parent[word]) if word in parent else word

    return [
        (
            word,
            parent.get(word),
            find_root(word),
            freq[word],
            len(neighbors[word]),
            freq.get(parent.get(word)),
        )
        for word in freq
    ]


def make_vocabulary_df(spark, words):
    return make_df(spark, [(word, 1) for word in words], "word string, n long")


@settings(max_examples=300, deadline=None)
@given(
    st.text("abcdeé😀", min_size=1),
    st.text("aeé"),
    st.text("abz", max_size=1),
    st.characters(codec="utf-8"),
)
@pytest.mark.parametrize("n_parts", [3, 4, 7])
def test_single_edit_preserves_a_signature_and_bounds_sketch_distance(
    n_parts, prefix, suffix, old_char, new_char
):
    sketches, signatures = compute_letter_signatures(
        pa.array([prefix + old_char + suffix, prefix + new_char + suffix]), n_parts
    )
    matches = signatures[0] == signatures[1]
    assert (
        len(matches) == n_parts * (n_parts - 1) // 2
        and matches[: None if old_char else (n_parts + 1) // 2].any()
    )
    assert (int(sketches[0] ^ sketches[1]) % 2**64).bit_count() <= 1 + len(old_char)


@pytest.mark.parametrize(("n_parts", "bucket_letters"), [(4, 1_024), (3, 6), (5, 40)])
def test_one_edit_pairs_match_brute_force(cramped, n_parts, bucket_letters):
    rng = random.Random(n_parts)
    words = {
        "".join(rng.choices(rng.choice(["ab", "aeé😀t"]), k=rng.randrange(1, 10)))
        for _ in range(900)
    }
    actual = (
        find_one_edit_pairs(make_vocabulary_df(cramped, words), n_parts, bucket_letters)
        .select("word", "other")
        .collect()
    )
    assert_same_multiset(
        actual,
        (pair for pair in combinations(sorted(words), 2) if is_within_one_edit(*pair)),
    )


def test_anagrams_with_common_prefix_avoid_quadratic_join(spark, monkeypatch):
    """All 5,040 anagrams share every signature and their first half, so a naive join on any of these yields 25 million pairs."""
    words = ["commonstart" + "".join(suffix) for suffix in permutations("abcdefg")]
    candidate_counts = []
    original_verified_pairs = spelling._verified_pairs

    def spy_verified_pairs(entries_df):
        candidate_counts.append(
            entries_df.groupBy("bucket")
            .count()
            .selectExpr("sum(count * count)")
            .first()[0]
            or 0
        )
        return original_verified_pairs(entries_df)

    monkeypatch.setattr(spelling, "_verified_pairs", spy_verified_pairs)
    pairs_df = find_one_edit_pairs(
        make_vocabulary_df(spark, [*words, "commonstartabcdef"]), bucket_letters=64
    )
    assert pairs_df.count() == 7 and sum(candidate_counts) < 400 * len(words)


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = Counter(
        spelling=2_000,
        speling=200,
        spelinq=20,
        spelinqq=2,
        spellings=201,
        spellin=1,
        spelng=50,
    )
    counts += Counter(abcdefgé=30, abcdefgz=30, abcdefg=3, abcdefgy=4, unrelated=2)
    words_df = make_df(
        spark,
        [(word,) for word in [*counts.elements(), None, None, "", ""]],
        "word string",
    )
    actual = cluster_spelling_variants(with_clashing_columns(words_df)).collect()
    assert_same_multiset(actual, brute_force_spelling_groups(counts))
    assert {
        ("spelinqq", "spelinq", "spelling", 2, 1, 20),
        ("abcdefg", "abcdefgz", "abcdefgz", 3, 3, 30),
    } <= set(actual)


def test_extracts_words_from_edge_case_rows(spark):
    rows = [
        (1, "ÉCOLE d'Été,x2Y ×÷ aĀb"),
        (1, "ÉCOLE"),
        *EDGE_CASE_ROWS[:4],
        (None, "Nameless"),
    ]
    actual = extract_words(with_clashing_columns(make_corpus_df(spark, rows))).collect()
    assert_same_multiset(
        actual,
        [
            *((1, word) for word in "École d Été x y ×÷ a b École".split()),
            (None, "nameless"),
        ],
    )


def test_handles_very_long_text_and_words(spark):
    long_word = "".join(random.Random(1).choices("acgt", k=8_000))
    text = (
        "sentence " * 200_000
        + f"sentense {long_word} {long_word[:-9]}{long_word[-8:]} " * 2
    )
    actual = cluster_spelling_variants(
        extract_words(make_corpus_df(spark, [(1, text), *EDGE_CASE_ROWS]))
    ).collect()
    assert_same_multiset(
        actual,
        brute_force_spelling_groups(
            Counter(text.split()) + Counter(without=2, delivered=2)
        ),
    )


def test_handles_empty_input_and_rejects_dominance_that_allows_cycles(spark):
    words_df = extract_words(make_corpus_df(spark, []))
    assert cluster_spelling_variants(words_df).collect() == []
    with pytest.raises(ValueError, match="circle"):
        cluster_spelling_variants(words_df, dominance=1)
