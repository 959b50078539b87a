from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carryover.llm.arrays import TokenizedWords
from carryover.llm.substring_dedup import factorize_block, remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_near_duplicate_rows,
    random_words,
    assert_same_multiset,
    find_texts_with_hash_collision,
    with_clashing_columns,
    words_of,
)


def brute_force_duplicate_masks(
    texts: list[str | None], window: int
) -> list[list[bool]]:
    """Return a mask per text marking the words covered by a window that occurs more than once."""
    tokenized_texts = list(map(words_of, texts))
    ngrams_per_text = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    masks = [[False] * len(words) for words in tokenized_texts]
    for ngrams, mask in zip(ngrams_per_text, masks):
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[start : start + window] = [True] * window
    return masks


def assert_matches_reference(spark, rows, window, **options):
    def build_expected_row(row, mask):
        spans = [
            list(positions)
            for removed, positions in groupby(range(len(mask)), mask.__getitem__)
            if removed
        ]
        remaining_words = tuple(
            word for word, removed in zip(words_of(row[1]), mask) if not removed
        )
        return (
            row[0],
            remaining_words,
            len(mask),
            sum(mask),
            tuple((span[0], len(span)) for span in spans),
        )

    result = remove_repeated_spans(
        make_corpus_df(spark, rows), window, **options
    ).collect()
    actual = [
        (
            r.doc_id,
            tuple(words_of(r.text)),
            r.n_words,
            r.n_removed,
            tuple(map(tuple, r.spans)),
        )
        for r in result
    ]
    assert_same_multiset(
        actual,
        map(
            build_expected_row,
            rows,
            brute_force_duplicate_masks([text for _, text in rows], window),
        ),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab \n", max_size=60), min_size=1, max_size=6), st.integers(1, 5)
)
def test_block_factors_cover_exactly_the_repeated_windows(texts, window):
    words = TokenizedWords(pa.array(texts, pa.string()))
    covered_positions = {
        pos
        for start, length in zip(*factorize_block(words, window))
        for pos in range(start, start + length)
    }
    flat_mask = [
        removed
        for mask in brute_force_duplicate_masks(texts, window)
        for removed in mask
    ]
    assert covered_positions == {
        pos for pos, removed in enumerate(flat_mask) if removed
    }


def test_finds_window_spanning_two_greedy_factors():
    words = TokenizedWords(pa.array(["a b c d e", "a b c x", "y c d e"]))
    assert [
        (start, length)
        for start, length in zip(*factorize_block(words, 3))
        if start < 5
    ] == [(0, 3), (2, 3)]


def test_handles_near_duplicates_footers_and_edge_case_rows(either_session):
    assert_matches_reference(
        either_session,
        make_near_duplicate_rows(seed=1) + EDGE_CASE_ROWS,
        35,
        block_passages=12,
    )


@pytest.mark.parametrize(
    ("window", "anchor_words", "block_passages"),
    [(9, 3, 10**6), (7, 2, 6), (4, 8, 3), (1, 1, 4)],
)
def test_small_vocabulary_texts_match_brute_force(
    spark, window, anchor_words, block_passages
):
    rng = random.Random(window)
    words = [letter + separator for letter in "abc" for separator in (" ", "\n", "\t ")]
    texts = ["".join(rng.choices(words, k=rng.randrange(60))) for _ in range(60)]
    assert_matches_reference(
        spark,
        [*enumerate(texts), *EDGE_CASE_ROWS],
        window,
        anchor_words=anchor_words,
        block_passages=block_passages,
    )


def test_distinguishes_null_id_texts_with_colliding_checksums(spark):
    duplicate, colliding_text = find_texts_with_hash_collision(spark)
    assert_matches_reference(
        spark, [(None, duplicate), (None, colliding_text), (None, duplicate)], 35
    )


def test_handles_self_repeating_and_very_long_texts(spark):
    long_text_words = random_words(random.Random(2), 300_000)
    texts = [
        "go " * 36,
        "stop " * 35,
        "tick tock " * 19,
        "ha " * 5_000,
        " ".join(long_text_words + long_text_words[1_000:1_035]),
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 35)


def test_preserves_whitespace_nulls_and_extra_columns(spark):
    rows = [
        (1, " own\n\nshared  run here\tand\r\nmore "),
        (2, "shared run here"),
        (3, " left \n alone "),
        (4, None),
    ]
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    cleaned_df = remove_repeated_spans(docs_df, 3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed"]
    expected = [
        (1, " own\n\nand\r\nmore ", 6),
        (2, "", 3),
        (3, " left \n alone ", 2),
        (4, None, 0),
    ]
    actual = cleaned_df.select("doc_id", "text", "n_words", "row", "`a.b`").collect()
    assert_same_multiset(actual, ((*row, "row", "a.b") for row in expected))


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_corpus_df(spark, [])).collect() == []
