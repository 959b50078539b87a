from __future__ import annotations

import random

import pytest

from carryover.llm import jaccard_join
from carryover.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    apply_random_edits,
    make_near_duplicate_rows,
    fold_case,
    random_words,
    assert_same_multiset,
    brute_force_component_ids,
    find_texts_with_hash_collision,
    with_clashing_columns,
    words_of,
)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of(fold_case(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def assert_matches_reference(spark, rows, width, threshold, **kwargs):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = find_jaccard_components(
        with_clashing_columns(make_corpus_df(spark, rows)),
        width,
        float(threshold),
        **kwargs,
    )
    assert_same_multiset(
        components.collect(),
        zip(
            ids,
            map(len, shingle_sets),
            brute_force_component_ids(ids, shingle_sets, threshold),
        ),
    )


@pytest.mark.parametrize(
    ("width", "threshold", "group_sets"),
    [(3, "0.9", 256), (5, "0.8", 3), (1, "0.35", 1), (2, "1", 4)],
)
def test_components_match_brute_force(spark, width, threshold, group_sets):
    assert_matches_reference(
        spark,
        make_near_duplicate_rows(seed=width) + EDGE_CASE_ROWS,
        width,
        threshold,
        group_sets=group_sets,
    )


def test_components_are_unaffected_by_query_plan_or_hash_collisions(cramped):
    null_id_rows = [(None, text) for text in find_texts_with_hash_collision(cramped)]
    assert_matches_reference(
        cramped,
        make_near_duplicate_rows(seed=11) + null_id_rows,
        3,
        "0.9",
        group_sets=2,
    )


def test_no_links_are_lost_when_skew_handling_is_forced(spark, monkeypatch):
    monkeypatch.setattr("carryover.llm.linking._FEW_APART", 0)
    monkeypatch.setattr("carryover.llm.linking._TILE", 5)
    assert_matches_reference(
        spark,
        make_near_duplicate_rows(seed=13) + EDGE_CASE_ROWS,
        2,
        "0.8",
        group_sets=2,
    )


def test_link_counts_are_exact_and_include_duplicates(spark):
    rows = make_near_duplicate_rows(seed=12) + EDGE_CASE_ROWS
    shingle_sets = [shingles(text, 5) for _, text in rows]
    n_links = [
        (
            sum(
                5 * len(left & right) >= 4 * len(left | right) for right in shingle_sets
            )
            - 1
            if left
            else 0
        )
        for left in shingle_sets
    ]
    components = find_jaccard_components(
        make_corpus_df(spark, rows), group_sets=5, count_links=True
    )
    assert_same_multiset(
        components.select("doc_id", "n_links").collect(),
        zip((doc_id for doc_id, _ in rows), n_links),
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_doc = [f"t{index}" for index in range(10)]
    long_doc = random_words(random.Random(1), 200_000, vocabulary=10**9)
    texts = [
        short_doc,
        short_doc[:9],
        short_doc[2:],
        long_doc,
        long_doc[:-100],
        long_doc[:150_000],
    ]
    components = find_jaccard_components(
        make_corpus_df(spark, list(enumerate(map(" ".join, texts)))), 1, 0.9
    )
    assert dict(components.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 3,
        5: 5,
    }


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    call_counts = []
    original_open = jaccard_join._JaccardJoin._open
    base_words = random_words(rng, 400)
    rows = [
        (index, " ".join(apply_random_edits(rng, base_words, 1)))
        for index in range(1_200)
    ]

    def spy_open(join, groups, pairs):
        call_counts.append((pairs.count(), groups.count()))
        return original_open(join, groups, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "_open", spy_open)
    components = find_jaccard_components(
        make_corpus_df(spark, rows), 3, 0.9, group_sets=8
    )
    assert {row.component_id for row in components.collect()} == {0}
    n_groups = call_counts[0][1]
    assert n_groups > 100 and sum(n_pairs for n_pairs, _ in call_counts) < 10 * n_groups


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    docs = with_clashing_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected_ids = [-1, -2, -3, None, None, None, -4, -5, -6, -7, -(2**63)]
    assert_same_multiset(
        deduplicated.select("doc_id", "node").collect(),
        ((doc_id, "node") for doc_id in expected_ids),
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_jaccard_components(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_components(make_corpus_df(spark, []), threshold=0)
