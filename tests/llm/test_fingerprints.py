from __future__ import annotations

import random

import pytest
import regex
from pyspark.sql.functions import col, size

from carryover.llm.fingerprints import (
    ANCHOR_WORDS,
    STOP_WORDS,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    match_signatures,
    parse_fingerprint,
    spot_signatures,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    apply_random_edits,
    make_near_duplicate_rows,
    random_words,
    uses_python_worker,
    assert_same_multiset,
    brute_force_component_ids,
    with_clashing_columns,
)


def reference_signatures(
    text: str | None, chain_length: int = 2, spot_distance: int = 1
) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(start: int) -> tuple:
        content_words = [
            word for word in words[start:] if word not in ANCHOR_WORDS + STOP_WORDS
        ]
        return tuple(content_words[spot_distance - 1 :: spot_distance][:chain_length])

    signatures = {
        (word, *build_chain(position))
        for position, word in enumerate(words)
        if word in ANCHOR_WORDS
    }
    return (signatures or {(None, *words)}) | {("", *build_chain(0))}


def compute_pair_similarities(spark, pairs, **kwargs):
    texts = spark.createDataFrame(pairs, "left string, right string")
    signatures = texts.select(
        *(spot_signatures(column, **kwargs).alias(column) for column in texts.columns)
    )
    return signatures.select(
        size("left"), jaccard_similarity("left", "right")
    ).collect()


@pytest.mark.parametrize(("chain_length", "spot_distance"), [(2, 1), (3, 2)])
def test_spot_signature_similarity_matches_reference(
    spark, chain_length, spot_distance
):
    rng = random.Random(1)
    originals = [random_words(rng, rng.randrange(1, 120)) for _ in range(60)]
    pairs = [
        (
            " ".join(words),
            ", ".join(apply_random_edits(rng, words, rng.randrange(6))).title(),
        )
        for words in originals
    ]
    pairs += [
        (left, right) for _, left in EDGE_CASE_ROWS for _, right in EDGE_CASE_ROWS
    ]

    signature_pairs = [
        [reference_signatures(text, chain_length, spot_distance) for text in pair]
        for pair in pairs
    ]
    expected = [
        (len(left), len(left & right) / len(left | right))
        for left, right in signature_pairs
    ]
    assert (
        list(
            map(
                tuple,
                compute_pair_similarities(
                    spark, pairs, chain_length=chain_length, spot_distance=spot_distance
                ),
            )
        )
        == expected
    )


def test_similarity_tolerates_boilerplate_and_does_not_truncate_long_text(spark):
    rng = random.Random(2)
    article = " ".join(random_words(rng, 600))
    long_text = " ".join(random_words(rng, 200_000))
    page = f"Home | News | Sport | Sign in\n{article}\nContact | Privacy | Terms of use"
    (_, boilerplate_similarity), (_, suffix_similarity) = compute_pair_similarities(
        spark, [(article, page), (long_text, f"{long_text} the very end")]
    )
    assert boilerplate_similarity > 0.9
    assert 0.99 < suffix_similarity < 1


@pytest.mark.parametrize("threshold", ["0.8", "0.5", "1"])
def test_class_ids_match_brute_force(spark, threshold):
    rows = make_near_duplicate_rows(seed=4, n_families=8) + EDGE_CASE_ROWS
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [reference_signatures(text) for _, text in rows]
    docs = with_clashing_columns(make_corpus_df(spark, rows))
    actual = []
    assert not uses_python_worker(
        spark,
        lambda: actual.extend(fingerprint_documents(docs, float(threshold)).collect()),
    )
    assert_same_multiset(
        ((row.doc_id, row.class_id) for row in actual),
        zip(ids, brute_force_component_ids(ids, signature_sets, threshold)),
    )
    assert len({row.fingerprint for row in actual}) == len(
        set(map(frozenset, signature_sets))
    )


def test_fingerprint_round_trips_signatures(spark):
    signatures_df = make_corpus_df(
        spark, make_near_duplicate_rows(seed=5, n_families=2)
    ).select(spot_signatures("text").alias("signatures"))
    assert signatures_df.filter(
        ~parse_fingerprint(fingerprint("signatures")).eqNullSafe(col("signatures"))
    ).isEmpty()


def test_empty_input_preserves_columns(spark):
    signatures_df = with_clashing_columns(make_corpus_df(spark, [])).withColumn(
        "signatures", spot_signatures("text")
    )
    matched = match_signatures(signatures_df)
    assert (matched.columns, matched.collect()) == (signatures_df.columns, [])
