"""End-to-end tests of the pipeline stages on sample documents seeded with known cases."""

from __future__ import annotations

import random
import zlib
from itertools import compress

import pytest

import corpus_pipeline
from carryover.llm.corpus import materialize
from carryover.llm.queries import (
    QUALITY_THRESHOLD,
    quality_classifier,
    read_table,
    get_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    fold_case,
    random_words,
    assert_same_multiset,
    find_texts_with_hash_collision,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_packing import validate_sequence_lengths, reference_chunks
from tests.support.folders import make_df


def collect_stage_outputs(spark, docs_df, data_dir) -> dict[str, list]:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, results[name] = result_df, result_df.collect()
    return results


def test_each_stage_removes_only_its_target_case(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    high_quality_df = docs_df.join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    ).filter("quality = 1 AND lang = 'en'")
    rng = random.Random(1)
    words = [
        word
        for row in high_quality_df.orderBy("doc_id").collect()
        for word in words_of(row.text)
    ]

    def sample_text(n_words: int) -> str:
        return " ".join(rng.choices(words, k=n_words))

    duplicate = sample_text(300)
    near_duplicate = sample_text(300)
    passage = sample_text(60)
    prefix = sample_text(200)
    suffix = sample_text(200)
    texts = {
        1: f" {sample_text(150)}\n\n{sample_text(150)} ",
        2: "".join(f"{word.upper()}!! " for word in sample_text(30).split()) * 8,
        3: duplicate.capitalize(),
        4: duplicate,
        5: near_duplicate,
        6: f"{near_duplicate} {sample_text(10)}",
        7: f"{prefix}\n{passage} {suffix}",
        8: f"{sample_text(300)} {passage}",
        9: passage,
    }
    rows = [
        (doc_id, text, "en", "made up", len(text)) for doc_id, text in texts.items()
    ]
    results = collect_stage_outputs(
        spark, make_df(spark, rows, docs_df.schema), medium_dir
    )

    assert {
        name: sorted(row.doc_id for row in rows) for name, rows in results.items()
    } == {
        "quality_classifier": [1, 3, 4, 5, 6, 7, 8, 9],
        "exact_dedup": [1, 4, 5, 6, 7, 8, 9],
        "jaccard_join": [1, 4, 5, 7, 8, 9],
        "substring_dedup": [1, 4, 5, 7, 8],
        "packing": [1, 4, 5, 7, 8],
    }
    cleaned_by_id = {row.doc_id: row for row in results["substring_dedup"]}
    assert [cleaned_by_id[doc_id].text for doc_id in (1, 4, 5, 7)] == [
        texts[1],
        duplicate,
        near_duplicate,
        f"{prefix}\n{suffix}",
    ]
    assert all(row.n_chars == len(row.text) for row in cleaned_by_id.values())


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Edge-case rows, a very long text with a near-duplicate, and null-ID texts with colliding checksums, one duplicated."""
    long_text, (duplicate, colliding_text) = " ".join(
        random_words(random.Random(2), 60_000)
    ), find_texts_with_hash_collision(spark)
    return [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} and more"),
        (None, duplicate),
        (None, duplicate),
        (None, colliding_text),
    ]


def run_stage_and_check_passthrough(stage, spark, rows, data_dir) -> list[tuple]:
    """Run a stage, assert that extra columns pass through unchanged, and return its (doc_id, text) rows."""
    docs_df = with_clashing_columns(make_corpus_df(spark, rows))
    result_df = stage(spark, docs_df, data_dir)
    result_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes and {row[2:] for row in result_rows} == {
        tuple(docs_df.columns[2:])
    }
    return [row[:2] for row in result_rows]


def test_quality_stage_keeps_only_rows_meeting_threshold(spark, small_dir, odd_rows):
    labeled_df = read_table(spark, small_dir, "documents").join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    high_quality_text = (
        labeled_df.filter("quality = 1 AND n_chars > 1000")
        .orderBy("doc_id")
        .first()
        .text
    )
    rows = [
        *odd_rows,
        (None, high_quality_text),
        (3, high_quality_text * 300),
        (3, high_quality_text * 300),
    ]
    probabilities = quality_classifier(spark, small_dir).chances(
        [(text or "").encode() for _, text in rows]
    )
    assert min(probabilities) < QUALITY_THRESHOLD <= min(probabilities[-3:])
    assert_same_multiset(
        run_stage_and_check_passthrough(
            corpus_pipeline.keep_good, spark, rows, small_dir
        ),
        compress(rows, probabilities >= QUALITY_THRESHOLD),
    )


def test_exact_dedup_stage_keeps_highest_id_per_text(spark, small_dir, odd_rows):
    max_id_by_text = {
        fold_case(text): doc_id
        for doc_id, text in sorted(
            odd_rows, key=lambda row: (row[0] is not None, row[0] or 0)
        )
    }
    actual = run_stage_and_check_passthrough(
        corpus_pipeline.drop_copies, spark, odd_rows, small_dir
    )
    assert_same_multiset(
        ((fold_case(text), doc_id) for doc_id, text in actual), max_id_by_text.items()
    )


def test_near_dedup_stage_keeps_first_row_per_connected_component(
    spark, small_dir, odd_rows
):
    actual = run_stage_and_check_passthrough(
        corpus_pipeline.drop_similar, spark, odd_rows, small_dir
    )
    expected = {
        (doc_id, fold_case(text))
        for doc_id, text in odd_rows
        if doc_id not in (2, 2**63 - 1)
    }
    assert_same_multiset(
        ((doc_id, fold_case(text)) for doc_id, text in actual), expected
    )


def test_substring_dedup_stage_keeps_only_unrepeated_text(spark, small_dir, odd_rows):
    actual = run_stage_and_check_passthrough(
        corpus_pipeline.cut_repeats, spark, odd_rows, small_dir
    )
    assert_same_multiset(actual, [*EDGE_CASE_ROWS, (2, "and more"), odd_rows[-1]])


def test_packing_stage_packs_every_chunk(spark, small_dir, odd_rows):
    packed_rows = corpus_pipeline.pack_sequences(
        spark, with_clashing_columns(make_corpus_df(spark, odd_rows)), small_dir
    ).collect()
    expected_chunks = reference_chunks(
        odd_rows, get_tokenizer_path("byte_bpe_50k.json"), 1024
    )
    actual = (
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
        for row in packed_rows
    )
    assert_same_multiset(
        actual,
        ((*chunk, zlib.crc32(token_ids)) for *chunk, token_ids in expected_chunks),
    )
    assert validate_sequence_lengths(packed_rows, 1024)


def test_empty_input_produces_empty_output_at_every_stage(spark, small_dir):
    assert not any(
        collect_stage_outputs(spark, make_corpus_df(spark, []), small_dir).values()
    )


def test_full_run_packs_deduplicated_documents(spark, small_dir):
    text_by_id = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()}
    assert (
        len(text_by_id) / 2
        < len(packed_ids)
        == len({text_by_id[doc_id].lower() for doc_id in packed_ids})
    )
