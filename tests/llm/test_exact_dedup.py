from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from carryover.llm.exact_dedup import ExactDedup, drop_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    fold_case,
    uses_python_worker,
    assert_same_multiset,
    with_clashing_columns,
)
from tests.support.metrics import stage_figures


def decisions(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[fold_case(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def copies(seed: int, ids: range) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    texts = (
        f"{rng.choice(['text', 'TEXT', 'téxt', 'TÉXT'])} {max(rng.randrange(-100, 200), 0)}"
        for _ in ids
    )
    return list(zip(ids, texts))


@pytest.mark.parametrize("digest_bytes", [16, 1])
def test_digest_collisions_do_not_cause_false_duplicates(
    either_session, tmp_path, digest_bytes
):
    long_text = "Long text. " * 300_000
    rows = (
        copies(1, range(600))
        + EDGE_CASE_ROWS
        + [(700, long_text), (701, long_text.upper()), (702, f"{long_text}!")]
    )
    with_clashing_columns(make_corpus_df(either_session, rows)).write.parquet(
        source := f"{tmp_path}/new documents"
    )
    dedup = ExactDedup(either_session, source, f"{tmp_path}/state", digest_bytes)
    actual = []
    assert not uses_python_worker(
        either_session, lambda: actual.extend(dedup.catch_up().decisions().collect())
    )
    assert_same_multiset(actual, decisions(rows))


def test_state_persists_across_runs_and_stores_no_text(spark, tmp_path):
    batches, ingested_rows = [
        copies(2, range(100, 200)),
        copies(3, range(100)),
        copies(4, range(200, 300)),
        [],
    ], []
    for batch in batches:
        make_corpus_df(spark, batch).write.mode("append").parquet(
            f"{tmp_path}/documents"
        )
        ingested_rows += batch
        dedup = ExactDedup(
            spark, f"{tmp_path}/documents", f"{tmp_path}/state", state_partitions=2
        )
        assert_same_multiset(
            dedup.catch_up().decisions().collect(), decisions(ingested_rows)
        )

    state = spark.read.format("statestore").load(f"{tmp_path}/state/hits/_stream")
    assert state.count() == len({fold_case(text) for _, text in ingested_rows})
    assert (
        "file_row" in state.schema.simpleString()
        and "text" not in state.schema.simpleString()
    )


def test_resolves_digest_collisions_across_batches(spark, tmp_path):
    dedup = ExactDedup(
        spark, f"{tmp_path}/documents", f"{tmp_path}/state", 1, state_partitions=2
    )
    ingested_rows = []
    for batch in (
        copies(6, range(200, 400)) + EDGE_CASE_ROWS,
        copies(7, range(200)),
        copies(8, range(400, 600)) + EDGE_CASE_ROWS,
    ):
        make_corpus_df(spark, batch).write.mode("append").parquet(dedup.source)
        ingested_rows += batch
        assert_same_multiset(
            dedup.catch_up().decisions().collect(), decisions(ingested_rows)
        )


def test_confirmed_duplicates_are_not_reread(spark, tmp_path):
    dedup = ExactDedup(
        spark, f"{tmp_path}/documents", f"{tmp_path}/state", state_partitions=2
    )
    batches = [
        [(1, "same"), (2, "SAME")],
        [(3, "Same"), (4, "alone")],
        [(5, "same"), (0, "alone")],
    ]
    make_corpus_df(spark, batches[0], 1).write.parquet(dedup.source)
    (duplicates_file,) = (tmp_path / "documents").glob("*.parquet")
    make_corpus_df(spark, batches[1], 1).write.mode("append").parquet(dedup.source)
    dedup.catch_up()

    make_corpus_df(spark, batches[2], 1).write.mode("append").parquet(dedup.source)
    duplicates_file.unlink()
    assert_same_multiset(
        dedup.catch_up().decisions().collect(), decisions(sum(batches, []))
    )


def test_decisions_raise_after_failed_comparison_until_rerun(
    spark, tmp_path, monkeypatch
):
    make_corpus_df(spark, rows := copies(9, range(50))).write.parquet(
        source := f"{tmp_path}/documents"
    )
    dedup = ExactDedup(spark, source, f"{tmp_path}/state", state_partitions=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ExactDedup, "_compare", lambda *_: 1 / 0)
        dedup.catch_up()
    with pytest.raises(RuntimeError, match="call it again"):
        dedup.decisions()
    assert_same_multiset(dedup.catch_up().decisions().collect(), decisions(rows))


def test_parquet_source_is_not_copied(spark, tmp_path):
    spark.range(5_000).selectExpr(
        "id AS doc_id", "string(id % 4990) AS text"
    ).write.parquet(f"{tmp_path}/documents")
    with stage_figures(spark, lambda stage: stage.outputRecords()) as records_written:
        assert (
            drop_exact_duplicates(spark.read.parquet(f"{tmp_path}/documents")).count()
            == 4_990
        )
    assert 5_000 <= sum(records_written) < 5_500


def test_supports_hive_partitioned_source(spark, tmp_path):
    rows = copies(5, range(200)) + EDGE_CASE_ROWS
    docs = make_corpus_df(spark, rows).selectExpr(
        "*", "elt(int(pmod(doc_id, 2)) + 1, 'en', 'pt BR') AS lang"
    )
    docs.write.partitionBy("lang").parquet(source := f"{tmp_path}/documents.parquet")
    dedup = ExactDedup(spark, source, f"{tmp_path}/state").catch_up()
    assert_same_multiset(dedup.decisions().collect(), decisions(rows))
    assert dedup.kept_documents().exceptAll(docs).isEmpty()


def test_deduplicates_arbitrary_dataframe_and_preserves_schema(spark):
    docs = with_clashing_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = (
        (doc_id, "file")
        for doc_id, _, _, is_kept, _ in decisions(EDGE_CASE_ROWS)
        if is_kept
    )
    assert_same_multiset(deduplicated.select("doc_id", "file").collect(), expected)


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_corpus_df(spark, [])).collect() == []
