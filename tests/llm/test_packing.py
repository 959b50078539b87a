from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from carryover.llm import queries
from carryover.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    assert_same_multiset,
    with_clashing_columns,
)
from tests.support.folders import make_df


@pytest.fixture(scope="module")
def vocabulary():
    return queries.get_tokenizer_path("byte_bpe_50k.json")


def reference_chunks(rows, tokenizer_path: str, capacity: int):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(end - capacity, 0) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def validate_sequence_lengths(packed_rows, capacity: int) -> list[int]:
    """Assert that each sequence's chunks are contiguous and within capacity, and return the sequence lengths."""
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(30)
    gaps = []

    def compute_placement_cost(sequence: int, size: int) -> int:
        counts = Counter(
            gap - size * (index == sequence) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    for size in rng.choices(range(1, 31), k=400):
        candidate_costs = [
            compute_placement_cost(index, size)
            for index, gap in enumerate(gaps)
            if gap >= size
        ]
        sequence, offset = packer.place(size)
        if candidate_costs:
            assert compute_placement_cost(sequence, size) == min(candidate_costs)
        else:
            gaps.append(30)
        assert offset == 30 - gaps[sequence]
        gaps[sequence] -= size


def test_edge_case_documents_are_split_packed_and_assembled_losslessly(
    spark, vocabulary
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " a" * 15),
        (2, " a" * 16),
        (3, "Some words.\n " * 50_000),
        (4, "x <|endoftext|>y's  "),
    ]
    chunks = tokenize_and_split(
        with_clashing_columns(make_corpus_df(spark, rows)), vocabulary, 2, 16
    )
    packed_df = pack_pieces(chunks, 16, pool_pieces=5_000)
    expected = list(reference_chunks(rows, vocabulary, 16))
    packed_rows = packed_df.collect()
    assert_same_multiset((row[:5] for row in packed_rows), expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sum(row.lengths) for row in sequences.values()) == sorted(
        validate_sequence_lengths(packed_rows, 16)
    )
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_pooled_packing_has_low_padding_and_is_independent_of_partitioning(
    spark, cramped
):
    rng = random.Random(2)
    rows = [
        (index, min(int(rng.lognormvariate(3.5, 0.8)) + 1, 128))
        for index in range(9_000)
    ]
    plans = [
        pack_pieces(
            make_df(session, rows, "doc_id long, length long").repartition(
                n_partitions
            ),
            128,
            pool_pieces=3_000,
        ).collect()
        for session, n_partitions in ((spark, 1), (cramped, 7))
    ]
    assert_same_multiset(*plans)
    assert (
        len(validate_sequence_lengths(plans[0], 128))
        < 1.005 * sum(length for _, length in rows) / 128
    )


def test_preserves_unpackable_chunks_and_extra_columns(spark):
    chunks = with_clashing_columns(
        make_df(spark, [(None,), (0,), (9,), (4,), (4,)], "length long")
    )
    packed_df = pack_pieces(chunks, 8)
    assert packed_df.columns == [*chunks.columns, "sequence_id"]
    expected = [
        (None, None, None),
        (0, None, None),
        (9, None, None),
        (4, 0, 0),
        (4, 0, 4),
    ]
    assert_same_multiset(
        packed_df.select("length", "sequence_id", "offset", "pool").collect(),
        ((*row, "pool") for row in expected),
    )


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert queries.build_packing_plan(make_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            make_corpus_df(spark, []),
            queries.get_tokenizer_path("word_bpe_49k.json"),
            2,
            16,
        )


def test_query_packs_all_documents_with_low_padding(spark, medium_dir, vocabulary):
    docs = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.packed_pieces(spark, medium_dir).collect()
    expected = (
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(docs, vocabulary, 1_024)
    )
    assert_same_multiset((row[:5] for row in packed_rows), expected)
    lengths = validate_sequence_lengths(packed_rows, 1_024)
    assert len(lengths) < 1.005 * sum(lengths) / 1_024
