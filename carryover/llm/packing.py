"""Pack tokenised documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split. The pieces are placed by the sum-of-squares heuristic
(Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006): count the open sequences by
remaining capacity (gap), and place each piece so as to minimise the sum of the squared counts. This
keeps gaps of all sizes available, so later pieces are likely to find an exact fit.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from carryover.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    flatten_to_bytes,
    iter_text_slices,
)
from carryover.llm.chunks import BATCH_BYTES, ID_TYPE, ChunkCache, find_chunk_starts
from carryover.llm.corpus import (
    materialize_with_count,
    unwrap_row,
    to_valid_utf8_bytes,
    wrap_row,
)
from carryover.runtime.shipping import ship_package

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_CHUNKS_PER_CALL = 32


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into rows of (doc_id, piece, start, length, ids).

    A document longer than `capacity` tokens is split into pieces of that length; the first piece may
    be shorter. `ids` holds little-endian unsigned 32-bit integers. A null text is treated as empty and
    yields only `end_id`. Every row is processed regardless of id or length, and other columns are ignored.
    Empty input gives empty output.

    `tokenizer_path` must point to a byte-level tokenizer config for the `tokenizers` library. Special
    token strings that appear in a text are encoded as ordinary text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(_ByteLevelTokenizer(file.read()))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], BATCH_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    tokenizer.value.cache.encode(batch["text"][rows]),
                    end_id,
                    capacity,
                )

    texts = docs.select("doc_id", to_valid_utf8_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pool_pieces: int = 32_768
) -> DataFrame:
    """Bin-pack pieces by `length`, adding each piece's `sequence_id` and its `offset` in that sequence.

    Pieces are hash-partitioned into pools of about `pool_pieces` rows, which are packed in parallel,
    longest pieces first. The result doesn't depend on the input's partitioning. A piece whose length
    is null, not positive or above `capacity` gets nulls. Duplicate rows are packed separately. Other
    columns pass through, but existing `sequence_id` and `offset` columns are replaced.
    """
    ship_package(pieces.sparkSession)
    length = (
        when(col("length").between(1, capacity), col("length")).otherwise(0).cast("int")
    )
    materialized, n_pieces = materialize_with_count(
        wrap_row(pieces, length.alias("length"), xxhash64("*").alias("lot"))
    )
    n_pools = max(round(n_pieces / pool_pieces), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for pool, size in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    packer = SumOfSquaresPacker(capacity)
                sequence, offset = packer.place(size) if size else (None, None)
                sequence_ids.append(sequence * n_pools + pool if size else None)
                offsets.append(offset)
            placements = {
                "sequence_id": pa.array(sequence_ids, pa.int64()),
                "offset": pa.array(offsets, pa.int64()),
            }
            yield pa.record_batch({"row": batch["row"], **placements})

    pools = materialized.withColumn("pool", pmod("lot", lit(n_pools))).repartition(
        "pool"
    )
    schema = StructType(
        [
            materialized.schema["row"],
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    packed = pools.sortWithinPartitions("pool", desc("length"), "lot").mapInArrow(
        pack_partition, schema
    )
    return unwrap_row(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and its pieces' `doc_ids` and `lengths` in offset order."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    assembled = sequences.withColumns(
        {"ids": ids, "doc_ids": col("pieces.doc_id"), "lengths": col("pieces.length")}
    )
    return assembled.drop("pieces")


class SumOfSquaresPacker:
    """Online sum-of-squares bin packer that breaks ties by best fit (smallest remaining gap).

    A new sequence is opened only when a piece fits in no open one. Opening sequences early helps on
    an unbounded stream, but a pool is finite and its short pieces come last anyway.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._n_sequences = 0
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum of squares when a sequence leaves or enters each gap size. Full sequences are excluded.
        self._leaving = np.full(capacity + 1, np.inf)
        self._entering = np.append(0, np.ones(capacity))

    def place(self, size: int) -> tuple[int, int]:
        """Place a piece of 1 to `capacity` tokens and return its zero-based sequence index and offset."""
        cost_deltas = self._leaving[size:] + self._entering[:-size]
        gap = int(cost_deltas.argmin()) + size
        if cost_deltas[gap - size] == np.inf:
            gap, sequence = self._capacity, self._n_sequences
            self._n_sequences += 1
        else:
            sequence = self._open[gap].pop()
            self._recount(gap)
        if gap > size:
            self._open[gap - size].append(sequence)
            self._recount(gap - size)
        return sequence, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._open[gap])
        self._leaving[gap], self._entering[gap] = (
            1 - 2 * count if count else np.inf
        ), 1 + 2 * count


class _ByteLevelTokenizer:
    """Holds a tokenizer's JSON config. The tokenizer is loaded lazily and reused across a worker's tasks."""

    def __init__(self, description: str):
        config = json.loads(description)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        if (
            not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or config.get("normalizer")
        ):
            raise ValueError(
                "The tokenizer must be byte-level, and leave the text as it is"
            )
        if not all(token["special"] for token in config["added_tokens"]):
            raise ValueError("The tokenizer may have no added tokens but special ones")
        self._description = description

    @cached_property
    def cache(self) -> ChunkCache:
        # Disable tokenizer parallelism because Spark gives each task one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        # Byte-level token strings use one character per byte, so string length equals byte length.
        token_lengths = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )

        def encode_chunks(chunks: pa.StringArray) -> pa.Array:
            # The library is fastest on inputs of a few dozen words, so concatenate chunks at valid split points.
            data, chunk_bounds = flatten_to_bytes(chunks)
            joins_previous = find_chunk_starts(data)[chunk_bounds[:-1]] & (
                np.diff(chunk_bounds) > 1
            )
            joins_previous[::_CHUNKS_PER_CALL] = False
            segments = (
                to_binary_array(data, chunk_bounds[np.append(~joins_previous, True)])
                .cast(pa.large_string())
                .to_pylist()
            )
            encoded = (
                tokenizer.encode_batch_fast([segment], add_special_tokens=False)[0].ids
                for segment in segments
            )
            ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
            id_bounds = np.searchsorted(
                sizes_to_offsets(token_lengths[ids]), chunk_bounds
            )
            return to_binary_array(ids, id_bounds * ID_TYPE.itemsize).cast(pa.binary())

        return ChunkCache(encode_chunks)


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: pa.Array, end_id: int, capacity: int
) -> pa.RecordBatch:
    data, byte_bounds = flatten_to_bytes(encoded_docs)
    id_bounds = byte_bounds // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), id_bounds[1:], end_id)
    doc_lengths = np.diff(id_bounds) + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_index = concat_ranges(n_pieces)
    end = doc_lengths[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(
                ids, sizes_to_offsets(length) * ID_TYPE.itemsize
            ).cast(pa.binary()),
        }
    )
