"""Cached tokenization that encodes each distinct word once instead of at every occurrence.

Byte-level tokenizers pre-tokenize text with `SPLIT_PATTERN` and encode each match independently. A space
followed by a non-whitespace character always starts a match, and earlier matches do not depend on what
follows it. A text can therefore be split into chunks at these spaces, and concatenating the chunks'
token ids gives the ids of the full text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carryover.llm.arrays import to_binary_array, flatten_to_bytes, iter_text_slices

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are packed into bytes as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
BATCH_BYTES = 8 << 20
_CACHE_BYTES = 64 << 20


def find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask over the bytes of a text, marking the spaces where it can safely be split."""
    is_chunk_start = np.zeros(len(data), bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_chunk_start[space_positions] = ~_IS_WHITESPACE_LEAD_BYTE[
        data[space_positions + 1]
    ]
    return is_chunk_start


class ChunkCache:
    """Encodes texts using a size-bounded cache that maps chunks to their packed token ids."""

    def __init__(self, encode_chunks: Callable[[pa.StringArray], pa.BinaryArray]):
        self._encode_chunks = encode_chunks
        self._known = pa.table(
            {"chunk": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Texts must be valid UTF-8."""
        encoded_batches = [
            self._encode_batch(texts[row_slice])
            for row_slice in iter_text_slices(texts, BATCH_BYTES)
        ]
        return pa.chunked_array(encoded_batches, pa.binary()).combine_chunks()

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.append(find_chunk_starts(data), True)
        is_boundary[text_offsets] = True
        # Don't split at a text's trailing space: the byte after it belongs to the next text.
        is_boundary[np.setdiff1d(text_offsets[text_offsets > 0] - 1, text_offsets)] = (
            False
        )
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            to_binary_array(data, chunk_offsets).cast(pa.binary()).dictionary_encode()
        )
        ids, id_offsets = flatten_to_bytes(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        ).cast(pa.binary())

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct chunks. A full cache is reset to hold only these chunks."""
        positions = pc.index_in(self._known["chunk"], value_set=chunks)
        cached_ids = self._known["ids"].filter(positions.is_valid())
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(chunks)) == 0
        )
        new_chunks = chunks.take(miss_indices)
        new_ids = self._encode_chunks(new_chunks.cast(pa.string()))

        order = np.empty(len(chunks), np.int64)
        order[np.concatenate([hit_indices, miss_indices])] = np.arange(len(chunks))
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)
        if self._known.nbytes > _CACHE_BYTES:
            self._known = pa.table({"chunk": chunks, "ids": ids})
        else:
            self._known = pa.concat_tables(
                [self._known, pa.table({"chunk": new_chunks, "ids": new_ids})]
            )
        return ids
