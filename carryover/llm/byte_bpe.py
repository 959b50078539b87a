"""Byte-level BPE encoding, decoding and incremental editing without a full re-encode.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format that
training jobs memory-map. All operations are row-wise and shuffle-free, so other columns, null ids
and duplicate rows need no special handling.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

from carryover.llm.arrays import to_binary_array, flatten_to_bytes, iter_text_slices
from carryover.llm.chunks import (
    BATCH_BYTES,
    ID_TYPE,
    SPLIT_PATTERN,
    ChunkCache,
    find_chunk_starts,
)
from carryover.llm.corpus import to_valid_utf8_bytes
from carryover.llm.prefix_table import PrefixEncoder
from carryover.runtime.shipping import ship_package

# Code points of letters and digits added after Unicode 16.0, the version tiktoken uses to split text.
_NEWER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"


def build_pinned_split_pattern() -> regex.Pattern:
    """Compile `SPLIT_PATTERN` pinned to Unicode 16.0. Newer letters and digits are treated as symbols."""
    pattern = SPLIT_PATTERN
    for char_class, excluded in ((r"\p{L}", _NEWER_LETTERS), (r"\p{N}", _NEWER_DIGITS)):
        char_ranges = (
            "-".join(chr(int(code_point, 16)) for code_point in hex_range.split("-"))
            for hex_range in excluded.split()
        )
        pattern = pattern.replace(
            char_class, f"[{char_class}--[{''.join(char_ranges)}]]"
        )
    return regex.compile(pattern, regex.VERSION1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one '<base64 token> <rank>' entry per line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


class BytePairTokenizer:
    """BPE column functions backed by a broadcast vocabulary. Special tokens are not supported.

    Values of any length are processed independently, so ids, duplicate rows, other columns and empty
    tables need no special handling.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        ship_package(spark)
        self._codec = spark.sparkContext.broadcast(BytePairCodec(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text to token ids, one `SPLIT_PATTERN` match at a time. Null is treated as empty."""
        return self._call(BytePairCodec.encode, to_valid_utf8_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null is treated as empty, and an unknown id raises an error."""
        return self._call(BytePairCodec.decode, coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode the text into a struct (`ids`, `decoded`), using one Python worker instead of two."""
        return self._call(
            BytePairCodec.round_trip,
            to_valid_utf8_bytes(text),
            returns="ids binary, decoded binary",
        )

    def edit(
        self, ids: Column | str, start: Column, stop: Column, replacement: Column | str
    ) -> Column:
        """Return the token ids after replacing the byte range [`start`, `stop`) of the text.

        The result equals encoding the edited text, but only the words around the edit are re-encoded.
        Offsets are zero-based, must not split a character, and are clamped to the text; null means its end.
        """
        offsets = (
            coalesce(offset.cast("bigint"), lit(2**62)) for offset in (start, stop)
        )
        return self._call(
            BytePairCodec.edit,
            coalesce(ids, lit(b"")),
            *offsets,
            to_valid_utf8_bytes(replacement),
        )

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Return the token ids after appending `text`. The trailing existing ids may change."""
        return self.edit(ids, lit(None), lit(None), text)

    def _call(
        self, method: Callable[..., pa.Array], *columns: Column, returns: str = "binary"
    ) -> Column:
        """Apply a codec method as an Arrow UDF, slicing batches to bound the size of the first column."""
        codec = self._codec

        @arrow_udf(returns)
        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in iter_text_slices(batch.field(0), BATCH_BYTES):
                    yield method(codec.value, *batch[row_slice].flatten())

        return apply_codec(struct(*columns))


class BytePairCodec:
    """BPE operations on Arrow arrays. Lookup tables are built lazily and reused across a worker's tasks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, id_offsets = flatten_to_bytes(packed_ids)
        data, token_offsets = self._spell(ids.view(ID_TYPE))
        return to_binary_array(
            data, token_offsets[id_offsets // ID_TYPE.itemsize]
        ).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def edit(
        self,
        packed_ids: pa.Array,
        starts: pa.Array,
        stops: pa.Array,
        replacements: pa.Array,
    ) -> pa.Array:
        columns = (
            array.to_pylist() for array in (packed_ids, starts, stops, replacements)
        )
        segments = list(map(self._cut_around, *columns))
        middle_ids = self.encode(
            pa.array([middle for _, middle, _ in segments], pa.binary())
        ).to_pylist()
        return pa.array(
            [
                head + middle + tail
                for (head, _, tail), middle in zip(segments, middle_ids)
            ],
            pa.binary(),
        )

    def _cut_around(
        self, packed_ids: bytes, start: int, stop: int, replacement: bytes
    ) -> tuple[bytes, bytes, bytes]:
        """Split around the chunks affected by an edit, returning (leading ids, text to re-encode, trailing ids)."""
        ids = np.frombuffer(packed_ids, ID_TYPE)
        data, token_offsets = self._spell(ids)
        start = min(max(start, 0), len(data))
        stop = min(max(stop, start), len(data))
        chunk_starts = np.flatnonzero(find_chunk_starts(data))
        left = chunk_starts[chunk_starts + 1 < start].max(initial=0)
        right = chunk_starts[chunk_starts >= stop].min(initial=len(data))
        head_end, tail_start = np.searchsorted(token_offsets, [left, right])
        middle = data[left:start].tobytes() + replacement + data[stop:right].tobytes()
        return ids[:head_end].tobytes(), middle, ids[tail_start:].tobytes()

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("An id is not in the vocabulary")
        return flatten_to_bytes(tokens)

    @cached_property
    def _tokens(self) -> pa.Array:
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )

    @cached_property
    def _cache(self) -> ChunkCache:
        split = build_pinned_split_pattern().findall
        encode = PrefixEncoder(self._ranks).encode

        def encode_chunks(chunks: pa.StringArray) -> pa.Array:
            ids, offsets = [], [0]
            for chunk in chunks.to_numpy(zero_copy_only=False):
                for piece in split(chunk):
                    ids += encode(piece.encode())
                offsets.append(len(ids) * ID_TYPE.itemsize)
            return to_binary_array(np.array(ids, ID_TYPE), np.array(offsets)).cast(
                pa.binary()
            )

        return ChunkCache(encode_chunks)
