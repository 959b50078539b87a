"""Shared executor-side helpers: size-bounded batching, vectorized word tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices with about `target_bytes` of text each, to bound the size of derived arrays."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, target_bytes
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to about `target_size` each."""
    slice_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the size of their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def batch_records(
    records: Iterable[dict], schema: pa.Schema, size_fn: Callable[[dict], int]
) -> Iterator[pa.RecordBatch]:
    """Group records into size-bounded batches, using `size_fn` to get each record's size in bytes."""
    pending, pending_bytes = [], 0
    for record in records:
        pending.append(record)
        pending_bytes += size_fn(record)
        if pending_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size in `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes. Two values share a code if and only if they are equal."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `width` hashes."""
    for step in _doubling_steps(width):
        hashes = mix_hash64(hashes[:-step] * _GOLDEN + hashes[step:])
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


class TokenizedWords:
    """A batch of texts tokenized into words on ASCII whitespace (space, tab, LF, VT, FF and CR).

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` has the words from `bounds[t]` to `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array, fold_ascii: bool = False):
        data, self.byte_bounds = flatten_to_bytes(texts)
        self.data = data + (data - ord("A") < 26) * np.uint8(32) if fold_ascii else data
        is_word_byte = (data != ord(" ")) & (data - ord("\t") > 4)
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_mid_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) >> 3
        block_offsets = concat_ranges(n_blocks) << 3
        remaining = np.repeat(lengths, n_blocks) - block_offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        blocks = (
            uint64_view[np.repeat(self.starts, n_blocks) + block_offsets]
            & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix_hash64(blocks + remaining.view(np.uint64) * _GOLDEN),
            sizes_to_offsets(n_blocks)[:-1],
        )

    def codes(self, word_indices: np.ndarray | None = None) -> np.ndarray:
        """Dictionary-encode the given words (default: all). Codes are equal if and only if the bytes are."""
        return factorize(
            self._take(
                np.arange(len(self.starts)) if word_indices is None else word_indices
            )
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of `width` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        return text_indices, self.bounds[text_indices] + concat_ranges(window_counts)

    def excerpts(self, first_words: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the `counts[i]` words starting at each `first_words[i]`, joined by single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(counts),
            self._take(np.repeat(first_words, counts) + concat_ranges(counts)),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )

    def _take(self, word_indices: np.ndarray) -> pa.Array:
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(word_indices * 2)
