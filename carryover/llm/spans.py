"""Executor-side helpers for removing word ranges from a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from carryover.llm.arrays import TokenizedWords, to_binary_array, sizes_to_offsets


def cut_spans(
    words: TokenizedWords, starts: np.ndarray, stops: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Merge the word ranges into spans, and remove each span along with its trailing whitespace.

    Returns each text's `kept` bytes, `n_words`, `n_removed` and `spans` (start, length).
    """
    is_removed = _coverage_mask(starts, stops, len(words.starts))
    continues_span = np.append(is_removed, False) & np.append(False, is_removed)
    continues_span[words.bounds] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    stops = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    span_offsets = np.searchsorted(starts, words.bounds)

    byte_starts = words.starts[starts]
    text_ends = words.byte_bounds[words.text_of(starts) + 1]
    byte_stops = np.minimum(np.append(words.starts, len(words.data))[stops], text_ends)
    cleaned_offsets = (
        words.byte_bounds - sizes_to_offsets(byte_stops - byte_starts)[span_offsets]
    )
    cleaned_texts = to_binary_array(
        words.data[~_coverage_mask(byte_starts, byte_stops, len(words.data))],
        cleaned_offsets,
    )
    return {
        "kept": cleaned_texts.cast(pa.binary()),
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
        "spans": group_by_text(words, starts, length=stops - starts),
    }


def group_by_text(
    words: TokenizedWords, word_indices: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Group items into one list per text, given the ascending `word_indices` at which they start.

    Each item is a struct of its `start` relative to the text and the given `fields`.
    """
    fields = {
        "start": word_indices - words.bounds[words.text_of(word_indices)],
        **fields,
    }
    items = pa.record_batch(
        {name: values.astype(np.int32) for name, values in fields.items()}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(word_indices, words.bounds).astype(np.int32), items
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    endpoints = np.concatenate([starts, stops])
    order = np.argsort(endpoints, kind="stable")
    depth = sizes_to_offsets(np.where(order < len(starts), 1, -1))
    return np.repeat(depth > 0, np.diff(endpoints[order], prepend=0, append=size))
