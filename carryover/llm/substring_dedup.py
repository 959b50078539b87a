"""Substring deduplication using word-level relative Lempel-Ziv parsing.

A text is parsed from left to right against a block of reference text: the block's index gives a
candidate match position, and the match is extended for as long as the words are equal. Such a
*factor* is a duplicate span if it is at least one window long. A repeated window could straddle the
boundary between two factors, so parsing resumes `window - 1` words before the end of a factor.

The reference is the corpus itself, partitioned into blocks. Each window is assigned to a block by its
*anchor* (minimizer): the word n-gram within it that has the lowest hash. Equal windows have equal anchors,
so no other block could give a long factor there, and parsing against that block is equivalent to parsing
against all of them. Consecutive windows usually share an anchor, and are shuffled together as one
*passage*. Passages with a unique anchor are not shuffled. Skewed (`crowded`) anchors would overload one
block, so their passages are salted across several. Each is parsed within its own block, which resolves
those that have a duplicate there. One copy of each distinct passage per block then goes to another round,
to be parsed against the others with whole windows as anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, monotonically_increasing_id, when

from carryover.llm.arrays import (
    SLICE_BYTES,
    TokenizedWords,
    sizes_to_offsets,
    factorize,
    concat_ranges,
    mix_hash64,
    split_batches,
    iter_text_slices,
    rolling_hashes,
    rolling_min,
)
from carryover.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key_columns,
    filter_unique_keys,
    materialize,
    materialize_and_clean_up,
    text_bytes,
    unwrap_row,
    wrap_row,
)
from carryover.llm.spans import cut_spans
from carryover.operators.joins import lookup, materialize_with_join_hint
from carryover.operators.reshape import aggregate
from carryover.runtime.shipping import ship_package

_POSITION_SCHEMA = f"{ROW_KEY_SCHEMA}, start int"
# A text is the segment of a row that starts at word offset `origin`.
_TEXT_KEY = [*ROW_KEY, "origin"]
_PASSAGE_SCHEMA = f"{_POSITION_SCHEMA}, length int, anchor bigint, text binary"
_CLEANED_SCHEMA = "kept binary, n_words bigint, n_removed bigint, spans array<struct<start: int, length: int>>"


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, anchor_words: int = 8, block_passages: int = 256
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs elsewhere, in the same row or another.

    All occurrences are removed, and duplicates are detected on the original input. Adds `n_words`,
    `n_removed` and the removed `spans` (start, length), all measured in words. Whitespace after a removed
    word is removed too; the rest of the text is unchanged, and null stays null. Identical rows count as
    duplicates of each other, and ids may be null or non-unique. Other columns pass through unless they
    share a name with one of the three added columns. Empty input produces empty output. A text may be
    of any length, provided a task has memory for about 40 times its size.

    `anchor_words` and `block_passages` (the approximate maximum number of passages per anchor in a block)
    affect only performance: words are only removed after an exact comparison.
    """
    if min(window, anchor_words, block_passages) < 1:
        raise ValueError("window, anchor_words and block_passages must be positive")
    ship_package(docs.sparkSession)
    parser = _FactorParser(window, min(anchor_words, window), block_passages)
    texts = docs.select(
        *row_key_columns(), lit(0).alias("origin"), text_bytes().alias("text")
    )
    factors = materialize_and_clean_up(docs.sparkSession, lambda: parser.factors(texts))
    factors_by_row = aggregate(
        factors, ROW_KEY, factors="collect_set(struct(start, length))"
    )

    rows = lookup(wrap_row(docs, *row_key_columns()), factors_by_row, ROW_KEY)
    rows = rows.withColumn(
        "cleaned", _clean_text(text_bytes("row.text"), col("factors"))
    )
    text = when(col("row.text").isNotNull(), col("cleaned.kept").cast("string"))
    return unwrap_row(
        rows,
        text=text,
        **{name: col("cleaned")[name] for name in ("n_words", "n_removed", "spans")},
    )


def factorize_block(
    words: TokenizedWords, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Parse each text against its whole block, returning the start and length of factors of at least `window` words.

    The index is the block's windows sorted by hash. It only provides candidates; match lengths come
    from comparing the words. All texts are parsed in lockstep, one factor per iteration.
    """
    symbols, (_, window_starts) = words.codes(), words.windows(window)
    hashes = rolling_hashes(mix_hash64(symbols.astype(np.uint64) + 1), window)[
        window_starts
    ]
    order = np.argsort(hashes)
    index = window_starts[order]
    has_same_hash = np.diff(hashes[order]) == 0
    source = np.full(len(symbols), -1)
    source[index[:-1][has_same_hash]] = index[1:][has_same_hash]
    source[index[1:][has_same_hash]] = index[:-1][has_same_hash]

    seeds = np.append(np.flatnonzero(source >= 0), len(symbols))
    remaining_words = np.repeat(words.counts, words.counts) - concat_ranges(
        words.counts
    )
    cursor, stop = words.bounds[:-1], words.bounds[1:]
    starts, lengths = [cursor[:0]], [cursor[:0]]
    while len(cursor):
        cursor = seeds[np.searchsorted(seeds, cursor)]
        cursor, stop = cursor[cursor < stop], stop[cursor < stop]
        max_length = np.minimum(
            remaining_words[cursor], remaining_words[source[cursor]]
        )
        length = _common_prefix_length(symbols, cursor, source[cursor], max_length)
        starts.append(cursor[length >= window])
        lengths.append(length[length >= window])
        cursor = cursor + np.maximum(length - window + 1, 1)
    return np.concatenate(starts), np.concatenate(lengths)


@dataclass(frozen=True)
class _FactorParser:
    """Parses texts (`ROW_KEY`, origin, text) against each other to find factors of at least `window` words."""

    window: int
    anchor_words: int
    block_passages: int

    def factors(self, texts: DataFrame) -> DataFrame:
        """Return rows (`ROW_KEY`, start, length) that together cover exactly the repeated windows."""
        anchors = texts.mapInArrow(
            self._list_anchors, f"{_POSITION_SCHEMA}, origin int, anchor bigint"
        )
        unique_starts = aggregate(
            filter_unique_keys(anchors, "anchor", [*_TEXT_KEY, "start"]),
            _TEXT_KEY,
            alone="collect_list(start)",
        )
        passages = materialize(
            lookup(texts, unique_starts, _TEXT_KEY).mapInArrow(
                self._cut_passages, _PASSAGE_SCHEMA
            )
        )

        salt_counts = aggregate(
            passages,
            ["anchor"],
            n_salts=f"(count(*) - 1) div {self.block_passages} + 1",
        )
        skewed_anchors, join_hint = materialize_with_join_hint(
            salt_counts.filter("n_salts > 1")
        )
        passages_with_id = passages.withColumn("lot", monotonically_increasing_id())
        blocks = passages_with_id.join(
            skewed_anchors.hint(join_hint), "anchor", "left"
        ).selectExpr(
            *(*ROW_KEY, "start", "length", "text"),
            "xxhash64(anchor, pmod(xxhash64(lot), n_salts)) AS anchor",
            "n_salts IS NOT NULL AS crowded",
        )
        blocks = blocks.repartition("anchor").sortWithinPartitions("anchor")
        parsed = materialize(
            blocks.mapInArrow(
                self._parse_blocks, f"{_POSITION_SCHEMA}, length int, text binary"
            )
        )
        block_factors = parsed.filter("length IS NOT NULL").drop("text")
        if skewed_anchors.isEmpty():
            return block_factors
        distinct_passages = parsed.filter("length IS NULL").selectExpr(
            *ROW_KEY, "start AS origin", "text"
        )
        # Growing the block size guarantees that the recursion terminates, even with hash collisions.
        return block_factors.union(
            _FactorParser(self.window, self.window, 4 * self.block_passages).factors(
                distinct_passages
            )
        )

    def _list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per passage, or two if the passage may contain a repeat of its own."""
        for batch in split_batches(batches):
            passages = self._passages(TokenizedWords(batch["text"]))
            occurrences = passages.repeat(1 + passages.has_anchor_twice)
            origin = batch["origin"].take(occurrences.text)
            yield _build_position_batch(
                batch,
                occurrences.text,
                occurrences.start,
                origin=origin,
                anchor=occurrences.anchor,
            )

    def _cut_passages(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedWords(batch["text"])
            passages = self._passages(words)
            unique_starts = (
                _text_starts(words, batch["alone"])
                + batch["alone"].flatten().to_numpy()
            )
            candidates = passages[~np.isin(passages.first, unique_starts)]
            start = batch["origin"].to_numpy()[candidates.text] + candidates.start
            excerpts = words.excerpts(candidates.first, candidates.length)
            yield _build_position_batch(
                batch,
                candidates.text,
                start,
                length=candidates.length,
                anchor=candidates.anchor,
                text=excerpts,
            )

    def _parse_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each block's factors (`length` set) and the distinct passages of its skewed anchors (`text` set)."""
        for block in _regroup_by_anchor(split_batches(batches)):
            words = TokenizedWords(block["text"])
            passage_starts = block["start"].to_numpy()
            factor_starts, lengths = factorize_block(words, self.window)
            passage_rows = words.text_of(factor_starts)
            starts = (
                passage_starts[passage_rows]
                + factor_starts
                - words.bounds[passage_rows]
            )
            null_texts = pa.nulls(len(factor_starts), pa.binary())
            yield _build_position_batch(
                block,
                passage_rows,
                starts,
                length=lengths.astype(np.int32),
                text=null_texts,
            )

            skewed_rows = np.flatnonzero(
                block["crowded"].to_numpy(zero_copy_only=False)
            )
            distinct_rows = skewed_rows[
                np.unique(
                    factorize(block["text"].take(skewed_rows)), return_index=True
                )[1]
            ]
            null_lengths = pa.nulls(len(distinct_rows), pa.int32())
            yield _build_position_batch(
                block,
                distinct_rows,
                passage_starts[distinct_rows],
                length=null_lengths,
                text=block["text"].take(distinct_rows),
            )

    def _passages(self, words: TokenizedWords) -> np.recarray:
        """Return the runs of consecutive windows sharing an anchor. `first` indexes `words`; `start` is text-relative."""
        text_ids, window_starts = words.windows(self.window)
        ngram_hashes = rolling_hashes(words.hashes(), self.anchor_words)
        ngrams_per_window = self.window - self.anchor_words + 1
        anchors = rolling_min(ngram_hashes, ngrams_per_window)[window_starts]
        run_starts = np.flatnonzero(
            (np.diff(text_ids, prepend=-1) != 0) | (anchors != np.roll(anchors, 1))
        )
        # Periodic text can keep the same anchor indefinitely, so split it at the maximum length of a normal passage.
        is_passage_start = (
            concat_ranges(np.diff(run_starts, append=len(text_ids))) % ngrams_per_window
            == 0
        )
        first_windows = np.flatnonzero(is_passage_start)
        fields = {
            "text": text_ids[first_windows],
            "first": window_starts[first_windows],
            "start": window_starts[first_windows]
            - words.bounds[text_ids[first_windows]],
            "length": (
                np.diff(first_windows, append=len(text_ids)) + self.window - 1
            ).astype(np.int32),
            "anchor": anchors[first_windows].view(np.int64),
            "has_anchor_twice": np.logical_or.reduceat(
                ~is_passage_start & (ngram_hashes[window_starts - 1] == anchors),
                first_windows,
            ),
        }
        return np.rec.fromarrays(
            list(fields.values()), names=list(fields), aligned=True
        )


def _regroup_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by anchor so that no anchor spans two blocks."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = pending["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start and pending["text"].nbytes >= SLICE_BYTES:
            yield pending[:last_anchor_start]
            pending = pending[last_anchor_start:]
    if pending is not None:
        yield pending


def _build_position_batch(
    batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    keys = {name: batch[name].take(rows) for name in ROW_KEY}
    return pa.record_batch({**keys, "start": start.astype(np.int32), **extra_columns})


def _text_starts(words: TokenizedWords, lists: pa.ListArray) -> np.ndarray:
    """For each element of the per-text `lists`, return the index of its text's first word."""
    return np.repeat(words.bounds[:-1], lists.value_lengths().fill_null(0).to_numpy())


def _common_prefix_length(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, capped at `max_length`, which must be positive."""
    offsets = concat_ranges(max_length)
    is_match = (
        symbols[np.repeat(left, max_length) + offsets]
        == symbols[np.repeat(right, max_length) + offsets]
    )
    return np.minimum.reduceat(
        np.where(is_match, np.repeat(max_length, max_length), offsets),
        sizes_to_offsets(max_length)[:-1],
    )


def _clean_text(text: Column, factors: Column) -> Column:
    @arrow_udf(_CLEANED_SCHEMA)
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_factors(TokenizedWords(texts[rows]), spans[rows])
                for rows in iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic, or a filter on one field of the result would make Spark evaluate it twice.
    return remove_spans.asNondeterministic()(text, factors)


def _remove_factors(words: TokenizedWords, factors: pa.ListArray) -> pa.StructArray:
    starts = _text_starts(words, factors) + factors.flatten().field("start").to_numpy()
    stops = starts + factors.flatten().field("length").to_numpy()
    return pa.record_batch(cut_spans(words, starts, stops)).to_struct_array()
