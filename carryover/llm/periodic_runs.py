"""Find and collapse periodic runs (consecutive repeats of a word sequence) in text.

The words are compressed into a Re-Pair grammar. Every run is contained in some lowest rule of the
derivation, and crosses the boundary between that rule's two children. The runs crossing each boundary
are therefore computed once per rule and then mapped to all of its occurrences. Lower rules also report
fragments of a long run, so intervals with the same period are merged to obtain the maximal runs.

Each document is processed in its input partition. There is no shuffle, and so no risk of key skew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from carryover.llm.arrays import (
    TokenizedWords,
    factorize,
    concat_ranges,
    mix_hash64,
    slice_by_size,
    iter_text_slices,
    rolling_hashes,
)
from carryover.llm.corpus import text_bytes, unwrap_row, wrap_row
from carryover.llm.grammar import Grammar, build_re_pair_grammar
from carryover.llm.spans import cut_spans, group_by_text
from carryover.runtime.shipping import ship_package

_COLLAPSED_SCHEMA = "kept binary, n_words bigint, n_removed bigint, runs array<struct<start: int, length: int, period: int>>"
_PERIOD_BATCH_SIZE = 1 << 17


def collapse_runs(
    docs: DataFrame, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse each periodic run in `text` to its first period, and list the `runs` (start, length, period).

    A run is a maximal span of words with smallest period q that is at least `min_length` words and at least
    `min_repeats` * q words long. Runs are ordered by start, then period, and may overlap or nest. A word is
    removed, along with its trailing whitespace, if it falls after the first period of any run. `n_words`
    and `n_removed` are also added to each row. Words are compared bytewise.

    Only `text` is read, so null ids and duplicate rows need no special handling, and empty input gives empty
    output. A null text stays null and has no runs. Texts are never truncated; a task needs about 60 times a
    text's size in memory. Other columns pass through, but existing `runs`, `n_words` and `n_removed` are replaced.
    """
    if min_repeats < 2:
        raise ValueError("A run must have its period at least twice")
    ship_package(docs.sparkSession)
    finder = RunFinder(max(min_length, min_repeats), min_repeats)

    @arrow_udf(_COLLAPSED_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                finder.collapse(TokenizedWords(texts[rows]))
                for rows in iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on one result field doesn't make Spark evaluate it twice.
    rows = wrap_row(
        docs, collapse.asNondeterministic()(text_bytes()).alias("collapsed")
    )
    text = when(col("row.text").isNotNull(), col("collapsed.kept").cast("string"))
    return unwrap_row(
        rows,
        text=text,
        **{name: col("collapsed")[name] for name in ("n_words", "n_removed", "runs")},
    )


@dataclass(frozen=True)
class RunFinder:
    """Finds periodic runs in a batch of texts, using one grammar for the whole batch."""

    min_length: int
    min_repeats: int

    def runs(self, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, length and period of every run, ordered by start and then period."""
        word_indices, segment_sizes = self._repetitive_stretches(words)
        symbols = words.codes(word_indices)
        grammar = build_re_pair_grammar(symbols, segment_sizes)
        ranks = _SubstringRanks(symbols, segment_sizes.max(initial=0))

        n_periods = np.where(
            grammar.length >= self.min_length, grammar.length // self.min_repeats, 0
        )
        crossing_runs = [
            self._crossing(
                grammar, ranks, np.arange(rules.start, rules.stop), n_periods[rules]
            )
            for rules in slice_by_size(n_periods, _PERIOD_BATCH_SIZE)
        ]
        rule, offset, length, period = np.hstack(
            [np.zeros((4, 0), np.int64), *crossing_runs]
        )
        run_index, rule_start = grammar.uses(rule)
        start, length, period = _merge_intervals(
            rule_start + offset[run_index], length[run_index], period[run_index]
        )
        return word_indices[start], length, period

    def collapse(self, words: TokenizedWords) -> pa.StructArray:
        start, length, period = self.runs(words)
        columns = cut_spans(words, start + period, start + length)
        del columns["spans"]
        runs = group_by_text(words, start, length=length, period=period)
        return pa.record_batch({**columns, "runs": runs}).to_struct_array()

    def _repetitive_stretches(
        self, words: TokenizedWords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices and sizes of the candidate segments used to build the grammar.

        Every bigram in a run occurs at least `min_repeats` - 1 times, so texts can be split at any bigram
        that is rarer within its text. Hash collisions can only overcount, so no run is missed.
        """
        text_index = np.repeat(
            np.arange(len(words.counts), dtype=np.uint64), words.counts
        )
        bigram_hashes = mix_hash64(rolling_hashes(words.hashes(), 2) + text_index[1:])
        buckets = (bigram_hashes >> (63 - len(bigram_hashes).bit_length())).view(
            np.int64
        )
        is_segment_start = np.ones(len(text_index), bool)
        is_segment_start[1:] = (
            np.bincount(buckets)[buckets] < self.min_repeats - 1
        ) | (text_index[1:] != text_index[:-1])
        sizes = np.diff(np.flatnonzero(is_segment_start), append=len(is_segment_start))
        is_long = sizes >= self.min_length
        return np.flatnonzero(np.repeat(is_long, sizes)), sizes[is_long]

    def _crossing(
        self,
        grammar: Grammar,
        ranks: _SubstringRanks,
        rules: np.ndarray,
        n_periods: np.ndarray,
    ) -> np.ndarray:
        """Return (rule, offset, length, period) of the runs crossing each rule's boundary, clipped to the rule.

        Such a run has a full period just before or after the boundary, which is extended in both directions.
        """
        rule = np.tile(np.repeat(rules, n_periods), 2)
        period = np.tile(concat_ranges(n_periods) + 1, 2)
        offset = grammar.split[rule] - period * (np.arange(len(rule)) < len(rule) // 2)
        in_bounds = (offset >= 0) & (offset + period <= grammar.length[rule])
        rule = rule[in_bounds]
        offset = offset[in_bounds]
        period = period[in_bounds]

        position = grammar.starts[grammar.bounds[rule]] + offset
        left_extension = ranks.agreeing(position, period, room=offset, backwards=True)
        right_extension = ranks.agreeing(
            position,
            period,
            room=grammar.length[rule] - offset - period,
            backwards=False,
        )
        offset = offset - left_extension
        length = left_extension + period + right_extension
        boundary = grammar.split[rule]
        is_run = length >= np.maximum(self.min_length, self.min_repeats * period)
        runs = np.stack([rule, offset, length, period])[
            :, is_run & (offset < boundary) & (boundary < offset + length)
        ]

        # Multiples of a run's smallest period yield the same interval, so deduplicate and keep the smallest.
        runs = runs[:, np.lexsort(runs[::-1])]
        return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


class _SubstringRanks:
    """Collision-free ranks of substrings of length 1, 2, 4, ... (prefix doubling), for fast substring comparison."""

    def __init__(self, symbols: np.ndarray, max_length: int):
        self._levels = [symbols]
        while 2 * (half := 1 << len(self._levels) - 1) < max_length:
            ranks = self._levels[-1].astype(np.int64)
            self._levels.append(factorize(ranks[:-half] << 32 | ranks[half:]))

    def agreeing(
        self,
        position: np.ndarray,
        distance: np.ndarray,
        room: np.ndarray,
        backwards: bool,
    ) -> np.ndarray:
        """Return the longest common extension of `position` and `position + distance`, capped at `room`.

        Matching runs forwards from each position, or backwards from just before it if `backwards` is set.
        """

        def can_extend(level: int, rows: np.ndarray | slice) -> np.ndarray:
            ranks, width = self._levels[level], 1 << level
            start = (
                position[rows] - match_length[rows] - width
                if backwards
                else position[rows] + match_length[rows]
            )
            is_match = ranks.take(start, mode="clip") == ranks.take(
                start + distance[rows], mode="clip"
            )
            return is_match & (match_length[rows] + width <= room[rows])

        match_length = np.zeros(len(position), np.int64)
        candidates = np.flatnonzero(can_extend(0, slice(None)))
        for level in reversed(range(len(self._levels))):
            match_length[candidates[can_extend(level, candidates)]] += 1 << level
        return match_length


def _merge_intervals(
    start: np.ndarray, length: np.ndarray, period: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge same-period intervals that overlap by at least one period, and sort them by start, then period."""
    # Shift each period into a disjoint range so that a single running maximum handles all periods.
    shift = period * ((start + length).max(initial=0) + 1)
    order = np.argsort(start + shift)
    shifted_start = (start + shift)[order]
    period = period[order]
    shift = shift[order]
    max_end = np.maximum.accumulate(shifted_start + length[order])
    group_starts = np.flatnonzero(shifted_start + period > np.append(0, max_end)[:-1])
    start = (shifted_start - shift)[group_starts]
    length = np.maximum.reduceat(max_end, group_starts) - shifted_start[group_starts]
    period = period[group_starts]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]
