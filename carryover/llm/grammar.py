"""Re-Pair grammar compression (Larsson and Moffat, "Off-line dictionary-based compression", 2000) on symbol arrays.

Re-Pair replaces the most frequent pair of adjacent symbols with a new symbol until no pair occurs twice.
Non-overlapping pairs are independent, so a single pass replaces every pair that is more frequent than
both pairs overlapping it. The remaining symbols are then merged pairwise, so every rule is binary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from carryover.llm.arrays import sizes_to_offsets, factorize, concat_ranges, mix_hash64


@dataclass(frozen=True)
class Grammar:
    """A binary grammar. Rule `r` expands to `length[r]` symbols, the first `split[r]` from its left child.

    The derivation applies it at offsets `starts[bounds[r]:bounds[r + 1]]` of the original symbols.
    """

    split: np.ndarray
    length: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    def uses(self, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `rules` and the start offset of every occurrence of the given rules."""
        counts = self.bounds[rules + 1] - self.bounds[rules]
        rule_indices = np.repeat(np.arange(len(rules)), counts)
        return (
            rule_indices,
            self.starts[self.bounds[rules][rule_indices] + concat_ranges(counts)],
        )


def build_re_pair_grammar(symbols: np.ndarray, sizes: np.ndarray) -> Grammar:
    """Build one grammar for concatenated sequences of the given positive sizes. No rule spans two sequences."""
    symbols, is_start, offsets = (
        symbols.astype(np.int64),
        concat_ranges(sizes) == 0,
        np.arange(len(symbols) + 1),
    )
    next_symbol = symbols.max(initial=0) + 1
    rules_by_pass = [[offsets[:0]] * 4]
    while len(positions := np.flatnonzero(~is_start[1:])):
        pairs = symbols[positions] << 32 | symbols[positions + 1]
        selected = np.flatnonzero(
            _select_pairs_to_replace(
                pairs, touching=np.diff(positions, prepend=-2) == 1
            )
        )
        selected = selected[np.argsort(pairs[selected])]
        positions, is_new_rule = (
            positions[selected],
            np.diff(pairs[selected], prepend=-1) != 0,
        )
        first = positions[is_new_rule]
        n_uses = np.diff(np.flatnonzero(is_new_rule), append=len(positions))
        rules_by_pass.append(
            [
                offsets[first + 1] - offsets[first],
                offsets[first + 2] - offsets[first],
                n_uses,
                offsets[positions],
            ]
        )

        symbols[positions] = next_symbol + np.cumsum(is_new_rule) - 1
        next_symbol += len(first)
        symbols, is_start, offsets = (
            np.delete(array, positions + 1) for array in (symbols, is_start, offsets)
        )
    split, length, n_uses, starts = map(np.concatenate, zip(*rules_by_pass))
    return Grammar(split, length, sizes_to_offsets(n_uses), starts)


def _select_pairs_to_replace(pairs: np.ndarray, touching: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs to replace in one pass. `touching` marks pairs that overlap the previous one.

    Counts with the same bit length rank equally, and ties are broken by hash. Each pass therefore replaces
    a steady fraction of the repeated pairs, so the number of passes is logarithmic in the input length.
    """
    # The two pairs in `a a a` overlap, so only one can be replaced.
    countable = _select_alternating(touching & (pairs == np.roll(pairs, 1)))
    codes = factorize(pairs)
    counts = np.bincount(codes, countable)[codes] * countable
    if counts.max() < 2:
        return _select_alternating(touching)
    rank = (
        np.frexp(counts)[1].astype(np.uint64) << 56
        | mix_hash64(pairs.view(np.uint64)) >> 8
    ) * (counts > 1)
    return (rank > np.roll(rank, 1) * touching) & (rank >= np.roll(rank * touching, -1))


def _select_alternating(continues_run: np.ndarray) -> np.ndarray:
    """Return a mask selecting every other element of each run, starting with the first."""
    return (
        concat_ranges(
            np.diff(np.flatnonzero(~continues_run), append=len(continues_run))
        )
        % 2
        == 0
    )
