"""Byte pair encoding by dynamic programming over prefixes, instead of by repeated merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of
its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). So a prefix's encoding
is that of a shorter prefix plus one token, and exactly one token ending there is compatible. A table
of each prefix's last token takes one step per byte to build, and stays valid when bytes are appended.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from itertools import pairwise

# Sentinel for the last token of the empty prefix.
START = -1
_NO_MERGE = 1 << 62
_MAX_CACHE_ENTRIES = 1_000_000


class PrefixEncoder:
    """Incremental BPE encoder based on prefix tables, where entry `n` is the last token of the first `n` bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()} | {START: b""}
        self._token_prefixes = {
            token[:length] for token in ranks for length in range(len(token) + 1)
        }
        self._longest = max(map(len, ranks))
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one match of the split pattern. A piece in the vocabulary maps directly to its id."""
        token_id = self._ranks.get(piece)
        return (
            self.read(self.extend([START], piece)) if token_id is None else [token_id]
        )

    def extend(self, table: list[int], data: bytes) -> list[int]:
        """Extend, in place, a table for a prefix of `data` so that it covers all of `data`.

        After an append, pass the old table. After an edit, pass its entries up to the first changed byte.
        """
        if self._n_remembered > _MAX_CACHE_ENTRIES:
            self._forget()
        state, n_encoded = self._root, len(table) - 1
        for byte in data[max(n_encoded - self._longest, 0) : n_encoded]:
            state = state[byte]
        for byte in data[n_encoded:]:
            state = state[byte]
            for token, offset, can_follow in state.endings:
                if can_follow[table[offset]]:
                    table.append(token)
                    break
        return table

    def read(self, table: list[int]) -> list[int]:
        """Return the token ids of the longest prefix in a table by backtracking from its last token."""
        ids, end = [], len(table) - 1
        while end:
            ids.append(table[end])
            end -= len(self._spelling[table[end]])
        return ids[::-1]

    def _forget(self) -> None:
        """Reset the matching automaton and the token-pair compatibility cache, which are both built lazily."""
        self._n_remembered = 0
        self._verdicts = _LazyDict(
            lambda token: _LazyDict(lambda previous: self._stay_apart(previous, token))
        )
        self._states = _LazyDict(self._new_state)
        self._root = self._states[b""]

    def _new_state(self, suffix: bytes) -> _LazyDict:
        """Build the transitions and matched tokens for `suffix`, the longest input suffix that is a token prefix."""

        def transition(byte: int) -> _LazyDict:
            self._n_remembered += 1
            next_suffix = suffix + bytes([byte])
            while next_suffix not in self._token_prefixes:
                next_suffix = next_suffix[1:]
            return self._states[next_suffix]

        state = _LazyDict(transition)
        candidates = (
            (self._ranks.get(suffix[offset:]), offset)
            for offset in range(-len(suffix), 0)
        )
        state.endings = tuple(
            (token, offset, self._verdicts[token])
            for token, offset in candidates
            if token is not None
        )
        return state

    def _stay_apart(self, previous: int, token: int) -> bool:
        """Return whether BPE-merging the two tokens' bytes, lowest rank first, yields the same tokens."""
        self._n_remembered += 1
        left = self._spelling[previous]
        right = self._spelling[token]
        parts = [bytes([byte]) for byte in left + right]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, _NO_MERGE)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == _NO_MERGE:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


class _LazyDict(dict):
    """A dictionary that computes and caches missing values on first access."""

    __slots__ = ("_compute", "endings")

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable):
        return self.setdefault(key, self._compute(key))
