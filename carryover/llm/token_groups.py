"""Groups of similar token sets, stored as their union plus a set-by-token membership matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa

from carryover.operators.components import label_components

INT64_LIST_TYPE = pa.list_(pa.int64())
GROUP_TYPE = pa.struct(
    {"nodes": INT64_LIST_TYPE, "tokens": INT64_LIST_TYPE, "holds": pa.binary()}
)
_TILE_TOKENS = 4096


@dataclass(frozen=True)
class TokenGroup:
    """Token sets identified by `nodes`. `holds[set, token]` is their membership matrix over the sorted union `tokens`."""

    nodes: np.ndarray
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[int], token_sets: Sequence[np.ndarray]) -> TokenGroup:
        tokens, columns = np.unique(np.concatenate(token_sets), return_inverse=True)
        membership = np.zeros((len(token_sets), len(tokens)), bool)
        membership[
            np.repeat(np.arange(len(token_sets)), list(map(len, token_sets))), columns
        ] = True
        return cls(np.array(nodes), tokens, membership)

    @classmethod
    def from_arrow(cls, record: pa.StructScalar) -> TokenGroup:
        nodes = record["nodes"].values.to_numpy()
        tokens = record["tokens"].values.to_numpy()
        bits = np.unpackbits(
            np.frombuffer(record["holds"].as_buffer(), np.uint8),
            count=len(nodes) * len(tokens),
        )
        return cls(nodes, tokens, bits.view(bool).reshape(len(nodes), len(tokens)))

    def as_record(self) -> dict:
        return {
            "nodes": self.nodes,
            "tokens": self.tokens,
            "holds": np.packbits(self.holds).tobytes(),
        }

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.holds.sum(axis=1)

    def singles(self) -> Iterator[TokenGroup]:
        """Yield each set as a singleton group."""
        return (
            TokenGroup.of([node], [self.tokens[token_mask]])
            for node, token_mask in zip(self.nodes, self.holds)
        )

    def settle(self, threshold: Fraction) -> Iterator[tuple[TokenGroup, np.ndarray]]:
        """Link similar sets within the group, and split the largest connected component from the rest.

        Yields each subgroup with the root of each of its sets, i.e. the first node in that set's component.
        """
        if len(self.nodes) == 1:
            yield self, self.nodes
            return
        shared_bits = self.holds[:, self.holds.sum(axis=0) > 1]
        labels = label_components(
            *_find_similar_pairs(
                shared_bits, self.sizes, shared_bits, self.sizes, threshold
            ),
            len(self.nodes),
        )
        in_largest = labels == np.bincount(labels).argmax()
        for set_mask in filter(np.any, (in_largest, ~in_largest)):
            membership = self.holds[set_mask]
            token_mask = membership.any(axis=0)
            yield TokenGroup(
                self.nodes[set_mask], self.tokens[token_mask], membership[:, token_mask]
            ), self.nodes[labels[set_mask]]

    def similar_sets(
        self, other: TokenGroup, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices, in this group and in `other`, of all set pairs that meet the Jaccard `threshold`."""
        _, self_columns, other_columns = np.intersect1d(
            self.tokens, other.tokens, assume_unique=True, return_indices=True
        )
        return _find_similar_pairs(
            self.holds[:, self_columns],
            self.sizes,
            other.holds[:, other_columns],
            other.sizes,
            threshold,
        )

    def links_to(
        self, other: TokenGroup, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one (node, root) edge per set, with the same connectivity as all similar cross-group pairs."""
        left, right = self.similar_sets(other, threshold)
        nodes = np.concatenate([self.nodes, other.nodes])
        roots = nodes[label_components(left, right + len(self.nodes), len(nodes))]
        return nodes[nodes != roots], roots[nodes != roots]

    def prefix_cells(
        self, shared_tokens: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens in any set's prefix, with the minimum set size and maximum partner size for each.

        `shared_tokens` lists the tokens that also occur in other groups, from rarest to most common. Tokens
        unique to this group are rarer still, so they come first in a prefix and may fill it entirely.
        """
        min_sizes = np.full(len(shared_tokens), len(self.tokens))
        max_partner_sizes = np.zeros(len(shared_tokens), np.int64)
        for token_mask, size in zip(
            self.holds[:, np.searchsorted(self.tokens, shared_tokens)],
            self.sizes.tolist(),
        ):
            token_indices = np.flatnonzero(token_mask)
            prefix = token_indices[
                : max(len(token_indices) - ceil(threshold * size) + 1, 0)
            ]
            max_overlap = len(token_indices) - np.arange(len(prefix))
            partner_size_bound = (
                max_overlap
                * (threshold.numerator + threshold.denominator)
                // threshold.numerator
                - size
            )
            min_sizes[prefix] = np.minimum(min_sizes[prefix], size)
            max_partner_sizes[prefix] = np.maximum(
                max_partner_sizes[prefix], partner_size_bound
            )
        return (
            shared_tokens[max_partner_sizes > 0],
            min_sizes[max_partner_sizes > 0],
            max_partner_sizes[max_partner_sizes > 0],
        )


def _find_similar_pairs(
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that meet the Jaccard `threshold`, given membership bits for the tokens on both sides.

    A set's overlap with the other side's union is an upper bound on its overlap with any set there. Only
    sets whose bound meets the threshold are compared pairwise.
    """

    def meets_threshold(overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (combined_sizes - overlap) * threshold.numerator
        )

    def find_candidates(
        bits: np.ndarray, sizes: np.ndarray, partner_sizes: np.ndarray
    ) -> np.ndarray:
        max_overlap = bits.sum(axis=1)
        return np.flatnonzero(
            meets_threshold(
                max_overlap, sizes + np.maximum(max_overlap, partner_sizes.min())
            )
        )

    rows = find_candidates(left, left_sizes, right_sizes)
    columns = find_candidates(right, right_sizes, left_sizes)
    overlap = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, left.shape[1] if overlap.size else 0, _TILE_TOKENS):
        tile = slice(start, start + _TILE_TOKENS)
        overlap += (
            left[rows, tile].astype(np.float32)
            @ right[columns, tile].astype(np.float32).T
        ).astype(np.int64)
    row, column = np.nonzero(
        meets_threshold(overlap, left_sizes[rows, None] + right_sizes[columns])
    )
    return rows[row], columns[column]
