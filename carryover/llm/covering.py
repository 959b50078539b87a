"""LSH keys with no false negatives, for sets that have no rare token (Pagh, "CoveringLSH", 2016).

Pages generated from one template contain only common tokens, so a single-token inverted index yields
too many candidate pairs. However, two similar sets differ in at most d tokens, for some bound d. Hash the
tokens into enough partitions that at least one has fewer than b differences, and assign each token a b-bit
code. Each non-zero b-bit mask selects the tokens whose code shares an odd number of set bits with it. Fewer
than b codes cannot span the full space, so some mask selects no differing token and gives the same subset
for both sets.

Each key hashes one such subset, about half of a partition. More bits produce more keys, but far fewer
collisions between dissimilar sets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count

from carryover.operators.reshape import aggregate


def build_covering_index(
    sets: DataFrame, threshold: Fraction, n_sets: int
) -> DataFrame:
    """Build index entries (key, group, weight, profile) from sets (group, label, tokens).

    Any two sets with a similarity of at least `threshold` share a key. Sets are bucketed by size so that
    similar sets fall in the same or adjacent size classes. Each set is also replicated to the next larger
    class, flagged as `guest`. The number of bits grows logarithmically with `n_sets`.
    """
    max_bits = max(2, math.ceil(math.log(n_sets + 1, 8)))
    growth_factor = 1.01 / threshold
    max_differences = f"floor(pow({growth_factor}D, class + 1) * {float(2 * (1 - threshold) / (1 + threshold))}D + 1e-6)"
    replicated = sets.selectExpr(
        "group", "label", "tokens", "explode(array(false, true)) AS guest"
    )
    bucketed = replicated.selectExpr(
        "*", f"floor(log({growth_factor}D, size(tokens))) + int(guest) AS class"
    )
    bucketed = bucketed.selectExpr(
        "*", f"{max_differences} div {max_bits} + 1 AS n_parts"
    )
    bucketed = bucketed.selectExpr(
        "*", f"int({max_differences} div n_parts + 1) AS bits"
    )

    token_code = "1 + pmod(xxhash64(1, token), shiftleft(1, bits) - 1)"
    partitioned_tokens = f"transform(tokens, token -> struct(pmod(xxhash64(0, token), n_parts) AS part, {token_code} AS code, token))"
    # Empty partitions need keys too, since one may be the partition on which two sets agree.
    placeholders = "transform(sequence(0L, n_parts - 1), part -> struct(part, 0L AS code, 0L AS token))"
    token_rows = bucketed.selectExpr(
        "group",
        "label",
        "guest",
        "class",
        "bits",
        f"inline(concat({partitioned_tokens}, {placeholders}))",
    )
    subset_hashes = (
        f"bit_xor(if(bit_count(code & {mask}) % 2 = 1, token, 0))"
        for mask in range(1, 2**max_bits)
    )
    partition_hashes = aggregate(
        token_rows,
        ["group", "label", "guest", "class", "bits", "part"],
        picks=f"array({', '.join(subset_hashes)})",
        parity="bit_xor(shiftleft(1L, int(token & 63)))",
    )
    entries = partition_hashes.selectExpr(
        "*", "posexplode(slice(picks, 1, shiftleft(1, bits) - 1)) AS (mask, pick)"
    )
    return entries.selectExpr(
        "xxhash64(class, part, mask, pick) AS key",
        "group",
        "int(NOT guest) AS weight",
        "struct(label, guest, bits, parity) AS profile",
    )


def parts_fit(one: Column, other: Column) -> Column:
    """Check whether two entries sharing a key form a candidate pair. Sets with the same label are already connected."""
    within_hamming_bound = (
        bit_count(one["parity"].bitwiseXOR(other["parity"])) < one["bits"]
    )
    return (
        (one["label"] != other["label"])
        & ~(one["guest"] & other["guest"])
        & within_hamming_bound
    )
