"""Greedy matching of owners to values: claims are resolved in order, and a rejected claim consumes neither.

Deduplicating by owner and then by value would be incorrect. A rejection leaves its value available to
a later claim, whose acceptance rejects another, and so on along a dependency chain of any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from carryover.operators.components import connected_components
from carryover.operators.crowding import KeySkew
from carryover.operators.joins import exclude_existing, lookup, with_group_aggregates
from carryover.operators.ordering import assign_ids, with_running_aggregates
from carryover.operators.reshape import aggregate, union_all
from carryover.runtime.scratch import materialize, materialize_measuring
from carryover.runtime.session import get_max_group_rows

_CLAIM_COLUMNS = ("owner", "value", "turn", "room")
# Maximum claims a task scans from one connected component, as a multiple of the session's `groupRows`.
_GROUPS_PER_SCAN = 50


def claim_unique(
    df: DataFrame, owner_column: str, value_column: str, order: Sequence[str]
) -> DataFrame:
    """Return the rows accepted under a one-to-one constraint between owners and values.

    `order` must have no ties. Rows with a null owner or value are dropped.
    """
    struct_fields = ", ".join(
        [*order, *(column for column in df.columns if column not in order)]
    )
    claims = df.filter(
        f"{owner_column} IS NOT NULL AND {value_column} IS NOT NULL"
    ).selectExpr(
        f"{owner_column} AS owner",
        f"{value_column} AS value",
        f"struct({struct_fields}) AS turn",
        "1L AS room",
    )
    return resolve_claims(claims).selectExpr(
        *(f"turn.{column}" for column in df.columns)
    )


def resolve_claims(claims: DataFrame, crowding: KeySkew | None = None) -> DataFrame:
    """Return the accepted rows of `claims` (owner, value, turn, room), without the `room` column.

    In `turn` order, a claim is accepted if its value is not yet taken and its owner has fewer accepted
    claims than the capacity given by `room`. `crowding` is the key skew of `owner`, if already known.

    Four strategies run in rotation until no claim is pending. Each is fully distributed and resolves only
    claims whose outcome is certain. The first resolves nearly all claims, even with hot keys; the second,
    conflicting claims that are close in `turn`; the third, dependency chains of any length; the fourth,
    all connected components that fit in a task, however dense.
    """
    accepted_dfs = []
    for resolver in cycle(
        (_judge, _resolve_by_range, _resolve_by_pointer_jumping, _resolve_by_component)
    ):
        crowding = crowding or KeySkew.measure(claims, ["owner"])
        evaluated, metrics = materialize_measuring(
            resolver(claims, crowding), n_open=expr("count_if(NOT accepted)")
        )
        accepted_dfs.append(evaluated.filter("accepted").drop("accepted", "room"))
        if not metrics["n_open"]:
            return union_all(accepted_dfs)
        if resolver is not _judge:
            candidates = exclude_existing(
                evaluated, accepted_dfs[-1], ["value"]
            ).unionByName(evaluated.filter("accepted"))
            evaluated = materialize(_deduct_used_capacity(candidates, crowding))
        claims = evaluated.filter("NOT accepted").drop("accepted")
        crowding = None if crowding.any else crowding


def _judge(claims: DataFrame, crowding: KeySkew) -> DataFrame:
    """Flag claims that are certain to be accepted, and drop those certain to be rejected."""
    with_owner_stats = with_running_aggregates(
        claims,
        ["owner"],
        ["turn"],
        crowding,
        sums={"n_earlier": lit(1)},
        maxima={"most_room": col("room")},
    )
    # The capacity used by earlier claims is bounded by both their count and their maximum `room`.
    with_owner_stats = with_owner_stats.selectExpr(
        *_CLAIM_COLUMNS, "room > least(n_earlier, most_room) AS fits"
    )
    with_value_stats = with_group_aggregates(
        with_owner_stats,
        ["value"],
        ["turn"],
        "n > 1",
        n="count(*)",
        first_turn="min(turn)",
        first_fit="min(if(fits, turn, NULL))",
    )
    candidates = with_value_stats.filter(
        "first_fit IS NULL OR turn <= first_fit"
    ).selectExpr(
        *_CLAIM_COLUMNS, "fits AND (n IS NULL OR turn = first_turn) AS accepted"
    )
    return _deduct_used_capacity(
        materialize(candidates) if crowding.any else candidates, crowding
    )


def _deduct_used_capacity(evaluated: DataFrame, crowding: KeySkew) -> DataFrame:
    """Subtract the owner's earlier accepted claims from each claim's `room`, and drop claims with no capacity left."""
    with_usage = with_running_aggregates(
        evaluated, ["owner"], ["turn"], crowding, sums={"used": expr("int(accepted)")}
    )
    return with_usage.filter("room > used").selectExpr(
        "owner", "value", "turn", "room - used AS room", "accepted"
    )


def _resolve_by_range(claims: DataFrame, crowding: KeySkew) -> DataFrame:
    """Range-partition by `turn` and resolve the claims that don't depend on an earlier partition."""
    partitioned = (
        _flag_first_claims(claims)
        .repartitionByRange("turn")
        .sortWithinPartitions("turn")
    )
    return _resolve_sequentially(
        partitioned.selectExpr("*", "0 AS component", "0 AS piece")
    )


def _resolve_by_component(claims: DataFrame, crowding: KeySkew) -> DataFrame:
    """Resolve each connected component of the owner-value graph separately.

    Components are independent, so one pass resolves them regardless of the number of partitions. A
    component too large for one task is split by `turn` into chunks, of which at least the first is resolved.
    """
    nodes = claims.selectExpr("*", "xxhash64(0, owner) AS node")
    components = connected_components(
        nodes.selectExpr("node AS a", "xxhash64(1, value) AS b")
    )
    labelled = materialize(lookup(nodes, components, ["node"]))
    ranked = with_running_aggregates(
        labelled, ["component"], ["turn"], sums={"n_earlier": lit(1)}
    )
    chunked = ranked.selectExpr(
        "*",
        f"n_earlier div {_GROUPS_PER_SCAN * get_max_group_rows(claims.sparkSession)} AS piece",
    )
    partitioned = _flag_first_claims(chunked).repartition("component", "piece")
    return _resolve_sequentially(
        partitioned.sortWithinPartitions("component", "piece", "turn")
    )


def _flag_first_claims(claims: DataFrame) -> DataFrame:
    """Add `new_owner` and `new_value`: whether this is the first claim for its owner and for its value."""
    flagged = claims
    for key in ("owner", "value"):
        first_turns = aggregate(claims, [key], first_turn="min(turn)")
        flagged = (
            lookup(flagged, first_turns, [key])
            .withColumn(f"new_{key}", expr("turn = first_turn"))
            .drop("first_turn")
        )
    return flagged


def _resolve_sequentially(sorted_claims: DataFrame) -> DataFrame:
    """Resolve each (component, piece) group in order, leaving claims that depend on another group pending."""

    def resolve_partition(batches):
        import math

        import pyarrow as pa

        # Track accepted and pending counts per owner, and whether each value is taken (None if unknown).
        accepted_counts = {}
        pending_counts = {}
        value_taken = {}
        current_group = None
        columns = (
            "owner",
            "value",
            "room",
            "new_owner",
            "new_value",
            "component",
            "piece",
        )
        for batch in batches:
            decisions = []
            for owner, value, capacity, new_owner, new_value, *group in zip(
                *(batch[column].to_pylist() for column in columns)
            ):
                if group != current_group:
                    accepted_counts = {}
                    pending_counts = {}
                    value_taken = {}
                    current_group = group
                n_accepted = accepted_counts.get(owner, 0)
                n_pending = pending_counts.setdefault(
                    owner, 0 if new_owner else math.inf
                )
                is_taken = value_taken.setdefault(value, False if new_value else None)
                if is_taken or n_accepted >= capacity:
                    decisions.append(None)
                elif is_taken is None or n_accepted + n_pending >= capacity:
                    decisions.append(False)
                    value_taken[value], pending_counts[owner] = None, n_pending + 1
                else:
                    decisions.append(True)
                    value_taken[value], accepted_counts[owner] = True, n_accepted + 1
            yield batch.select(_CLAIM_COLUMNS).append_column(
                "accepted", pa.array(decisions, pa.bool_())
            )

    schema = sorted_claims.selectExpr(
        *_CLAIM_COLUMNS, "boolean(NULL) AS accepted"
    ).schema
    return sorted_claims.mapInArrow(resolve_partition, schema).filter(
        "accepted IS NOT NULL"
    )


def _resolve_by_pointer_jumping(claims: DataFrame, crowding: KeySkew) -> DataFrame:
    """Resolve dependency chains by pointer jumping.

    A claim that conflicts with exactly one earlier claim is accepted if and only if that one is rejected.
    Each claim points to a `leader`, and `agrees` records whether they have the same outcome. Following the
    leader's own pointer halves every chain. Once no pointers remain, `agrees` is the outcome, or null if
    the chain starts at a claim with multiple conflicts.
    """
    # Deduplicate first: a repeated claim is rejected regardless of the original's outcome.
    deduplicated = aggregate(
        claims.filter("room > 0"), ["owner", "value", "room"], turn="min(turn)"
    )
    conflicts = numbered = assign_ids(deduplicated, ["turn"], "claim")
    for key, skew in (
        ("owner", crowding),
        ("value", KeySkew.measure(numbered, ["value"])),
    ):
        aggregations = {
            "sums": {f"n_by_{key}": lit(1)},
            "maxima": {f"last_by_{key}": col("claim")},
        }
        conflicts = with_running_aggregates(
            conflicts, [key], ["claim"], skew, **aggregations
        )
    pointers = conflicts.selectExpr(
        "*", "n_by_value + if(n_by_owner < room, 0, n_by_owner) AS n_rivals"
    ).selectExpr(
        "claim",
        "if(n_rivals = 1, coalesce(last_by_value, last_by_owner), NULL) AS leader",
        "CASE n_rivals WHEN 0 THEN true WHEN 1 THEN false END AS agrees",
    )
    while True:
        pointers, metrics = materialize_measuring(pointers, n_led=count("leader"))
        if not metrics["n_led"]:
            break
        joined = lookup(
            pointers, pointers.toDF("leader", "next_leader", "next_agrees"), ["leader"]
        )
        pointers = joined.selectExpr(
            "claim",
            "next_leader AS leader",
            "if(leader IS NULL, agrees, agrees = next_agrees) AS agrees",
        )
    candidates = numbered.join(pointers, "claim").filter("agrees IS NOT FALSE")
    return candidates.selectExpr(*_CLAIM_COLUMNS, "agrees IS TRUE AS accepted")
