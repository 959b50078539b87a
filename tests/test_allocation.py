"""Test the distributed first-come, first-served operators against sequential reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from unittest.mock import Mock

import pytest

from carryover.operators import claims as claims_module
from carryover.operators.allocation import allocate_slots
from carryover.operators.claims import resolve_claims, claim_unique
from carryover.operators.crowding import KeySkew
from tests.support.compare import collect_sorted_tuples
from tests.support.folders import make_df


def random_pool(
    rng: random.Random, pool_id: int, n_turns: int, with_withdrawals: bool
) -> tuple[list, list, list]:
    """Generate a pool's input rows, its withdrawals and the expected (pool, turn, slot) allocations."""
    p_request = rng.random()
    p_new_slot = rng.random()
    p_withdrawal = rng.random() * with_withdrawals
    slot_ids = rng.sample(range(4 * n_turns), 2 * n_turns)
    initial_slots = slot_ids[: rng.randrange(n_turns + 1)]
    later_slots = sorted(slot_ids[n_turns:])
    contested = n_turns + len(initial_slots) > 1
    rows = [(pool_id, None, contested, slot, None) for slot in initial_slots]
    free_slots = set(initial_slots)
    active_slots = set(initial_slots)
    withdrawals = []
    allocations = []
    for turn in range(n_turns):
        slot, is_request = (
            later_slots[turn] if rng.random() < p_new_slot else None
        ), rng.random() < p_request
        rows.append(
            (pool_id, turn, contested, slot, is_request or rng.choice([False, None]))
        )
        if slot is not None:
            free_slots.add(slot)
            active_slots.add(slot)
        if is_request and free_slots:
            allocations.append((pool_id, turn, min(free_slots)))
            free_slots.remove(min(free_slots))
        if active_slots and rng.random() < p_withdrawal:
            withdrawals.append((pool_id, turn, contested, min(active_slots)))
            free_slots.discard(min(active_slots))
            active_slots.remove(min(active_slots))
    return rows, withdrawals, allocations


@pytest.mark.parametrize("withdrawing", [False, True])
def test_each_request_gets_the_lowest_free_slot(either_session, withdrawing):
    rng = random.Random(11)
    sizes = [rng.randrange(1, 14) for _ in range(400)] + [900, 700]
    pools = [
        random_pool(rng, pool_id, size, withdrawing)
        for pool_id, size in enumerate(sizes)
    ]
    rows, withdrawals, expected = (
        [item for pool in pools for item in pool[i]] for i in range(3)
    )

    base_schema = "pool long, turn long, contested boolean, slot long"
    turns_df = make_df(either_session, rows, f"{base_schema}, asks boolean")
    withdrawals_df = (
        make_df(either_session, withdrawals, base_schema) if withdrawing else None
    )
    assert (
        collect_sorted_tuples(
            allocate_slots(
                turns_df, KeySkew.measure(turns_df, ["pool"]), withdrawals_df
            ),
            "pool",
            "turn",
            "slot",
        )
        == expected
    )


def resolve_claims_sequentially(claims: list[tuple]) -> list[tuple]:
    owner_counts = Counter()
    claimed_values = set()
    accepted = []
    for owner, value, turn, capacity in sorted(claims, key=lambda claim: claim[2]):
        if owner_counts[owner] < capacity and value not in claimed_values:
            owner_counts[owner] += 1
            claimed_values.add(value)
            accepted.append((turn,))
    return accepted


def test_claims_respect_owner_capacity(either_session):
    rng = random.Random(2)
    capacity, claims = Counter(), []
    for turn in range(250):
        owner = rng.choice([0, rng.randrange(60), rng.randrange(60)])
        capacity[owner] += rng.random() < 0.4
        claims.append(
            (
                owner,
                rng.choice(["hot", *map(str, rng.sample(range(90), 2))]),
                turn,
                capacity[owner],
            )
        )
    accepted_df = resolve_claims(
        make_df(
            either_session, claims, "owner long, value string, turn long, room long"
        )
    )
    assert collect_sorted_tuples(accepted_df, "turn") == resolve_claims_sequentially(
        claims
    )


@pytest.mark.parametrize(("n_chains", "length"), [(1, 20_000), (300, 9)])
def test_rejected_claims_do_not_block_later_claims_in_conflict_chains(
    cramped, monkeypatch, n_chains, length
):
    materialize_spy = Mock(wraps=claims_module.materialize_measuring)
    monkeypatch.setattr(claims_module, "materialize_measuring", materialize_spy)
    chain_rows = [
        (f"u{c}.{(n + 1) // 2}", f"v{c}.{n // 2}", n, c)
        for c in range(n_chains)
        for n in range(length)
    ]
    duplicate_rows = [
        (owner, value, n, -1 - c) for owner, value, n, c in chain_rows[::7]
    ]
    null_key_rows = [(None, "x", -1, 0), ("x", None, -2, 0)]
    claims_df = make_df(
        cramped,
        chain_rows + duplicate_rows + null_key_rows,
        "owner string, cpf string, n long, c long",
    )
    accepted_df = claim_unique(claims_df, "owner", "cpf", ["n", "c"])
    assert collect_sorted_tuples(accepted_df, "owner", "n") == sorted(
        (owner, n) for owner, _, n, _ in chain_rows if n % 2 == 0
    )
    assert materialize_spy.call_count <= 5 + length.bit_length()


def test_resolves_claims_with_multiple_conflicts_each(cramped):
    rng = random.Random(5)
    claims = [
        (turn // 4 + rng.randrange(3), str(turn // 4 + rng.randrange(3)), turn, 1)
        for turn in range(3_000)
    ]
    accepted_df = resolve_claims(
        make_df(cramped, claims, "owner long, value string, turn long, room long")
    )
    assert collect_sorted_tuples(accepted_df, "turn") == resolve_claims_sequentially(
        claims
    )


@pytest.mark.parametrize("partitions", [3, 24])
def test_dense_conflicts_resolve_in_one_pass_regardless_of_partition_count(
    spark, monkeypatch, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    judge_spy = Mock(wraps=claims_module._judge)
    monkeypatch.setattr(claims_module, "_judge", judge_spy)
    # Build 12 connected components, each with 20 owners that all claim the same 20 values.
    pairs = [
        (component * 20 + owner, f"{component}.{value}")
        for owner, value, component in product(*map(range, (20, 20, 12)))
    ]
    claims = [
        (owner, value, turn, 1 + owner % 2) for turn, (owner, value) in enumerate(pairs)
    ]
    accepted_df = resolve_claims(
        make_df(session, claims, "owner long, value string, turn long, room long")
    )
    assert (
        collect_sorted_tuples(accepted_df, "turn")
        == resolve_claims_sequentially(claims)
        and judge_spy.call_count == 1
    )
