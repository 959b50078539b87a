"""First-come, first-served allocation: each request takes the lowest free slot in its pool.

The result matches a loop over a priority queue, but is computed from counts. A pool has *early*
slots, available from the start, and *late* slots, which open one at a time in ascending order. Both
kinds are consumed lowest first, so it is enough to know how many early slots are used after the
n-th request. That is the larger of

* the number of early slots among the pool's n lowest, which requests would take if none were late, and
* the maximum *shortfall* so far: the most by which requests have outnumbered the opened late slots.

Both are running aggregates, so a pool of any size can be processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, greatest, isnotnull, lit

from carryover.operators.crowding import KeySkew
from carryover.operators.ordering import with_prefix_fold, with_running_aggregates


def allocate_slots(
    events: DataFrame, skew: KeySkew, withdrawals: DataFrame | None = None
) -> DataFrame:
    """Return the fulfilled requests, with `slot` set to the slot allocated to each.

    `events` is read more than once, so it should be materialized. Extra columns pass through, and
    the following are required:

    * `pool`, the key that `skew` describes, and `contested`, which may be false for a single-row pool;
    * `turn`, the sequence number, unique within the pool, or null if the row only defines an early slot;
    * `slot`, the number of the slot that opens with this row, if any;
    * `asks`, true if a request is made at this turn, after its slot has opened.

    `withdrawals` is the result of another allocation with the same turns, over these slots or a
    superset. Each slot it allocated is closed here at the end of its turn, unless already taken.
    """

    def allocate(df: DataFrame, skew: KeySkew) -> DataFrame:
        if withdrawals is None:
            df = df.withColumn("takes", expr("asks IS TRUE"))
        else:
            df = _flag_slot_consumers(df, withdrawals.filter("contested"), skew)
        return (
            _assign_slots_in_order(df, skew).filter("asks").selectExpr(*events.columns)
        )

    uncontested = events.filter("NOT contested AND asks AND slot IS NOT NULL")
    return uncontested.unionByName(
        skew.apart(["pool"], allocate, events.filter("contested"))
    )


def _assign_slots_in_order(events: DataFrame, skew: KeySkew) -> DataFrame:
    """Assign a slot to each event where `takes` is true.

    Slots are ranked by number and requests by turn, as two separate sequences. In each, `excess` is
    the running count minus the running count of late slots. For the n-th slot that is the number of
    early slots among the lowest n, and for the n-th request it is the shortfall.
    """
    exploded = events.selectExpr(
        "*",
        "int(turn IS NOT NULL AND slot IS NOT NULL) AS late",
        "explode(array(false, true)) AS is_turn",
    )
    exploded = exploded.selectExpr(
        "*", "if(is_turn, turn, slot) AS place", "int(takes OR NOT is_turn) AS counts"
    )
    exploded = skew.gather(exploded.filter("place IS NOT NULL"), ["pool"])

    window_args = (["pool", "is_turn"], ["place"], skew)
    ranked = with_running_aggregates(
        exploded,
        *window_args,
        sums={"n_before": col("counts"), "late_before": col("late")},
    )
    ranked = ranked.filter("counts = 1").selectExpr(
        "*", "n_before + 1 - late_before - late AS excess"
    )
    ranked = with_running_aggregates(
        ranked, *window_args, maxima={"worst": col("excess")}
    )

    # `ticket` matches requests to slots: -1, -2, ... for early slots and 0, 1, ... for late ones. The n-th slot's
    # frame holds only itself, giving its own ticket. The n-th request's holds both rows, giving its slot's ticket.
    rank_window = "OVER (PARTITION BY pool, n_before ORDER BY is_turn)"
    return (
        ranked.selectExpr(
            "*",
            f"greatest(0, max(worst) {rank_window}) AS early_gone",
            f"max(excess) {rank_window} AS early_needed",
        )
        .selectExpr(
            "*",
            "if(early_needed > early_gone, -1 - early_gone, n_before - early_gone) AS ticket",
        )
        .withColumn(
            "slot", expr("lag(slot) OVER (PARTITION BY pool, ticket ORDER BY is_turn)")
        )
        .filter("slot IS NOT NULL")
    )


def _flag_slot_consumers(
    events: DataFrame, withdrawals: DataFrame, skew: KeySkew
) -> DataFrame:
    """Add `takes`: whether the event requests a slot or withdraws one that is still free.

    Such a slot is the lowest free one, so withdrawing it is equivalent to serving one more request.
    However, the number of `lost` slots and the shortfall depend on each other. With all counts
    including the current turn, the recurrence is

        shortfall = max(shortfall, lost + requests - late slots opened, early slots closed)
        lost      = max(lost, shortfall + late slots closed - requests)

    This is a linear map in the (max, +) algebra. Composition is associative, so the recurrence can be
    evaluated as a parallel prefix scan. Each map is stored as a flattened 2x3 matrix, one row per result.
    """
    slots = events.selectExpr("pool", "slot", "turn IS NULL AS closes_early")
    closed_slots = (
        withdrawals.select("pool", "turn", "slot")
        .join(slots, ["pool", "slot"])
        .drop("slot")
    )
    timeline = events.filter("turn IS NOT NULL").join(
        closed_slots, ["pool", "turn"], "left"
    )

    increments = {
        "asked": expr("int(asks IS TRUE)"),
        "opened": expr("int(slot IS NOT NULL)"),
        "early_closed": expr("int(closes_early IS TRUE)"),
        "late_closed": expr("int(closes_early IS FALSE)"),
    }
    timeline = with_running_aggregates(
        timeline, ["pool"], ["turn"], skew, sums={"position": lit(1), **increments}
    )
    requested, opened, early_closed, late_closed = (
        col(name) + increment for name, increment in increments.items()
    )
    unmet_requests = requested - opened
    excess_closures = late_closed - requested
    zero = lit(0)
    transition = array(
        zero,
        unmet_requests,
        early_closed,
        excess_closures,
        zero,
        early_closed + excess_closures,
    ).alias("step")

    # Null represents negative infinity: it propagates through addition and `greatest` ignores it.
    identity = expr("array(0L, NULL, NULL, NULL, 0L, NULL)")
    # Most pools have no withdrawals and can skip the fold.
    transitions = timeline.select(
        *events.columns,
        "position",
        transition,
        isnotnull("closes_early").alias("loses"),
    )
    folded = with_prefix_fold(
        transitions,
        "pool",
        _compose_max_plus,
        identity,
        skew.largest,
        needed_if="loses",
    )
    shortfall_sql = "array_max(slice(folded, 1, 3))"
    lost_sql = "array_max(slice(folded, 4, 3))"
    takes_sql = f"(asks OR greatest({shortfall_sql} + step[3], step[5]) > {lost_sql}) IS TRUE AS takes"
    early_slots = events.filter("turn IS NULL").selectExpr("*", "false AS takes")
    return folded.selectExpr(*events.columns, takes_sql).unionByName(early_slots)


def _compose_max_plus(first: Column, then: Column) -> Column:
    """Compose two (max, +) maps, applying `first` followed by `then`."""
    a = [first[i] for i in range(6)]
    b = [then[i] for i in range(6)]
    entries = []
    for shortfall_coef, lost_coef, constant in (b[:3], b[3:]):
        entries += [
            greatest(shortfall_coef + a[0], lost_coef + a[3]),
            greatest(shortfall_coef + a[1], lost_coef + a[4]),
            greatest(shortfall_coef + a[2], lost_coef + a[5], constant),
        ]
    return array(*entries)
