"""Connected components of a Jaccard join, computed from a prefix index without comparing all pairs.

With tokens ordered from rare to common, two sets can only be similar if their *prefixes* share a token.
Candidates are therefore the groups of sets that appear in the same posting list of the prefix index.
Posting lists can be long because near-duplicates all share the same ones, so each group is first compared
only with the pivots of its lists. That connects most of each near-duplicate cluster, and only groups
still disconnected from a pivot (flagged `apart`) are then compared with the rest of that list.

If many groups remain disconnected, the list's token is not selective. Its sets are then reindexed
individually by multi-token `covering` keys and linked through that index in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from carryover.llm.corpus import materialize, materialize_with_count
from carryover.llm.covering import build_covering_index, parts_fit
from carryover.operators.components import connected_components
from carryover.operators.joins import (
    lookup,
    bloom_prefilter,
    materialize_with_join_hint,
    with_group_aggregates,
)
from carryover.operators.reshape import aggregate, union_all

PairFilterFn = Callable[[Column, Column], Column]
CompareFn = Callable[[DataFrame], DataFrame]

# Maximum number of disconnected groups to compare with their whole posting list. Large groups raise the limit.
_FEW_APART = 32
# Groups per side of a tile in a posting list's self-join, and partners per salt value of a pivot.
_TILE = 64


def to_exact_ratio(threshold: float) -> Fraction:
    """Convert the threshold to the fraction its decimal form denotes, so that an equal similarity passes."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def sizes_fit(one: Column, other: Column) -> Column:
    """Check whether two index cells pass the length filter, using `smallest` and `reach` from their profiles.

    `smallest` is the minimum size of the cell's sets, and `reach` is the maximum size of a matching set
    that shares no rarer token with them.
    """
    return (one["smallest"] <= other["reach"]) & (other["smallest"] <= one["reach"])


@dataclass(frozen=True)
class CandidateIndex:
    """An inverted index of materialized `cells` (*column, group, weight, profile), keyed by `column`.

    Linked groups share a posting list, whose pivot is the group with the highest `weight`. `fit` prunes pairs
    of cells by their profiles. `members` (group, node) lists each group's sets, of which there are at most
    `group_sets`. `compare` maps materialized group pairs (first, second) to links (a, b) between their sets.
    """

    cells: DataFrame
    column: Sequence[str]
    members: DataFrame
    compare: CompareFn
    fit: PairFilterFn = sizes_fit
    group_sets: int = 1


def find_connected_components(
    index: CandidateIndex,
    ratio: Fraction,
    split_groups: Callable[[DataFrame], tuple[DataFrame, CompareFn]],
    known_links: Sequence[DataFrame] = (),
    sql_only: bool = False,
) -> DataFrame:
    """Return (node, component) for each set that is linked to another with a similarity of at least `ratio`.

    `split_groups` splits the given groups (group) into singleton groups, each identified by its node. It
    returns them as a materialized table (group, tokens), along with the function that compares them.
    """
    components, cells, compared_pairs = _link_to_pivots(index, known_links, sql_only)
    # Splitting a group multiplies its cells by its number of sets, so only split where comparing would cost more.
    is_hot_key = col("n_apart") > max(_FEW_APART, 2 * index.group_sets)
    extra_links = _link_remaining_groups(
        index, cells.filter(~is_hot_key), compared_pairs
    )
    if not cells.filter(is_hot_key).isEmpty():
        sets, compare = split_groups(
            cells.filter(is_hot_key).select("group").distinct()
        )
        labelled = sets.join(components.toDF("group", "label"), "group", "left")
        keys = materialize(
            build_covering_index(
                labelled.withColumn("label", coalesce("label", "group")),
                ratio,
                sets.count(),
            )
        )
        index = CandidateIndex(
            keys, ["key"], sets.selectExpr("group", "group AS node"), compare, parts_fit
        )
        components, cells, compared_pairs = _link_to_pivots(
            index, [components.toDF("a", "b"), *extra_links], sql_only
        )
        extra_links = _link_remaining_groups(index, cells, compared_pairs)
    return (
        connected_components(
            union_all([components.toDF("a", "b"), *extra_links]), sql_only
        )
        if extra_links
        else components
    )


def generate_candidate_pairs(index: CandidateIndex) -> DataFrame:
    """Return all group pairs (first, second) that may contain a link. `find_connected_components` needs fewer."""
    cells = with_group_aggregates(
        index.cells, index.column, ["group"], n_groups="count(*)"
    ).filter("n_groups > 1")
    cells = materialize(
        cells.selectExpr("*", "true AS apart", "n_groups AS n_apart", "group AS label")
    )
    return _filter_candidate_pairs(_meetings(cells, index.column), "other", index.fit)


def partition_by_pivot(
    pairs: DataFrame, contents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Key the `contents` (group, content) of materialized pairs as (pivot, salt, content), returning pivots and partners.

    A pair's pivot is the group that appears in more pairs. Its partners are salted into blocks of bounded
    size, and its own content is shuffled once per block rather than once per partner.
    """
    endpoints = pairs.selectExpr("explode(array(first, second)) AS group")
    hot_groups, join_hint = materialize_with_join_hint(
        aggregate(endpoints, ["group"], n_salts=f"count(*) div {_TILE}").filter(
            "n_salts > 0"
        )
    )
    for side in ("first", "second"):
        pairs = pairs.join(
            hot_groups.toDF(side, f"{side}_salts").hint(join_hint), side, "left"
        )
    side_structs = ", ".join(
        f"struct({side}_salts AS n_salts, {side} AS group)"
        for side in ("first", "second")
    )
    pairs = pairs.selectExpr(
        f"least({side_structs}).group AS group", f"greatest({side_structs}) AS pivot"
    ).selectExpr(
        "group",
        "pivot.group AS pivot",
        "pmod(xxhash64(group), coalesce(pivot.n_salts, 1)) AS salt",
    )
    partners = (
        bloom_prefilter(contents, pairs, ["group"])
        .join(pairs, "group")
        .select("pivot", "salt", "content")
    )
    pivots = bloom_prefilter(contents, pairs.selectExpr("pivot AS group"), ["group"])
    pivots = pivots.join(hot_groups.hint(join_hint), "group", "left")
    explode_salts_expr = "explode(sequence(0L, coalesce(n_salts, 1) - 1)) AS salt"
    return pivots.selectExpr("group AS pivot", explode_salts_expr, "content"), partners


def _link_to_pivots(
    index: CandidateIndex, known_links: Sequence[DataFrame], sql_only: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the components so far, the cells of posting lists with a disconnected group, and the compared pairs."""
    pivot_aggs = {
        "n_groups": "count(*)",
        "pivot": "max(struct(weight, group, profile))",
    }
    cells = with_group_aggregates(
        index.cells, index.column, ["group"], "n_groups > 1", **pivot_aggs
    )
    cells = materialize(cells.filter("group <> pivot.group").drop("weight"))
    compared_pairs = materialize(_filter_candidate_pairs(cells, "pivot", index.fit))
    components = connected_components(
        union_all([*known_links, index.compare(compared_pairs)]), sql_only
    )

    # A group gets a label if all its sets are in one component. Groups with the same label need no comparison.
    labelled = index.members.join(components, "node", "left").selectExpr(
        "group", "coalesce(component, node) AS label"
    )
    labels = aggregate(
        labelled, ["group"], label="if(min(label) = max(label), min(label), NULL)"
    )
    cells = lookup(
        cells.filter("n_groups > 2").withColumn("pivot", col("pivot.group")),
        labels,
        ["group"],
    )
    cells = lookup(cells, labels.toDF("pivot", "pivot_label"), ["pivot"])
    cells = materialize(
        cells.selectExpr("*", "(label = pivot_label) IS NOT TRUE AS apart").drop(
            "pivot", "pivot_label"
        )
    )
    cells = with_group_aggregates(
        cells, index.column, ["group"], "n_apart > 0", n_apart="count_if(apart)"
    )
    return components, materialize(cells.filter("n_apart IS NOT NULL")), compared_pairs


def _link_remaining_groups(
    index: CandidateIndex, cells: DataFrame, compared_pairs: DataFrame
) -> list[DataFrame]:
    """Link disconnected groups to the rest of their posting lists. Return an empty list if no pairs remain."""
    pairs = _filter_candidate_pairs(_meetings(cells, index.column), "other", index.fit)
    pairs, n_pairs = materialize_with_count(
        pairs.join(compared_pairs, ["first", "second"], "left_anti")
    )
    return [index.compare(pairs)] if n_pairs else []


def _meetings(cells: DataFrame, column: Sequence[str]) -> DataFrame:
    """Pair each `apart` cell with every `other` in its posting list not known to be connected to it, using a tiled join."""

    def tile_expr(count_col: str) -> str:
        return f"pmod(xxhash64(group), {count_col} div {_TILE} + 1)"

    def explode_tiles_expr(count_col: str) -> str:
        return f"explode(sequence(0L, {count_col} div {_TILE}))"

    disconnected = cells.filter("apart").selectExpr(
        "*",
        f"{tile_expr('n_apart')} AS down",
        f"{explode_tiles_expr('n_groups')} AS across",
    )
    others = cells.selectExpr(
        *column,
        "struct(group, profile, label) AS other",
        f"{explode_tiles_expr('n_apart')} AS down",
        f"{tile_expr('n_groups')} AS across",
    )
    # Spark's size estimate ignores the rows added by explode, so without the hint it might broadcast this side.
    joined = disconnected.join(others.hint("merge"), [*column, "down", "across"])
    return joined.filter("group <> other.group AND (label = other.label) IS NOT TRUE")


def _filter_candidate_pairs(
    cells: DataFrame, other: str, pair_filter: PairFilterFn
) -> DataFrame:
    """Return the distinct pairs of each cell's group and its `other` group whose profiles pass `pair_filter`."""
    candidates = cells.filter(pair_filter(col("profile"), col(other)["profile"]))
    pairs = candidates.selectExpr(
        f"least(group, {other}.group) AS first",
        f"greatest(group, {other}.group) AS second",
    )
    return pairs.distinct()
