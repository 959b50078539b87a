"""Connected components, in a number of iterations that is logarithmic in the longest path.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): every node merges into the lowest-hash node among itself and its neighbours, until
no edges remain. Choosing that node is an aggregation, so high-degree nodes are reduced map-side.
To save iterations, a node may merge into any node reachable through the edges in the same batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from carryover.operators.joins import lookup
from carryover.operators.reshape import aggregate
from carryover.runtime.scratch import materialize, materialize_measuring
from carryover.runtime.shipping import ship_package


def connected_components(edges: DataFrame, sql_only: bool = False) -> DataFrame:
    """Return one (node, component) row per node, given edges (a, b) between integer node IDs.

    A component's ID is one of its node IDs and may differ between runs. Nodes with no edge to another
    node are omitted. With `sql_only`, executors run no Python, at the cost of more iterations.
    """
    edges = materialize(
        edges.filter("a <> b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    )
    mappings = []
    while True:
        # Use each seed twice: a hub first takes its lowest-ranked neighbour's ID, then absorbs its other neighbours.
        mappings.append(_choose_merges(edges, len(mappings) // 2, sql_only))
        edges, metrics = materialize_measuring(
            _contract_edges(edges, mappings[-1]), n_edges=count("*")
        )
        if not metrics["n_edges"]:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(
            mapping,
            labels.selectExpr("node AS component", "component AS final"),
            ["component"],
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the lowest node ID in their component, given edges (src, dst)."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def _choose_merges(edges: DataFrame, seed: int, sql_only: bool) -> DataFrame:
    """Map each node to its representative for the next iteration: a connected node or itself."""

    def rank_sql(column: str) -> str:
        # Seed 0 ranks by node ID, which collapses every star graph around its lowest node.
        return f"xxhash64({seed}, {column})" if seed else column

    if sql_only:
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
    else:
        ship_package(edges.sparkSession)
        ranked = edges.selectExpr(
            "a", "b", f"{rank_sql('a')} AS rank_a", f"{rank_sql('b')} AS rank_b"
        )
        candidates = ranked.mapInArrow(
            _find_batch_representatives, "node bigint, choice bigint"
        )
    return materialize(
        aggregate(
            candidates, ["node"], component=f"min_by(choice, {rank_sql('choice')})"
        )
    )


def _find_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch to the lowest-ranked node reachable through that batch's edges."""
    for batch in batches:
        a, b, rank_a, rank_b = (column.to_numpy() for column in batch.columns)
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([rank_a, rank_b])[first_indices], kind="stable"
        )
        nodes = nodes[rank_order]
        endpoints = np.argsort(rank_order)[endpoints]
        roots = label_components(endpoints[: len(a)], endpoints[len(a) :], len(nodes))
        yield pa.record_batch({"node": nodes, "choice": nodes[roots]})


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = lookup(edges, mapping.withColumnRenamed("node", endpoint), [endpoint])
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    return (
        edges.filter("NOT a <=> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
