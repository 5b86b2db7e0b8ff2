"""Connected components using alternating large-star and small-star rounds (Kiveris et al., 2014).

Each star step uses one partial aggregation and one salted join, so even a node with a third of all edges is never
collected in a single task. The number of rounds grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from orderlens.operators.lookups import join_salted
from orderlens.sources.workspace import truncate_lineage, staging

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity: one edge from each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(contract_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
            ["node", "root"],
        )


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        least(F.min("root"), "node").alias("least")
    )
    return join_salted(edges, min_neighbours, ["node"], spread_by="root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    reversed_edges = edges.selectExpr("root AS node", "node AS root")
    return _with_min_neighbour(reversed_edges, edges.union(reversed_edges)).selectExpr(
        "root AS node", "least AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    return _with_min_neighbour(edges, edges).selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself a root."""
    endpoints = edges.selectExpr("node", "true AS has_root").union(
        edges.selectExpr("root", "false")
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given undirected ``edges`` (node, root), map each non-root ``node`` to its component's minimum node, ``root``.

    Once the distinct edge count is at most ``links_per_task``, the remaining work runs in a single task.
    """
    with staging(edges.sparkSession, "components") as stage:

        def stage_distinct_edges(df: DataFrame) -> DataFrame:
            return stage(df.filter("node != root").distinct())

        edges = stage_distinct_edges(
            edges.selectExpr(
                "greatest(node, root) AS node", "least(node, root) AS root"
            )
        )
        while edges.count() > links_per_task:
            if _has_converged(edges):
                return truncate_lineage(edges)
            edges = stage_distinct_edges(
                _small_star(stage_distinct_edges(_large_star(edges)))
            )
        return truncate_lineage(
            edges.repartition(1).mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
