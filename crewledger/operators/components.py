"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from crewledger.operators.joins import lookup_join
from crewledger.shipping import ship_package
from crewledger.sources.scratch import IterationScratch, stage, stage_and_count


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return every ``node`` connected to another node, with the smallest node in its component as ``root``.

    The two-column edge list is rewritten until each component is a star centred on its root. Each iteration roughly
    halves a component's depth and never increases the edge count. The joins are salted because a root becomes a hot
    key, shared by all nodes in its component.
    """
    ship_package(edges.sparkSession)
    scratch = IterationScratch(edges.sparkSession)
    with scratch.next():
        edges = stage(_contract_edges(edges))
    while _has_non_star_component(edges):
        with scratch.next():
            edges = stage(_contract_edges(_shortcut_edges(edges)))
    return edges.union(edges.select("low").distinct().select("low", "low")).toDF(
        "node", "root"
    )


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find within a task and return (high, low) edges from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return nodes[non_roots], nodes[parent[non_roots]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and contract each Arrow batch's components into stars, directed from ``high`` to ``low``."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(compute_spanning_edges(*map(np.asarray, batch.columns))),
                names=["high", "low"],
            )

    return edges.distinct().mapInArrow(contract_batches, "high bigint, low bigint")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Attach each node to its grandparent, and move its other edges to the parents of their two endpoints.

    A node's parent is its smallest neighbour with a lower ID.
    """
    parents, num_parents = stage_and_count(
        edges.groupBy("high").agg(F.min("low").alias("parent"))
    )
    joined_df = lookup_join(edges, parents, ["high"], at_most=num_parents)
    joined_df = lookup_join(
        joined_df,
        parents.toDF("low", "above"),
        ["low"],
        "left",
        at_most=num_parents,
        skewed_like=edges,
    )
    endpoints = expr("if(low = parent, high, parent)"), coalesce("above", "low")
    return joined_df.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    ).filter("high != low")


def _has_non_star_component(edges: DataFrame) -> bool:
    """Return whether any node with a parent has more than one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, hangs)")
    non_star_nodes = (
        endpoints.groupBy("node")
        .agg(expr("bool_or(hangs) AND count(*) > 1 AS tangled"))
        .filter("tangled")
    )
    return non_star_nodes.count() > 0
