"""Traversal of parent-child hierarchies that may contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, nullif

from crewledger.sources.scratch import IterationScratch, stage_and_count


def build_ancestor_paths(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node with its ``path``: the node followed by its ancestors, stopping before any node repeats.

    ``edges`` has one row per node, with a null parent for roots. Each iteration extends a path with the path of its
    next node (pointer jumping), doubling its length, so a chain of depth d takes about log2(d) iterations.
    """
    is_incomplete = "_next IS NOT NULL"
    scratch = IterationScratch(edges.sparkSession)
    with scratch.next():
        initial_paths = edges.select(
            node_col,
            array(node_col).alias("path"),
            nullif(parent_col, node_col).alias("_next"),
        )
        paths, num_incomplete = stage_and_count(initial_paths, is_incomplete)
    while num_incomplete:
        next_paths = paths.toDF("_next", "_onward_path", "_beyond")
        extended_paths = (
            paths.join(next_paths, "_next", "left")
            .withColumn(
                "path",
                expr(
                    "array_distinct(path || coalesce(_onward_path, array_compact(array(_next))))"
                ),
            )
            .select(
                node_col,
                "path",
                expr("if(array_contains(path, _beyond), NULL, _beyond) AS _next"),
            )
        )
        with scratch.next():
            paths, num_incomplete = stage_and_count(extended_paths, is_incomplete)
    return paths.drop("_next")
