"""Local (single-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cabrank.llm.staging import Stage, broadcast_or_salted_join


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's connected component. Node IDs start at 0."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def find_connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each node to the minimum node in its connected component.

    ``edges`` must be materialized, with columns ``node`` and ``root`` where ``root < node``. The minimum
    node itself has no output row. In each iteration, every node takes its smallest neighbor as its parent,
    the parent edge is shortcut to the grandparent, and all other edges are redirected to the parents of
    their endpoints (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components",
    2019). Long paths halve in each iteration, and adjacency lists are never collected.
    """
    while True:
        parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined_edges = broadcast_or_salted_join(
            broadcast_or_salted_join(edges, parents, ["node"]),
            parents.toDF("root", "above"),
            ["root"],
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "root")
        if joined_edges.filter((src != col("node")) | (dst != col("root"))).isEmpty():
            return parents.toDF("node", "root")
        new_edges = joined_edges.filter(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
        edges = stage(new_edges.distinct())
