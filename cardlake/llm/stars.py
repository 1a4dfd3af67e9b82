"""Connected components of a document graph, using alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps redirect edges to a smaller id while preserving connectivity. After a logarithmic number of rounds, each
component is a star centred on its smallest id. A step needs only each node's minimum neighbour, which supports partial
aggregation, so no task ever holds the full adjacency list of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a smaller neighbour, with its minimum neighbour as ``parent``."""
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent"))


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its parent, or to the node itself if it has none."""
    with_parent = lookup(
        edges.withColumnRenamed("low", "node"), _find_parents(edges), ["node"]
    )
    return with_parent.select(
        "high", F.coalesce("parent", "node").alias("low")
    ).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its parent."""
    parents = _find_parents(edges)
    non_parent_edges = lookup(
        edges.withColumnRenamed("high", "node"),
        parents,
        ["node"],
        "inner",
        F.col("low") > F.col("parent"),
    )
    return (
        non_parent_edges.select("low", "parent")
        .union(parents)
        .toDF("high", "low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node has two smaller neighbours, or a smaller and a larger one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("upper", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("upper").alias("smaller"), F.count("*").alias("all")
    )
    return degrees.where((F.col("smaller") > 0) & (F.col("all") > 1)).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component``, omitting that root. Requires ``high`` > ``low``."""
    with WorkTables(edges.sparkSession, "stars") as work:
        edges = work.table(edges.select("high", "low").distinct())
        while not _has_converged(edges):
            edges = work.table(small_star(work.table(large_star(edges))))
        return work.result(edges.toDF("node", "component"))
