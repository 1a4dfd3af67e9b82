"""Connected components in a logarithmic number of iterations.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, and a node's adjacency list is never collected in a single task.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables


def build_star_edges(
    memberships: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Build (``high``, ``low``) edges from each node to the minimum node of each of its groups: n - 1 for n nodes."""
    group_bounds = memberships.groupBy(group_col).agg(
        F.min(node_col).alias("low"), F.max(node_col).alias("_highest")
    )
    multi_node_groups = group_bounds.where(F.col("low") < F.col("_highest")).drop(
        "_highest"
    )
    joined = lookup(memberships, multi_node_groups, [group_col], "inner")
    return joined.where(F.col(node_col) != F.col("low")).select(
        F.col(node_col).alias("high"), "low"
    )


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.isnotnull("smallest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    is_changed = F.col("low") != F.col("smallest")
    return joined.select(
        F.when(is_changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        is_changed.alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node.

    The minimum node itself is omitted from the result. Edges must satisfy ``high`` > ``low``.
    """
    with WorkTables(edges.sparkSession, "components") as work_tables:
        edges = work_tables.table(edges.select("high", "low").distinct())
        unchanged_steps = 0
        for step in cycle((_large_star, _small_star)):
            observation = Observation()
            next_edges = (
                step(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
            )
            edges = work_tables.table(
                next_edges.observe(
                    observation, F.count_if("moved").alias("moves")
                ).drop("moved")
            )
            unchanged_steps = 0 if observation.get["moves"] else unchanged_steps + 1
            if unchanged_steps == 2:
                return work_tables.result(
                    edges.select(
                        F.col("high").alias("node"), F.col("low").alias("component")
                    )
                )
