"""Reachability over an edge table by iterated joins (breadth-first search)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityscope.session import cut_lineage


def shortest_reach(roots: DataFrame, edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """All (root, entity) pairs reachable in one or more steps, with the fewest steps.

    ``roots`` has one column ``root``; ``edges`` has ``src`` and ``dst``.  Each
    level joins the newly reached pairs to the edges and drops pairs already
    reached, so cycles end the search.  The driver only loops over levels;
    every level is a distributed join whose result is checkpointed to keep the
    plan short.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    roots = roots.where(F.col("root").isNotNull()).distinct()
    frontier = (
        roots.join(edges, roots["root"] == edges["src"])
        .select("root", F.col("dst").alias("entity"))
        .where(F.col("entity") != F.col("root"))
        .distinct()
    )
    frontier = cut_lineage(frontier)
    reached = frontier.withColumn("depth", F.lit(1))
    depth = 1
    while max_depth is None or depth < max_depth:
        depth += 1
        step = (
            frontier.join(edges, frontier["entity"] == edges["src"])
            .select("root", F.col("dst").alias("entity"))
            .where(F.col("entity") != F.col("root"))
            .distinct()
        )
        new = step.join(reached.select("root", "entity"), ["root", "entity"], "left_anti")
        new = cut_lineage(new)
        if new.isEmpty():
            break
        frontier = new
        reached = cut_lineage(reached.unionByName(new.withColumn("depth", F.lit(depth))))
    return reached.select("root", "entity", F.col("depth").cast("int"))
