"""Connected components of a graph of links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityscope.session import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each node ``a`` with its neighbours ``b`` and the least of them and itself."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node reachable, for every node in ``links`` (``a``, ``b``).

    Alternates large-star steps (larger neighbours move to the least one) and
    small-star steps (smaller ones do) until only stars are left, which takes
    about as many turns as the logarithm of the longest path.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _to_least(both).where("b > a and b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _to_least(down)
        links = stored(
            small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b"))).distinct(),
            "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
