"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b): the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger neighbours
    to the smallest node around it, then its smaller ones.  The edges of a component
    shrink to a star around its smallest node within about log(n) rounds.  Each
    round is a grouped minimum and a join, so a node with very many neighbours is
    never gathered in one task.
    """
    both = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = stored(both, "component-edges")
    while True:
        around = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "component-minima")
        large = stored(around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .where("a <> b").distinct(), "component-edges")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "component-minima")
        star = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        after = stored(star.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "component-edges")
        if after.count() == now.count() and after.exceptAll(now).isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        now = after
