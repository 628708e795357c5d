"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.tables import saved


def _linked_to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Each vertex links its larger (`upwards`) or smaller neighbours to its smallest one."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    near = both if upwards else both.where("b < a")
    smallest = near.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = near.join(smallest, "a")
    if upwards:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = smallest.select("a", F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own).where("a != b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every larger end occurs once and is no smaller end of another edge."""
    ends = edges.select("a").union(edges.select("b").distinct())
    return ends.groupBy("a").count().where("count > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex that has an edge.

    `edges` has two BIGINT columns; direction, repeats and loops do not matter. Returns
    `vertex, root`, one row per vertex. Every step works on edges only, so no component is
    ever gathered in one place, and the number of steps grows with the logarithm of the
    longest path.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        edges = saved(_linked_to_smallest(_linked_to_smallest(edges, True), False), "stars")
    centres = edges.select("b").distinct()
    return edges.union(centres.select("b", F.col("b").alias("root"))).toDF("vertex", "root")
