"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _neighbours(edges: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    return edges.select(F.inline(F.array(F.struct(a.alias("node"), b.alias("other")), F.struct(b.alias("node"), a.alias("other")))))


def _towards_least(links: DataFrame) -> DataFrame:
    """Each link's node replaced by the least node around it (links: node, other)."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def _settled(edges: DataFrame) -> bool:
    """Whether the edges (a > b) are stars around their least nodes: a node that is the
    larger end of an edge is in no other."""
    ends = _neighbours(edges).groupBy("node").agg(F.count("*").alias("n"), F.min("other").alias("least"))
    return ends.where("least < node and n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least node) of every node in edges (a, b).

    Alternates two steps until all is settled: every node links its larger
    neighbours, then its smaller ones, to the least node it knows.  Both keep the
    components, need about log(longest path) turns, and never grow the edges.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    while not _settled(edges):
        large = _towards_least(_neighbours(edges)).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        node, other, least = F.col("node"), F.col("other"), F.col("least")
        small = _towards_least(large).select(F.inline(F.array(
            F.struct(other.alias("a"), least.alias("b")), F.struct(node.alias("a"), least.alias("b")))))
        edges = stored(small.where("a <> b").distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
