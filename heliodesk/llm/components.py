"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliodesk.llm.storage import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``."""
    return edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("least"))


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node but the roots.

    ``edges`` holds links ``a``, ``b`` in any direction, repeated or not. Each round points every
    node's larger, then its smaller neighbours to the smallest one, until only stars are left. The
    number of rounds grows with the logarithm of the graph, and a node with very many links is
    handled by an aggregation and a join, never as one group.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = stored(links)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (
            both.join(_smallest(both), F.col("a") == F.col("of"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        smaller = larger.join(_smallest(larger), F.col("a") == F.col("of"))
        links = (
            smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
            .select("link.*")
            .where("a <> b")
            .distinct()
        )
