"""Connected components of a link table, as rounds of joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``: long); root: its smallest node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows.  Rounds grow with the logarithm of the size.
    Each round is written to the shared folder; links of a node with itself are kept as nodes.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct(), "links")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    edges, state = edges.where("a != b"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least).distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))
