"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node of its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` that isn't the smallest of its component.

    Each round keeps the components and flattens their trees; it ends when every
    node hangs on a root.  Links from a node to itself are ignored.  Rounds are
    written to the shared folder, so the lineage stays short.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        parents = links.groupBy("a").count()
        open_nodes = (parents.where("count > 1").select("a")
                      .unionByName(links.join(parents.select(F.col("a").alias("b")), "b", "left_semi").select("a")))
        if open_nodes.isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
