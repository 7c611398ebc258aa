"""Connected components of a graph of any size, by alternating star contractions.

Each step links the neighbours of a node to the smallest of them: first those above the
node, then those below. The graph turns into stars around the smallest node of each
component in a few steps; a node with very many neighbours only meets a minimum and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for all nodes of `edges` (columns a and b) but the roots themselves.

    The root is the smallest node of the component. Loops, repeated edges and edges with a
    null are ignored. Node ids are numbers.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b"))
    links, state = _settle(links)
    while True:
        # Each link leads from a larger node `a` to a smaller node `b`.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where(F.col("b") > F.col("a")).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where(F.col("a") != F.col("b"))
        links, new = _settle(links)
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new


def _settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links, written out, with a digest of them."""
    links = links.distinct().checkpoint()
    return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
