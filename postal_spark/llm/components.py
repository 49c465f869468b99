"""Connected components of a graph given as links, by alternating star contractions.

Every step replaces a node's links by links to the smallest node next to it (Kiveris
et al., 2014), until each component is one star around its smallest node.  A node
with very many links is combined on the map side and its rows are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postal_spark.llm.scale import spread_join, stage


def _lowest(links: DataFrame) -> DataFrame:
    """Smallest neighbour ``low`` and number of links ``n`` of each node ``a``."""
    return stage(links.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n")), "star")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links``, which has columns a and b.

    Nodes are 64-bit integers; links between a node and itself are ignored, and so
    are rows with a NULL.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stage(ordered.filter("a > b").distinct(), "links")
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = _lowest(both)
        # In a star a node has either one link, to the centre, or none to a smaller node.
        if lowest.filter("low < a AND n > 1").isEmpty():
            break
        # Larger neighbours go to the smallest one, then all smaller neighbours do.
        larger = spread_join(both, lowest, "a", "n", F.col("b")).filter("b > a")
        current = stage(larger.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "links")
        lowest = _lowest(current)
        smaller = spread_join(current, lowest, "a", "n", F.col("b")).filter("b <> low")
        smaller = smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stage(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
