"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import settled


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``(node, component)``, for nodes that are not the smallest themselves.

    ``links`` has the columns ``a`` and ``b`` of one type that can be ordered; null ends, self-links and repeated links do no
    harm. Each pass hangs the larger neighbours of every node on its smallest one, then does
    the same for the smaller neighbours, until every component is a star around its smallest
    node. The number of passes grows with the logarithm of a component's extent. A node's
    neighbours are only ever reduced to their minimum, which Spark does before it shuffles.
    """
    tree = settled(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct())
    while not _is_stars(tree):
        both = tree.unionByName(tree.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy(F.col("node").alias("n")).agg(F.min(F.least("node", "up")).alias("least"))
        tree = both.where("up > node").join(least, F.col("node") == F.col("n")).select(F.col("up").alias("node"), F.col("least").alias("up")).distinct()
        least = tree.groupBy(F.col("node").alias("n")).agg(F.min("up").alias("least"))
        joined = tree.join(least, F.col("node") == F.col("n"))
        tree = settled(joined.select(F.explode(F.array("node", "up")).alias("node"), F.col("least").alias("up")).where("node <> up").distinct())
    return tree.select("node", F.col("up").alias("component"))


def _is_stars(tree: DataFrame) -> bool:
    """Whether every node hangs on one node only, and that one on none."""
    ends = tree.select("node", F.lit(1).alias("hangs")).unionByName(tree.select(F.col("up").alias("node"), F.lit(0).alias("hangs")).distinct())
    return ends.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
