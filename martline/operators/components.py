"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.session import shared_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest node around it.

    ``larger`` looks at all neighbours and moves the larger ones; otherwise the smaller
    neighbours and the node itself move. The smallest neighbour is a grouped minimum and
    the rest an ordinary join, so a node with many neighbours needs no single task.
    """
    if larger:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        moved = both.filter(F.col("v") > F.col("u")).join(least, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
    else:  # every edge points from its larger node u to its smaller node v
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").filter(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
                least.select("u", F.col("m").alias("v")))
    return moved.filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, a_col: str, b_col: str) -> DataFrame:
    """(node, component) for every node of an edge list; component is its smallest node.

    Alternates large-star and small-star steps, which shorten paths so that the number of
    rounds grows with the logarithm of the longest chain, and runs until nothing changes.
    Each round is checkpointed to the shared folder: lineage stays short and a lost
    executor costs one round at most. Edges with a null end are ignored, loops give
    single nodes.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.col(a_col).alias("a"), F.col(b_col).alias("b")).dropna()
    stored = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state, current = None, stored.filter(F.col("u") != F.col("v"))
    while True:
        current = _star(_star(current, larger=True), larger=False).checkpoint()
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = current.select(F.col("v").alias("node")).union(
        stored.filter(F.col("u") == F.col("v")).select("u")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.join(current.select(F.col("u").alias("node")), "node", "left_anti")
        .withColumn("component", F.col("node")))
