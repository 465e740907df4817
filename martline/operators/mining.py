"""Basket analysis and linking records into connected groups."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martline.operators.components import connected_components


def baskets(lines: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """One row per basket with its distinct items, sorted by their UTF-8 bytes."""
    return (lines.filter(F.col(item_col).isNotNull())
            .groupBy(basket_col).agg(F.array_sort(F.collect_set(item_col)).alias("items")))


def support_threshold(n_baskets: int, share: float = 0.001, floor: int = 2) -> int:
    """Smallest basket count a set needs: max(floor, share * N), rounded up."""
    return max(floor, math.ceil(share * n_baskets - 1e-9))


def frequent_sets(basket_df: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    """Every item set contained in at least ``min_count`` baskets, of any size.

    Parallel FP-growth: items are grouped by frequency rank and each group's
    conditional baskets are mined in its own task, so no basket's item pairs
    are ever listed. Items within a basket must be distinct.
    """
    # FP-growth keeps sets with count >= ceil(minSupport * N); half a basket
    # below the threshold makes that exactly min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_baskets,
                     minConfidence=1.0).fit(basket_df)
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.size("items").cast("int").alias("size"),
                                     F.col("freq").cast("long").alias("baskets"))


def connected_groups(edges: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Connected groups of nodes that share a link value, labelled by their smallest node.

    ``edges`` holds (node, link) pairs. Each node is linked to the smallest node with the
    same value, so no pair of nodes is ever listed; a null value links nothing.
    """
    e = edges.select(F.col(node_col).alias("node"), F.col(link_col).alias("link")).distinct()
    first = e.filter(F.col("link").isNotNull()).groupBy("link").agg(F.min("node").alias("first"))
    links = e.join(first, "link", "left").select("node", F.coalesce("first", "node").alias("first"))
    return connected_components(links, "node", "first").select(
        F.col("node").alias(node_col), F.col("component").alias("group_id"))
