"""Connected components of a graph that no machine could hold."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that is linked to it, for all nodes with links.

    ``links`` has the columns ``a`` and ``b``.  Each pass hangs the larger neighbours of
    every node, and then the smaller ones, on the smallest node around it.  Links only ever
    move to smaller nodes and their number doesn't grow, so long chains fold up in a few
    passes, and a hub with many links is only ever aggregated, never gathered.
    """
    def hang(links: DataFrame, to_larger: bool) -> DataFrame:
        """Links the chosen neighbours of each node, and the node itself, to the smallest one."""
        if to_larger:
            links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = links.join(least, "a")
        if to_larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a > b").distinct()

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = cut_lineage(hang(hang(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
