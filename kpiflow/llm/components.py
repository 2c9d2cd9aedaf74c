"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    ``component`` is the smallest node that can be reached. In each pass every
    node's links move to the smallest neighbour, first for larger neighbours, then
    for smaller ones, until all links point at the component's smallest node.
    Passes grow with the logarithm of the longest chain. Each one is stored,
    so a lost executor repeats one pass at most.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        moved = _to_smallest(_to_smallest(links, larger=True), larger=False)
        moved = stored(moved, "links")
        sums = [d.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for d in (links, moved)]
        links = moved
        if sums[0] == sums[1]:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only those larger than it, or only smaller ones) to the smallest of them.

    ``a`` is always the larger end of a link. A node with very many links takes
    part in a plain join that Spark can split.
    """
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        out = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        near = links.join(least, "a")
        out = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()
