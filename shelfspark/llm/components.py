"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.staging import staged


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to its smallest neighbour: the larger ones, or the smaller ones and itself."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    if larger:
        joined = links.join(smallest.select("a", F.least("a", "m").alias("m")), "a").where("b > a")
        return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    joined = links.join(smallest, "a")
    return (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(smallest.select("a", F.col("m").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b) but the smallest ones.

    Union-find by rounds: every node's neighbours are re-linked to the smallest of
    them, first the larger neighbours, then the smaller, until nothing changes.  The
    table never grows, and the number of rounds follows the logarithm of the longest
    chain.  An empty ``links`` gives an empty result.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        links = staged(_toward_smallest(_toward_smallest(both, larger=True), larger=False), "links")
