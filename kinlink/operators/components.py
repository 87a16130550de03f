"""Connected components of a graph given as a table of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlink.sources.staging import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Paths shrink by half each time, so long chains
    take few steps, and a node with many links is only ever aggregated, never gathered.
    """
    links = stage(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        links = stage(_star(_star(links, larger=True), larger=False), "links")
        # The links are unchanged when every node but the smallest hangs off the smallest.
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and itself, to its smallest one."""
    both = links if not larger else links.union(links.select("b", "a"))
    if not larger:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    pairs = both.join(least, "a")
    if larger:
        out = pairs.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = pairs.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b"))
        )
    return out.where("a != b").distinct()
