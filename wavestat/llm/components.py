"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavestat.llm.tables import materialise


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach, as columns ``node`` and ``component``.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. The number of
    rounds grows with the logarithm of the graph's width. Only minima are
    aggregated, so a node with very many links never gathers them in one place.
    """
    edges = materialise(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct(), "components")
    seen = None
    while (state := _state(edges)) != seen and state[0]:
        seen = state
        both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least"))
        down = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()
        least = down.groupBy("node").agg(F.min("low").alias("least"))
        up = down.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        edges = materialise(up.union(least.select("node", F.col("least").alias("low"))).distinct(), "components")
    lows = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).union(lows)


def _state(edges: DataFrame) -> tuple[int, int]:
    """Row count and an order-free content sum, equal if and (but for hash chance) only if the edges are equal."""
    row = edges.agg(F.count("*").alias("n"), F.sum(F.pmod(F.xxhash64("node", "low"), F.lit(1 << 31))).alias("sum")).first()
    return row["n"], row["sum"] or 0
