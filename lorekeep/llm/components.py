"""Connected components of an undirected graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.tables import stored


def connect(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node its edges lead to, for every node with an edge.

    Alternates two steps until nothing changes: every node passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones.  Each step
    leaves at most as many edges as before, and components shrink to stars in
    logarithmically many rounds, whatever their shape.
    """
    edges = stored(edges.where(F.col(left) != F.col(right)).select(F.greatest(left, right).alias("u"),
                                                                  F.least(left, right).alias("v")).distinct(), "edges")
    state = _fingerprint(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        after = _fingerprint(edges)
        if after == state:
            break
        state = after
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free sum of hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
