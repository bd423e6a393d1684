"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize


def _lowest(pairs: DataFrame) -> DataFrame:
    """For each node ``a``, the lowest of itself and its neighbours ``b``."""
    return pairs.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``, both long) with the lowest
    node it can reach; returns ``node`` and ``component``.

    Alternates two steps until nothing changes: every node links its higher
    neighbours to its lowest one, then itself and its lower neighbours. Each
    pass is stored, so that the plan stays short and a lost executor costs one
    pass. The number of passes grows with the logarithm of the longest path.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        before = state
        both = edges.union(edges.select("b", "a"))
        higher = (both.join(_lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct())
        lowest = _lowest(higher)
        edges = materialize(higher.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("edge")).select("edge.*").where("a > b").distinct())
