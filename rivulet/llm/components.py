"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """The smallest node id that each linked node can reach: columns ``node``, ``component``.

    ``edges`` has bigint columns ``a`` and ``b``. Every round hangs each node's
    larger neighbours, then its smaller ones, on the smallest of them, which
    shortens paths until only stars are left. Rounds are cut by ``checkpoint()``.
    Only minima are aggregated, so a node with very many links is no large group.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    for _ in range(max_rounds):
        # Large step: u's larger neighbours go to the least of u and its neighbours.
        both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Small step: u and its smaller neighbours go to the least of these.
        large = large.where("u <> v").distinct().checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct().checkpoint())
        # Stars: no node hangs on one that hangs on another.
        if small.join(small.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            return small.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                small.select("v", "v").distinct())
        links = small
    raise RuntimeError(f"components still change after {max_rounds} rounds")
