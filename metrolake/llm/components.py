"""Connected components of a large set of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """From links (``a``, ``b``) to (``node``, ``root``): the smallest node that each one reaches.

    Every round points each node's neighbours at the smallest neighbour, first
    for the larger neighbours and then for the smaller ones, until all nodes
    point straight at their root.  Chains shorten by a constant factor a round.
    Roots themselves are part of the result; loops and repeated links change
    nothing; without links the result is empty.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pairs, before = pairs.checkpoint(), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs = smaller.unionByName(least.withColumnRenamed("least", "root")).distinct().checkpoint()
    return pairs.unionByName(pairs.select(F.col("root").alias("node"), "root").distinct())
