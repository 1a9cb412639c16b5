"""Connected components of a graph given as links between pairs of nodes.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
round its smallest node. The rounds grow with the logarithm of the component
size, not with the length of its longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = around.groupBy("high").agg(F.min("low").alias("__least"))
    return (
        around.where(F.col("low") > F.col("high"))
        .join(least, "high")
        .select(F.col("low").alias("high"), F.least("high", "__least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("__least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("__least"))
    return (
        moved.select(F.col("low").alias("high"), F.col("__least").alias("low"))
        .unionByName(least.select("high", F.col("__least").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another one;
    the component is named by its smallest node.

    Links may repeat and point either way; links with a null end or from a
    node to itself say nothing and are left out. A node with very many links
    is no hot spot: minima are combined before the shuffle, and the joins
    back to the links can be split by adaptive execution.
    """
    scratch = Scratch(links.sparkSession)
    stars = scratch.keep(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct()
    )
    mark = F.xxhash64("high", "low")
    state = None
    while True:
        found = stars.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(F.pmod(mark, F.lit(1 << 31)))).first()
        if found == state or found[0] == 0:
            break
        state = found
        following = scratch.keep(_small_star(_large_star(stars)))
        scratch.drop(stars)
        stars = following
    nodes = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
