"""Reference lists of organisation names and matching against them.

Fuzzy matching never compares all pairs. A name is cut into one segment more
than the edits allowed, so any name that close holds at least one segment
unchanged and only little shifted (Li et al., "Pass-Join", 2011). Names are
joined on those segments, and only the pairs found so are checked with Spark's
bounded ``levenshtein``. This finds every pair within ``k`` (no candidate cap)
from a few keys a name, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.operators import components


def _segment(s: Column, length: Column, i: int, k: int, shift: int) -> Column:
    """Key of the text that ``s`` holds where a name of ``length`` characters
    has its segment ``i``, moved by ``shift``."""
    start, end = (F.floor(length * j / (k + 1)).cast("int") for j in (i, i + 1))
    return F.xxhash64(F.lit(i), length, F.substring(s, start + 1 + shift, end - start))


def index_keys(s: Column, k: int) -> list[Column]:
    """One key for each of the ``k + 1`` segments of a name."""
    return [_segment(s, F.length(s), i, k, 0) for i in range(k + 1)]


def probe_keys(s: Column, k: int) -> list[Column]:
    """Keys of which every name within ``k`` edits of ``s`` has at least one.

    For some segment ``i`` of that name, at most ``i`` edits lie before it and
    at most ``k - i`` behind it, which bounds how far it can have moved.
    """
    return [
        _segment(s, F.length(s) - longer, i, k, shift)
        for longer in range(-k, k + 1)
        for i in range(k + 1)
        for shift in range(-i, i + 1)
        if abs(longer - shift) <= k - i
    ]


def within_edit_distance(left: DataFrame, left_col: str, right: DataFrame, right_col: str, k: int = 2) -> DataFrame:
    """Every distinct pair ``(left_col, right_col)`` of the two name sets whose
    Levenshtein distance is from 1 to ``k``, with that ``distance``."""
    lnames = left.select(F.col(left_col).alias("__l")).where(F.col("__l").isNotNull()).distinct()
    rnames = right.select(F.col(right_col).alias("__r")).where(F.col("__r").isNotNull()).distinct()
    probes = lnames.select("__l", F.explode(F.array_distinct(F.array(*probe_keys(F.col("__l"), k)))).alias("__key"))
    index = rnames.select("__r", F.explode(F.array(*index_keys(F.col("__r"), k))).alias("__key"))
    cand = probes.join(index, "__key").select("__l", "__r").distinct()
    dist = F.levenshtein(F.col("__l"), F.col("__r"), k)
    return (
        cand.select("__l", "__r", dist.alias("distance"))
        .where((F.col("distance") >= 1) & (F.col("distance") <= k))
        .select(F.col("__l").alias(left_col), F.col("__r").alias(right_col), "distance")
    )


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Label every node of a bipartite node-to-link graph with the smallest
    node of its connected component.

    All nodes of a link are tied to its smallest one, which keeps as many ties
    as there are ``(node, link)`` pairs, also for a link that very many share.
    """
    edges = edges.select(F.col(node).alias("__n"), F.col(link).alias("__k")).distinct()
    least = edges.groupBy("__k").agg(F.min("__n").alias("__least"))
    found = components.connected_components(edges.join(least, "__k"), "__n", "__least")
    return (
        edges.select("__n")
        .distinct()
        .join(found, F.col("__n") == F.col("node"), "left")
        .select(F.col("__n").alias(node), F.coalesce("component", "__n").alias("component"))
    )
