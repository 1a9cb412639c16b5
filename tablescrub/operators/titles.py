"""Titles: repeated application of a title rule, and grouping spellings of
the same job title."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixpoint(rule: Callable[[Column], Column], s: Column) -> Column:
    """``struct(value, rounds)``: ``rule`` applied to ``s`` until the result
    stops changing, and how many applications changed it.

    Runs as a SQL higher-order ``aggregate`` inside the JVM. Every changing
    application after the first shortens the text (the first may only change
    case), so ``length(upper(s)) + 2`` steps always reach the fixed point.
    """
    steps = F.sequence(F.lit(1), F.length(F.upper(s)) + 2)
    start = F.struct(s.alias("value"), F.lit(0).alias("rounds"))

    def step(acc: Column, _: Column) -> Column:
        nxt = rule(acc["value"])
        return F.when(nxt.eqNullSafe(acc["value"]), acc).otherwise(
            F.struct(nxt.alias("value"), (acc["rounds"] + 1).alias("rounds"))
        )

    return F.aggregate(steps, start, step)


def title_key(title: Column) -> Column:
    """A spelling-insensitive key for a title: upper case, every run of
    characters other than letters and digits made one space, trimmed."""
    return F.trim(F.regexp_replace(F.upper(title), r"[^A-Z0-9]+", " "))


def canonical_titles(
    spellings: DataFrame,
    approved: DataFrame | None = None,
) -> DataFrame:
    """Group title spellings by :func:`title_key` and name each group.

    ``spellings`` has ``raw_title``, ``tidy_title`` (the title rule's fixed
    point) and ``rows``. ``approved`` optionally has reviewer-approved titles
    in ``approved_title`` with a count ``votes``. A group's canonical title
    is its most approved title when reviewers approved one, else its most
    frequent tidy spelling (ties to the shorter, then the smaller text).
    """
    keyed = spellings.withColumn("cluster_key", title_key(F.col("tidy_title")))
    tidy = keyed.groupBy("cluster_key", "tidy_title").agg(F.sum("rows").alias("n"))
    by_usage = tidy.groupBy("cluster_key").agg(
        F.min(F.struct(-F.col("n"), F.length("tidy_title"), F.col("tidy_title")))["tidy_title"].alias("__pick"),
    )
    groups = by_usage.select("cluster_key", F.col("__pick").alias("canonical_title"), F.lit(False).alias("reviewed"))
    if approved is not None:
        votes = (
            approved.withColumn("cluster_key", title_key(F.col("approved_title")))
            .groupBy("cluster_key", "approved_title")
            .agg(F.sum("votes").alias("v"))
            .groupBy("cluster_key")
            .agg(F.min(F.struct(-F.col("v"), F.col("approved_title")))["approved_title"].alias("__approved"))
        )
        groups = groups.join(votes, "cluster_key", "left").select(
            "cluster_key",
            F.coalesce("__approved", "canonical_title").alias("canonical_title"),
            F.col("__approved").isNotNull().alias("reviewed"),
        )
    sizes = keyed.groupBy("cluster_key").agg(
        F.sum("rows").alias("cluster_rows"), F.count_distinct("raw_title").alias("cluster_spellings")
    )
    return keyed.join(groups, "cluster_key").join(sizes, "cluster_key").select(
        "raw_title", "cluster_key", "canonical_title", "reviewed", "rows", "cluster_rows", "cluster_spellings"
    )
