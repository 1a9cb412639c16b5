"""Keeping the latest version of each keyed row.

The latest row per key is a ``max_by`` aggregation ordered by a version
struct. ``max`` is associative and commutative, so merging batches in any
order or grouping gives the same table, and merging a batch twice changes
nothing. Partial aggregation collapses the many versions of a hot key inside
each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.operators.rules import qcol


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (compared as a
    struct, field by field). Make the version unique per key to break ties."""
    row = F.struct(*[qcol(c).alias(c) for c in df.columns])
    best = df.groupBy(*[qcol(k) for k in keys]).agg(F.max_by(row, F.struct(*version)).alias("__row"))
    return best.select(*[F.col("__row")[c].alias(c) for c in df.columns])


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], version: Sequence[Column]) -> DataFrame:
    """The current table after merging ``batch`` into it."""
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, keys, version)
