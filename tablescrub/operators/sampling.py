"""Audit samples: sized by Cochran's formula, drawn either independently per
row (Bernoulli) or by a hash of a key so the same rows come back whatever the
partitioning or row order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.functions.sampling import keyed_sample_predicate, sample_size
from tablescrub.operators.rules import qcol

ROW_KEY = "__row_key"


@dataclass(frozen=True)
class SamplePlan:
    rows: int
    target: int

    @property
    def fraction(self) -> float:
        return 0.0 if self.rows == 0 else min(1.0, self.target / self.rows)


def plan_sample(df: DataFrame, margin: float = 0.08) -> SamplePlan:
    """Count the table (one aggregation; a single row reaches the driver) and
    size its sample for 95% confidence."""
    row = df.agg(F.count(F.lit(1)).alias("n")).select("n", sample_size(F.col("n"), margin=margin).alias("s")).first()
    return SamplePlan(int(row["n"]), int(row["s"]))


def draw_sample(df: DataFrame, fraction: float, seed: int = 1, key: str | None = None) -> DataFrame:
    """Rows kept with probability ``fraction``.

    With ``key`` the choice is a hash of ``seed:key`` (repeatable whatever the
    partitioning); without, Spark's seeded Bernoulli sampler, repeatable for
    the same input layout.
    """
    if key is not None:
        return df.filter(keyed_sample_predicate(qcol(key), fraction, seed))
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def with_row_key(df: DataFrame, name: str = ROW_KEY) -> DataFrame:
    """Add a unique row key to a table that has none. The key is only stable
    within one evaluation, so write the keyed rows before branching on them."""
    return df.withColumn(name, F.monotonically_increasing_id())
