"""Merging many records of one thing into one, field by field."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, key: str, fields: Mapping[str, Column]) -> DataFrame:
    """``(key, *fields)``: each field's most frequent non-null value per key,
    ties to the first in binary order; null where a field has no value.

    Values are counted before they meet, so a key with very many records is no
    more work than its different values.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(k).alias("__field"), v.cast("string").alias("__value")) for k, v in enumerate(fields.values())]))
    counts = df.select(key, cells).groupBy(key, "__field", "__value").agg((-F.count(F.lit(1))).alias("__n"))

    def first(k: int) -> Column:
        return F.min(F.when((F.col("__field") == k) & F.col("__value").isNotNull(), F.struct("__n", "__value")))["__value"]

    return counts.groupBy(key).agg(*[first(k).alias(name) for k, name in enumerate(fields)])
