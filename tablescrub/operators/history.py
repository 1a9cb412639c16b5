"""Small stored profiles of a table's columns, one per month, that add up to
the profile of any longer period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.operators.profiling import value_text
from tablescrub.operators.rules import qcol
from tablescrub.scratch import Scratch
from tablescrub.sources.folders import matching

SKETCH_SIZE = 14  # log2 of a sketch's buckets: 8 kB, and a standard error below 1%


def _combined(profiles: DataFrame) -> DataFrame:
    sketch = F.hll_union_agg("sketch").alias("sketch")
    return profiles.groupBy("month", "column_name").agg(F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), sketch)


def month_profiles(df: DataFrame, when: Column) -> DataFrame:
    """``(month, column_name, rows, nulls, sketch)`` for every month and column.
    The sketch holds the different non-null values, whatever their number, in
    a few kilobytes, and is filled before anything is shuffled."""
    cells = [F.struct(F.lit(c).alias("column_name"), value_text(qcol(c), df.schema[c].dataType).alias("value")) for c in df.columns]
    long = df.select(F.to_date(F.trunc(when, "month")).alias("month"), F.inline(F.array(*cells)))
    return long.groupBy("month", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"), F.hll_sketch_agg("value", SKETCH_SIZE).alias("sketch")
    )


def add_rows(rows: DataFrame, when: Column, path: str) -> None:
    """Add newly arrived rows to the profiles stored at ``path``. Only the months
    that the rows belong to are written again; each row is to be added once."""
    spark = rows.sparkSession
    new = Scratch(spark).keep(month_profiles(rows, when))
    if matching(spark, f"{path}/month=*"):
        stored = spark.read.schema(new.schema).parquet(path).join(new.select("month").distinct(), "month", "left_semi")
        new = Scratch(spark).keep(_combined(stored.unionByName(new)))
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def profile_periods(spark: SparkSession, path: str, months: int = 12) -> DataFrame:
    """``(month, column_name, rows, nulls, approx_distinct)`` over the ``months``
    calendar months that end with each stored one, from stored profiles alone."""
    stored = spark.read.parquet(path)
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k)))
    spread = stored.select(ends.alias("month"), "column_name", "rows", "nulls", "sketch")
    periods = _combined(spread.join(stored.select("month").distinct(), "month", "left_semi"))
    distinct = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("approx_distinct")
    return periods.select("month", "column_name", "rows", "nulls", distinct)
