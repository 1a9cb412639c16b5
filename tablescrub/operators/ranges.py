"""Counting values inside ranges without joining ranges to values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_in_ranges(values: DataFrame, ranges: DataFrame, group: str, value: str, low: str, high: str, width: float) -> DataFrame:
    """``ranges`` with ``total``, the values of its group, and ``inside``, those
    from ``low`` to ``high``, both included. A range that ends before it starts
    holds none; a group without values has null for both.

    Both ends of a range are placed among the values in order; the values
    counted up to there give the answer. Counting starts anew for every
    ``width`` of values and adds what lies below, so even a group with most of
    the values is spread over many tasks.
    """
    ranges = ranges.withColumn("__range", F.struct(*ranges.columns))
    counted = values.groupBy(F.col(group).alias("__group"), F.col(value).cast("double").alias("__at")).agg(F.count(F.lit(1)).alias("__n"))
    # At one place, a lower end comes before the values there and an upper end after them.
    points = counted.select("__group", "__at", F.lit(1).alias("__order"), "__n", F.lit(None).cast(ranges.schema["__range"].dataType).alias("__range"))
    ends = ranges.select(
        F.col(group).alias("__group"),
        F.inline(F.array(*[F.struct(F.col(c).cast("double").alias("__at"), F.lit(o).alias("__order"), F.lit(0).cast("long").alias("__n")) for c, o in ((low, 0), (high, 2))])),
        "__range",
    )
    events = points.unionByName(ends).withColumn("__part", F.floor(F.col("__at") / width))
    parts = counted.groupBy("__group", F.floor(F.col("__at") / width).alias("__part")).agg(F.sum("__n").alias("__own"))
    by_part = Window.partitionBy("__group").orderBy("__part")
    # What a part holds counts for the next one on; ends may lie in parts without values.
    below = events.select("__group", "__part").distinct().join(parts, ["__group", "__part"], "left").select(
        "__group",
        "__part",
        F.coalesce(F.sum("__own").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__below"),
        F.sum("__own").over(Window.partitionBy("__group")).alias("total"),
    )
    within = Window.partitionBy("__group", "__part").orderBy("__at", "__order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.withColumn("__upto", F.sum("__n").over(within)).where(F.col("__range").isNotNull()).join(below, ["__group", "__part"])
    signed = F.when(F.col("__order") == 2, 1).otherwise(-1) * (F.col("__upto") + F.col("__below"))
    found = placed.groupBy("__range").agg(F.sum(signed).alias("__inside"), F.max("total").alias("total"))
    inside = F.when(F.col("total").isNotNull(), F.greatest("__inside", F.lit(0)))
    return found.select("__range.*", "total", inside.alias("inside"))
