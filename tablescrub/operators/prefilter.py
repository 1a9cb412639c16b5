"""Narrowing a large table to the keys of a smaller one without shuffling it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 1 << 16  # of 64 bits each: about a megabyte, whatever the number of keys


def maybe_in(df: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in ``wanted``, and perhaps a few more.

    The wanted keys set bits in a bitmap of fixed size, which is all that gets
    broadcast. No wanted row is ever lost; with very many keys the bitmap fills
    up and merely lets more through. Follow it with an exact inner join on
    distinct keys, which then moves only what is left; a semi-join would be run
    before this filter by the optimiser. A null key matches nothing.
    """

    def word(k: Column) -> Column:
        return F.pmod(F.xxhash64(k), F.lit(_WORDS))

    def bit(k: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(F.xxhash64(k), 20), F.lit(64)).cast("int"))

    bitmap = (
        wanted.where(wanted_key.isNotNull())
        .select(word(wanted_key).alias("__word"), bit(wanted_key).alias("__bit"))
        .groupBy("__word")
        .agg(F.bit_or("__bit").alias("__bits"))
    )
    kept = df.withColumn("__word", word(key)).join(F.broadcast(bitmap), "__word")
    return kept.where(key.isNotNull() & (F.col("__bits").bitwiseAND(bit(key)) != 0)).drop("__word", "__bits")
