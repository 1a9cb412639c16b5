"""Finding benchmark passages inside documents.

Documents are compared with a benchmark item through windows of the item's own
number of words. A window can only pass the final check if it shares a word
shingle with an item, so shared shingles say where windows are worth placing.
Windows and items get SimHash fingerprints. These are cut into blocks, and
items are looked up under every value within a few bits of each block, which
finds all pairs within the radius: were each block further off, the whole
would be too. Pairs that meet are verified by the exact similarity of their
shingles, weighted by how often each occurs.

Everything is DataFrame functions, and document texts are never shuffled as a
whole: only words of documents that share a shingle with an item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.let import let
from tablescrub.operators.prefilter import maybe_in
from tablescrub.scratch import Scratch

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Shingle sets that are 0.8 alike differ in 10 of 64 bits on average, with a deviation of 3.
MAX_BITS = 20
_BLOCKS, _BLOCK_BITS = 8, 8


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash of every ``size`` successive words; of all words, if fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.when(F.size(words) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size))))


def fingerprint_of(shingles: Column) -> Column:
    """SimHash of shingles, repeats included: a bit is set if more than half
    of them have it. One short expression for all bits keeps plans small."""

    def put(found: Column, bit: Column) -> Column:
        having = F.size(F.filter(shingles, lambda s: F.getbit(s, bit) == 1))
        return F.when(2 * having > F.size(shingles), found.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))).otherwise(found)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), put)


def _fingerprints(df: DataFrame, key: str) -> DataFrame:
    """``(key, __size, __total, __print)``: how many shingles the words of each
    row have, and their SimHash."""
    told = let(let(F.col("__words"), shingles_of), lambda s: F.struct(F.size(s).cast("long").alias("total"), fingerprint_of(s).alias("print")))
    return df.select(key, "__size", told.alias("__told")).select(key, "__size", F.col("__told.total").alias("__total"), F.col("__told.print").alias("__print"))


def _block_values(near: int) -> Column:
    """``(block, value)`` for every value within ``near`` bits of each block."""
    last = (1 << _BLOCK_BITS) - 1
    flips = F.filter(F.sequence(F.lit(0), F.lit(last)), lambda flip: F.bit_count(flip) <= near)

    def values(block: Column) -> Column:
        own = F.call_function("shiftright", F.col("__print"), block * _BLOCK_BITS).bitwiseAND(F.lit(last))
        return F.transform(flips, lambda flip: F.struct(block.alias("__block"), own.bitwiseXOR(flip).alias("__value")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(_BLOCKS - 1)), values))


def _weighted(df: DataFrame, key: str, words: str) -> DataFrame:
    shingles = df.select(key, F.explode(let(F.col(words), shingles_of)).alias("__s"))
    return shingles.groupBy(key, "__s").agg(F.count(F.lit(1)).alias("__n"))


def find_passages(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, item_id, start, similarity)``: the documents holding a
    passage at least ``MIN_SIMILARITY`` like a benchmark item, with the first
    word of the passage most like it.

    ``benchmark`` has ``item_id`` and ``text``. Items and documents without a
    word match nothing. An item of fewer than five words is one shingle, and
    is found where a document has exactly these words in a row. Documents that
    share an id are reported once, and those without an id under a null id.
    Rows that repeat an item change nothing; different texts under one item id,
    or without one, are compared each by itself.
    """
    scratch = Scratch(df.sparkSession)
    named = scratch.keep(
        benchmark.select("item_id", words_of(F.col("text")).alias("__words"))
        .where(F.size("__words") > 0)
        .withColumn("__item", F.xxhash64("__words"))
    )
    items = scratch.keep(
        named.select("__item", "__words")
        .dropDuplicates(["__item"])
        .withColumn("__size", F.size("__words"))
        .withColumn("__short", F.least("__size", F.lit(SHINGLE_WORDS)))
    )
    lengths = [r[0] for r in items.select("__short").distinct().collect()]
    parts = df.select(F.struct(F.col(id_col).alias("id")).alias("__doc"), F.col(text_col).alias("__text"))
    if not lengths:
        return df.select(id_col, F.lit(None).cast(benchmark.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("start"), F.lit(0.0).alias("similarity")).limit(0)

    def placed(words: Column) -> Column:
        return F.array(*[F.struct(F.lit(n).alias("short"), F.size(words).alias("count"), shingles_of(words, n).alias("shingles")) for n in lengths])

    told = items.select("__size", "__short", F.posexplode(let(F.col("__words"), shingles_of)).alias("__at", "__s")).distinct()
    spread = parts.select("__doc", F.explode(let(words_of(F.col("__text")), placed)).alias("p")).select(
        "__doc", F.col("p.short").alias("__short"), F.col("p.count").alias("__count"), F.posexplode("p.shingles").alias("__pos", "__s")
    )
    last = F.greatest(F.col("__count") - F.col("__size"), F.lit(0))
    windows = scratch.keep(
        spread.join(told, ["__short", "__s"])
        .select("__doc", "__size", F.greatest(F.least(F.col("__pos") - F.col("__at"), last), F.lit(0)).alias("__start"))
        .distinct()
    )
    # A struct is never null, so documents without an id are kept too.
    near = maybe_in(parts, F.col("__doc"), windows, F.col("__doc")).select("__doc", words_of(F.col("__text")).alias("__all"))
    cut = near.join(windows, "__doc").select("__doc", "__size", "__start", F.slice("__all", F.col("__start") + 1, F.col("__size")).alias("__words"))
    cut = scratch.keep(cut.where(F.size("__words") > 0).withColumn("__window", F.xxhash64("__words", "__size")))

    # Equal passages are compared once, however many documents hold them.
    different = cut.dropDuplicates(["__window"]).select("__window", "__size", "__words")
    window_weights = scratch.keep(_weighted(different, "__window", "__words"))
    item_weights = scratch.keep(_weighted(items, "__item", "__words"))
    found = _fingerprints(different, "__window")
    known = _fingerprints(items, "__item")
    probes = known.select("__item", "__size", F.col("__print").alias("__item_print"), F.col("__total").alias("__item_total"), F.inline(_block_values(MAX_BITS // _BLOCKS)))
    blocks = found.select("__window", "__size", "__print", "__total", F.inline(_block_values(0)))
    pairs = (
        blocks.join(probes, ["__size", "__block", "__value"])
        .where(F.bit_count(F.col("__print").bitwiseXOR(F.col("__item_print"))) <= MAX_BITS)
        .select("__window", "__item", "__total", "__item_total")
        .distinct()
    )
    shared = (
        pairs.join(window_weights, "__window")
        .join(item_weights.select("__item", "__s", F.col("__n").alias("__m")), ["__item", "__s"])
        .groupBy("__window", "__item", "__total", "__item_total")
        .agg(F.sum(F.least("__n", "__m")).alias("__both"))
    )
    alike = F.col("__both") / (F.col("__total") + F.col("__item_total") - F.col("__both"))
    verified = shared.withColumn("similarity", alike).where(F.col("similarity") >= MIN_SIMILARITY)
    best = F.max(F.struct(F.col("similarity"), (-F.col("__start")).alias("start"))).alias("__best")
    return (
        cut.select("__doc", "__start", "__window")
        .join(verified, "__window")
        .join(named.select("__item", "item_id").distinct(), "__item")
        .groupBy("__doc", "item_id")
        .agg(best)
        .select(F.col("__doc.id").alias(id_col), "item_id", (-F.col("__best.start")).alias("start"), F.col("__best.similarity").alias("similarity"))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
