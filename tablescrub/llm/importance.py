"""Choosing documents by importance resampling with hashed n-grams.

Two bags of hashed words and word pairs are counted, one over the documents of
the wanted kind and one over all (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). The log-ratio of a document's
probability under them is its importance weight. Adding Gumbel noise and
taking the top k draws k documents without replacement in proportion to the
weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.operators.prefilter import maybe_in
from tablescrub.scratch import Scratch

BUCKETS = 10_000


def hashed_counts(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """The buckets that a text's words and word pairs fall in, repeats included."""
    words = text.lower().encode("utf-8", "replace").split() if text else []
    if not words:
        return np.zeros(0, np.int64)
    ones = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    pairs = (ones[:-1] * 0x9E3779B1 + ones[1:]) & 0x7FFFFFFF
    return np.concatenate([ones % buckets, pairs % buckets])


def bucket_totals(df: DataFrame, text_col: str, buckets: int = BUCKETS) -> np.ndarray:
    """Totals per bucket over all rows. Each task sends one number per bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets)
        for batch in batches:
            for text in batch[text_col]:
                totals += np.bincount(hashed_counts(text, buckets), minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": totals})

    totals = np.zeros(buckets)
    for bucket, n in df.select(text_col).mapInPandas(count, "bucket int, n double").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def _cut(keys: DataFrame, name: str, k: int) -> tuple[int, int]:
    """The k-th largest value of a column of longs, and how many rows with this
    value belong to the k largest. Found by counting 16 bits at a time; the
    driver sees at most 65,536 counts a step."""
    prefix, wanted = None, k
    for shift in (48, 32, 16, 0):
        digit = F.shiftright(name, shift)
        rows = keys if prefix is None else keys.where(F.shiftright(name, shift + 16) == prefix)
        counts = sorted(rows.groupBy(digit.alias("digit")).count().collect(), reverse=True)
        for value, n in counts:
            if wanted <= n:
                prefix = value
                break
            wanted -= n
    return prefix, wanted


def resample(df: DataFrame, wanted: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``(id_col, log_weight)`` of a weighted draw of ``share`` of the rows.

    ``wanted`` lists the ids of documents of the wanted kind. Null and empty
    texts have weight one, a log-weight of 0. The noise comes from a hash of id and
    text, so the draw does not depend on how files are split; rows that repeat
    both are drawn together, except that at the end only as many of them are
    taken as are still wanted.
    """
    marks = wanted.select(id_col).distinct()
    texts = df.select(id_col, text_col)
    # Only texts whose ids are likely wanted are shuffled to join them.
    target = bucket_totals(maybe_in(texts, F.col(id_col), marks, F.col(id_col)).join(marks, id_col), text_col, buckets)
    every = bucket_totals(texts, text_col, buckets)
    ratio = np.log((target + 1) / (target.sum() + buckets)) - np.log((every + 1) / (every.sum() + buckets))

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(ratio[hashed_counts(t, buckets)].sum()) for t in texts], dtype="float64")

    scratch = Scratch(df.sparkSession)
    weighed = scratch.keep(df.select(id_col, weigh(F.col(text_col)).alias("log_weight"), F.xxhash64(id_col, text_col).alias("__row")))
    uniform = (F.pmod(F.xxhash64("__row"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_weight") - F.log(-F.log(uniform))
    # Whole billionths keep the order of the keys and can be counted by digits.
    keyed = weighed.withColumn("__key", F.round(noisy * 1e9).cast("long"))
    k = round(weighed.count() * share)
    if k < 1:
        return weighed.select(id_col, "log_weight").limit(0)
    least, still = _cut(keyed, "__key", k)
    drawn = keyed.where(F.col("__key") > least).unionByName(keyed.where(F.col("__key") == least).limit(still))
    return drawn.select(id_col, "log_weight")


def choose_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of documents like those labelled as of good quality, as large a
    share of all as these are of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality is not null")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return resample(documents, labels.where("quality = 1"), share)
