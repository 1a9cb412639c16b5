"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of ``documents``. :func:`run` writes what a stage
returns and reads it back for the next, so a lost executor never reaches
further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.llm.decontaminate import find_passages
from tablescrub.llm.lines import drop_repeated_lines
from tablescrub.llm.packing import pack_texts
from tablescrub.llm.simhash import near_duplicates
from tablescrub.llm.toxicity import fit_toxicity, labelled_rows, score_toxicity
from tablescrub.scratch import Scratch


_ROW = "__row"


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every document, also for those that
    have no id: the id with a hash of the text."""
    return docs.withColumn(_ROW, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored as toxic, by a model learnt from ``labels``."""
    model = fit_toxicity(labelled_rows(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return score_toxicity(docs, model).where(F.col("predicted") == 0).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut every repeated line but its first place out of the texts. No
    document is dropped; one made of repeats only is left with an empty text."""
    return drop_repeated_lines(_named(docs), _ROW).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id. Rows that repeat an id and a text are one document."""
    named = _named(docs)
    groups = near_duplicates(named, _ROW, shingle_words=3, max_distance=3)
    kept = groups.where(F.col(_ROW) == F.col("component_id")).select(_ROW).distinct()
    return named.join(kept, _ROW, "left_semi").dropDuplicates([_ROW]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    named = _named(docs)
    found = find_passages(named, spark.read.parquet(f"{data_dir}/benchmark.parquet"), _ROW)
    return named.join(found.select(_ROW).distinct(), _ROW, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
