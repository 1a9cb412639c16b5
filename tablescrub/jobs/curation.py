"""Curated tables built from cleaned data: the current version of each job
posting, stable title spellings, and title groups."""

from __future__ import annotations

import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions import text
from tablescrub.jobs import common
from tablescrub.operators.merge import merge_latest
from tablescrub.operators.titles import canonical_titles, fixpoint
from tablescrub.session import output_dir
from tablescrub.sources.folders import matching

POSTING_KEYS = ("job_id", "posting_type")


def posting_version() -> tuple:
    """Latest posting_updated wins (a missing date is the oldest); ties go to
    the larger posting_id."""
    return (F.col("posting_updated").isNotNull(), F.col("posting_updated"), F.col("posting_id"))


def upsert_latest(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge ``batch`` into the current postings table at ``table_path`` and
    return the new table.

    Every merge writes a new version folder; the newest complete one is the
    table. A merge that stops half-way leaves the version before it current,
    and a version that cannot be read is an error, never an empty table.
    Earlier versions stay for those who still read them. One merge at a time.
    """
    versions = [p.rsplit("/", 1)[0] for p in matching(spark, f"{table_path}/version-*/_SUCCESS")]
    current = spark.read.parquet(versions[-1]) if versions else None
    path = f"{table_path}/version-{len(versions) + 1:08d}-{uuid4().hex}"
    merge_latest(current, batch, POSTING_KEYS, posting_version()).write.parquet(path)
    return spark.read.parquet(path)


def job_postings_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned job postings merged into the current-postings table, which
    keeps the latest version of each (job, posting type). Re-running merges
    the same postings again and changes nothing."""
    cleaned = common.clean_dataset(spark, data_dir, common.JOB_POSTINGS)[1].df
    run = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return upsert_latest(spark, cleaned, output_dir(spark, f"current/job_postings/{run}"))


def _raw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    cat_ = common.catalog(spark, data_dir)
    payroll = cat_.read("payroll").select(F.col("title_description").alias("raw_title"))
    postings = cat_.read("job_postings")
    return payroll.unionByName(postings.select(F.col("business_title").alias("raw_title"))).unionByName(
        postings.select(F.col("civil_service_title").alias("raw_title"))
    ).where(F.col("raw_title").isNotNull())


def title_clean_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw title with the result of applying the improved title
    rule until it stops changing, and how many rounds that took."""
    distinct = _raw_titles(spark, data_dir).distinct()
    fixed = fixpoint(text.title_v2, F.col("raw_title"))
    return distinct.select(
        "raw_title", fixed["value"].alias("fixed_title"), fixed["rounds"].cast("int").alias("rounds")
    )


def title_canonical_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw title spellings grouped into jobs that mean the same title, each
    group named by one canonical title (reviewer-approved when available)."""
    counts = _raw_titles(spark, data_dir).groupBy("raw_title").agg(F.count(F.lit(1)).alias("rows"))
    spellings = counts.withColumn("tidy_title", fixpoint(text.title_v2, F.col("raw_title"))["value"])
    approved = (
        common.catalog(spark, data_dir)
        .read("audit_judgments")
        .where(F.col("business_title").isNotNull())
        .groupBy(F.col("business_title").alias("approved_title"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    return canonical_titles(spellings, approved)
