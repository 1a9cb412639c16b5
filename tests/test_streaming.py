"""Streaming jobs stopped and restarted from their checkpoints lose and
repeat nothing."""

import datetime as dt

from pyspark.sql import functions as F

from tablescrub.spec import DatasetSpec
from tablescrub.streaming import service_requests as sr

SCHEMA = "RequestId bigint, CreatedDate string, Borough string, LoadedAt timestamp_ntz"
SPEC = DatasetSpec("s", "service_requests", date_columns=("CreatedDate",))


def _batches():
    t = dt.datetime(2022, 1, 1)
    first = [
        (1, "01/01/2022 10:00:00 AM", "queens", t),
        (1, "01/01/2022 10:00:00 AM", "queens", t),
        (2, "N/A", "BRONX", t + dt.timedelta(hours=1)),
        (3, "01/02/2022", "Albany", t + dt.timedelta(hours=2)),
    ]
    second = [
        (4, "06/01/2021", "BRONX", t + dt.timedelta(days=2)),
        (5, "01/01/2022", None, t + dt.timedelta(days=3)),
        (5, "01/01/2022", None, t + dt.timedelta(days=3)),
    ]
    return first, second


def _run(spark, scratch, runner):
    paths = sr.StreamPaths(scratch + "/landing", scratch + "/sink", scratch + "/ckpt")
    for rows in _batches():
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(paths.source)
        runner(paths)
    return spark.read.parquet(paths.sink)


def test_clean_stream_appends_each_row_once(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    out = _run(spark, scratch_dir, lambda p: sr.run_clean_stream(spark, p, schema, SPEC))
    assert sorted(r.RequestId for r in out.collect()) == [1, 1, 4, 5, 5]


def test_dedup_stream_keeps_one_row_per_request(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    out = _run(spark, scratch_dir, lambda p: sr.run_dedup_stream(spark, p, schema))
    assert sorted(r.RequestId for r in out.collect()) == [1, 2, 3, 4, 5]


def test_daily_counts_include_late_rows(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    out = _run(spark, scratch_dir, lambda p: sr.run_daily_counts(spark, p, schema, SPEC))
    got = {(r.created_date, r.Borough): r.requests for r in out.collect()}
    assert got == {
        (dt.date(2022, 1, 1), "QUEENS"): 1,
        (dt.date(2021, 6, 1), "BRONX"): 1,
        (dt.date(2022, 1, 1), "UNSPECIFIED"): 1,
    }
    assert out.where(F.col("requests") > 1).count() == 0


def test_small_batches_give_the_same_result(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    paths = sr.StreamPaths(scratch_dir + "/landing", scratch_dir + "/sink", scratch_dir + "/ckpt")
    for rows in _batches():
        for row in rows:
            spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(paths.source)
    # A one-byte bound still takes one file per micro-batch.
    query = sr.run_dedup_stream(spark, paths, schema, bytes_per_batch=1)
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 7
    out = spark.read.parquet(paths.sink)
    assert sorted(r.RequestId for r in out.collect()) == [1, 2, 3, 4, 5]


def test_files_loaded_out_of_order_lose_no_request(spark, scratch_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    paths = sr.StreamPaths(scratch_dir + "/landing", scratch_dir + "/sink", scratch_dir + "/ckpt")
    for key, day in ((1, 10), (2, 5), (3, 11), (2, 5)):
        row = (key, "01/01/2022", "BRONX", dt.datetime(2022, 1, day))
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(paths.source)
        sr.run_dedup_stream(spark, paths, schema)
    assert sorted(r.RequestId for r in spark.read.parquet(paths.sink).collect()) == [1, 2, 3]
