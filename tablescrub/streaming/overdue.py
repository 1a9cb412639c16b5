"""Reporting requests that stay open too long, while their messages stream in.

A request is opened by one message and may be done by another. Messages may
arrive late, in any order, and again as copies with the same date. Time is what the messages say: the clock
is the latest date of any of them. Spark's stream state holds the dates of
every request. After each micro-batch two kinds of requests can change: those
that got a message, and those whose time ran out as the clock moved on. The
latter are found in a table of requests laid out by the month they are due, so
only the months that the clock has passed are read.

Every table is appended to by micro-batch, in a folder named after the batch.
A batch that is repeated after a stop replaces its own folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.sources.folders import matching
from tablescrub.streaming.service_requests import BYTES_PER_BATCH, StreamPaths, _run, read_landing, use_disk_state

ALLOWED_DAYS = 30
MESSAGES = "RequestId bigint, ComplaintType string, Borough string, event string, event_date date"
_REQUEST = "RequestId bigint, ComplaintType string, Borough string, due_date date, done_date date"
_REPORT = f"{_REQUEST}, overdue boolean"
_FIELDS = ("RequestId", "ComplaintType", "Borough", "due_date", "done_date")


def request_dates(messages: DataFrame, allowed_days: int = ALLOWED_DAYS) -> DataFrame:
    """One row per request with its due date, the date it was done and its
    latest message. Minima and maxima only, so order and repeats don't matter."""
    opened, done = F.col("event") == "opened", F.col("event") == "done"
    return messages.groupBy("RequestId").agg(
        F.max("ComplaintType").alias("ComplaintType"),
        F.max("Borough").alias("Borough"),
        F.date_add(F.min(F.when(opened, F.col("event_date"))), allowed_days).alias("due_date"),
        F.min(F.when(done, F.col("event_date"))).alias("done_date"),
        F.max("event_date").alias("last_date"),
    )


def _month(day: Column) -> Column:
    return F.year(day) * 100 + F.month(day)


def _status(clock: dt.date | None) -> Column:
    """True: overdue and open. False: done, but too late, so the report is
    withdrawn. Null: nothing to report (any more)."""
    late = (F.col("due_date") < F.lit(clock)) & (F.col("done_date").isNull() | (F.col("done_date") > F.col("due_date")))
    return F.when(late, F.col("done_date").isNull())


def _batches(spark: SparkSession, folder: str, before: int | None = None) -> list[str]:
    """The complete batch folders, without those from batch ``before`` on."""
    found = [p.rsplit("/", 1)[0] for p in matching(spark, f"{folder}/batch=*/_SUCCESS")]
    return [p for p in found if before is None or int(p.rsplit("=", 1)[1]) < before]


def _latest(rows: DataFrame) -> DataFrame:
    """The row of the latest batch for each request."""
    fields = [c for c in rows.columns if c not in ("RequestId", "batch")]
    best = rows.groupBy("RequestId").agg(F.max_by(F.struct(*fields), "batch").alias("__last"))
    return best.select("RequestId", "__last.*")


def _read(spark: SparkSession, folder: str, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch long").option("basePath", folder).parquet(*paths)


def _report_batch(sink: str, changed: DataFrame, batch: int) -> None:
    spark = changed.sparkSession
    requests, clocks, reports = f"{sink}/requests", f"{sink}/clocks", f"{sink}/reports"
    here = f"{requests}/batch={batch:012d}"
    changed.withColumn("due_month", F.coalesce(_month(F.col("due_date")), F.lit(0))).write.mode("overwrite").partitionBy("due_month").parquet(here)
    changed = spark.read.schema(changed.schema).parquet(here)

    earlier = _batches(spark, clocks, batch)
    before = _read(spark, clocks, earlier, "clock date").agg(F.max("clock")).first()[0] if earlier else None
    newest = changed.agg(F.max("last_date")).first()[0]
    clock = max((d for d in (before, newest) if d is not None), default=None)

    rows = changed.select(*_FIELDS)
    known = _batches(spark, requests, batch)
    if known and before is not None and clock > before:
        passed = F.col("due_date").between(F.lit(before), F.date_sub(F.lit(clock), 1))
        months = F.col("due_month").between(_month(F.lit(before)), _month(F.lit(clock)))
        waiting = _read(spark, requests, known, f"{_REQUEST}, due_month int").where(months & passed)
        ran_out = _latest(waiting.select(*_FIELDS, "batch"))
        rows = rows.unionByName(ran_out.join(changed.select("RequestId"), "RequestId", "left_anti"))
    rows.withColumn("overdue", _status(clock)).write.mode("overwrite").parquet(f"{reports}/batch={batch:012d}")
    # The clock is written last: a batch without one is not finished.
    spark.createDataFrame([(clock,)], "clock date").coalesce(1).write.mode("overwrite").parquet(f"{clocks}/batch={batch:012d}")


def run_overdue_reports(
    spark: SparkSession, paths: StreamPaths, allowed_days: int = ALLOWED_DAYS, bytes_per_batch: int = BYTES_PER_BATCH
) -> None:
    """Work through all messages (:data:`MESSAGES`) that have arrived in the
    landing folder, and report after each micro-batch what has changed."""
    use_disk_state(spark)
    schema = spark.createDataFrame([], MESSAGES).schema
    dates = request_dates(read_landing(spark, paths.source, schema, bytes_per_batch), allowed_days)
    writer = dates.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
    _run(writer.foreachBatch(lambda changed, batch: _report_batch(paths.sink, changed, batch)).trigger(availableNow=True).start())


def overdue_requests(spark: SparkSession, sink: str) -> DataFrame:
    """The reports as they stand: ``overdue`` is true for requests still open
    and false for those done after their due date."""
    folder = f"{sink}/reports"
    found = _batches(spark, folder)
    if not found:
        return spark.createDataFrame([], _REPORT)
    return _latest(_read(spark, folder, found, _REPORT)).where(F.col("overdue").isNotNull())
