"""Structured Streaming jobs for service requests arriving as files.

Every job reads a landing folder of Parquet files as a stream and writes with
a checkpoint folder, so a stopped job restarts from its saved progress:
the file sink's commit log makes appends exactly-once, and stateful
operators (de-duplication, running counts) keep their state in the
checkpoint.

The date check of the batch cleaner needs the whole input, which a stream
never has, so streamed rows are cleaned with every declared date column
always on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablescrub.operators.rules import V2, DateOptions, RuleSet
from tablescrub.plans.clean import evaluate, plan_rules
from tablescrub.spec import DatasetSpec

KEY = "RequestId"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads, writes and keeps its progress."""

    source: str
    sink: str
    checkpoint: str


# Input bytes per micro-batch: large enough that the stateful operators'
# fixed cost per batch is small, small enough that a backlog is worked off
# in bounded steps.
BYTES_PER_BATCH = 1 << 30

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def read_landing(
    spark: SparkSession, source: str, schema: T.StructType, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """The landing folder as a stream, oldest files first, taking about
    ``bytes_per_batch`` of files per micro-batch (at least one file)."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch).parquet(source)


def clean_stream(stream: DataFrame, spec: DatasetSpec, rules: RuleSet = V2) -> DataFrame:
    """The batch cleaning rules applied row by row to a stream (no date check)."""
    plan = plan_rules(stream, spec, rules, DateOptions(min_parse_rate=None))
    ev = evaluate(stream, plan)
    return ev.frame.where(ev.keep_all()).select(*ev.cleaned_columns())


def drop_repeated_sends(stream: DataFrame) -> DataFrame:
    """Drop repeated sends of a request, however late they or their file
    arrive. The state holds every request id seen, in the RocksDB state store
    (see :func:`use_disk_state`), as any time limit would lose the rows of a
    file that is loaded late."""
    return stream.dropDuplicates([KEY])


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of streams on disk rather than in memory, unless the
    session names a state store itself."""
    if "HDFSBackedStateStoreProvider" in spark.conf.get(STATE_STORE_CONF, "HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_clean_stream(
    spark: SparkSession,
    paths: StreamPaths,
    schema: T.StructType,
    spec: DatasetSpec,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Clean everything that has arrived and append it to the cleaned table."""
    cleaned = clean_stream(read_landing(spark, paths.source, schema, bytes_per_batch), spec)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint)
    return _run(writer.outputMode("append").trigger(availableNow=True).start(paths.sink))


def run_dedup_stream(
    spark: SparkSession,
    paths: StreamPaths,
    schema: T.StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Append each request once to the de-duplicated table."""
    use_disk_state(spark)
    unique = drop_repeated_sends(read_landing(spark, paths.source, schema, bytes_per_batch))
    writer = unique.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint)
    return _run(writer.outputMode("append").trigger(availableNow=True).start(paths.sink))


def daily_counts(cleaned: DataFrame) -> DataFrame:
    """Running count of distinct requests per creation day and borough.

    The groups are keyed by creation day, not arrival, so a request arriving
    months late still updates its day; the state is one counter per (day,
    borough), which grows with the calendar rather than with the data.
    """
    unique = drop_repeated_sends(cleaned).where(F.col("CreatedDate").isNotNull())
    return unique.groupBy(F.col("CreatedDate").alias("created_date"), "Borough").agg(
        F.count(F.lit(1)).alias("requests")
    )


def run_daily_counts(
    spark: SparkSession,
    paths: StreamPaths,
    schema: T.StructType,
    spec: DatasetSpec,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Update the daily counts table with everything that has arrived. Each
    micro-batch replaces the table with the complete, updated counts."""
    use_disk_state(spark)
    counts = daily_counts(clean_stream(read_landing(spark, paths.source, schema, bytes_per_batch), spec))
    sink = paths.sink

    def replace_table(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", paths.checkpoint)
    return _run(writer.foreachBatch(replace_table).trigger(availableNow=True).start())
