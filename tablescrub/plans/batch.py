"""Cleaning many tables of different schemas in one Spark session.

Each dataset is read through its spec, cleaned and written; rows in come
from the date check and rows out from the written files' footers. A
dataset that cannot be read or cleaned is recorded as failed and the run
goes on.

:func:`clean_many_resumable` makes the run restartable: each finished dataset
leaves a completion record next to the outputs, and a restart skips datasets
with a record. An interrupted dataset has no record, so it is cleaned again
with ``overwrite``, which replaces whatever partial output it left. A run that
finished is never continued: the next call starts a new one.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescrub.operators.rules import V2, DateOptions, RuleSet
from tablescrub.plans.clean import plan_rules, write_cleaned
from tablescrub.sources.folders import matching
from tablescrub.sources.tables import READ_ERRORS, TableCatalog
from tablescrub.spec import DatasetSpec

_LOG = logging.getLogger(__name__)

OK = "ok"
FAILED = "failed"
# Datasets cleaned at the same time; each is its own set of Spark jobs.
DEFAULT_PARALLEL = 4

T_in = TypeVar("T_in")
T_out = TypeVar("T_out")


def run_concurrently(fn: Callable[[T_in], T_out], items: Sequence[T_in], max_parallel: int = DEFAULT_PARALLEL) -> list[T_out]:
    """``fn`` over ``items`` from a few driver threads, results in input
    order. Spark runs jobs submitted from different threads side by side, so
    small and mid-sized tables share the cluster instead of queuing."""
    if max_parallel <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        return list(pool.map(fn, items))

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_in", T.LongType(), True),
        T.StructField("rows_out", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("skipped_date_columns", T.ArrayType(T.StringType()), True),
    ]
)

RECORD_SCHEMA = T.StructType(
    list(OUTCOME_SCHEMA.fields)
    + [
        T.StructField("attempt", T.StringType(), False),
        T.StructField("finished_at", T.TimestampType(), False),
        T.StructField("output", T.StringType(), True),
    ]
)


@dataclass
class Outcome:
    dataset_id: str
    table_name: str
    rows_in: int | None
    rows_out: int | None
    status: str
    skipped_date_columns: list[str] | None

    def as_tuple(self) -> tuple:
        return (self.dataset_id, self.table_name, self.rows_in, self.rows_out, self.status, self.skipped_date_columns)


def clean_one(
    catalog: TableCatalog,
    spec: DatasetSpec,
    path: str,
    rules: RuleSet = V2,
    date_options: DateOptions = DateOptions(),
) -> Outcome:
    """Clean one dataset and write it to ``path`` (replacing earlier output)."""
    try:
        raw = catalog.read(spec.table_name)
        plan = plan_rules(raw, spec, rules, date_options)
        counts = write_cleaned(plan, raw, path, mode="overwrite")
    except READ_ERRORS as error:
        _LOG.warning("dataset %s was not cleaned: %s", spec.dataset_id, error)
        return Outcome(spec.dataset_id, spec.table_name, None, None, FAILED, [])
    return Outcome(spec.dataset_id, spec.table_name, counts.rows_in, counts.rows_out, OK, sorted(plan.skipped_date_columns))


def clean_many(
    spark: SparkSession,
    catalog: TableCatalog,
    specs: Iterable[DatasetSpec],
    out_dir: str,
    rules: RuleSet = V2,
    date_options: DateOptions = DateOptions(),
    max_parallel: int = DEFAULT_PARALLEL,
) -> DataFrame:
    """Clean every dataset into ``out_dir/<dataset_id>``; one outcome row each."""
    outcomes = run_concurrently(
        lambda s: clean_one(catalog, s, f"{out_dir}/{s.dataset_id}", rules, date_options), list(specs), max_parallel
    )
    return spark.createDataFrame([o.as_tuple() for o in outcomes], OUTCOME_SCHEMA)


def _records(spark: SparkSession, done_dir: str) -> DataFrame:
    complete = [p.rsplit("/", 1)[0] for p in matching(spark, f"{done_dir}/*/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).json(complete)


def _unfinished_run(spark: SparkSession, base_dir: str) -> str:
    """The folder of the newest run if that was interrupted, else of a new run."""
    runs = matching(spark, f"{base_dir}/run-*")
    if runs and not matching(spark, f"{runs[-1]}/outcomes/_SUCCESS"):
        return runs[-1]
    return f"{base_dir}/run-{len(runs) + 1:08d}"


def finished_datasets(spark: SparkSession, done_dir: str) -> set[str]:
    """Ids of datasets whose completion record says they finished."""
    rows = _records(spark, done_dir).where(F.col("status") == OK).select("dataset_id").collect()
    return {r["dataset_id"] for r in rows}


def clean_many_resumable(
    spark: SparkSession,
    catalog: TableCatalog,
    specs: Iterable[DatasetSpec],
    base_dir: str,
    rules: RuleSet = V2,
    date_options: DateOptions = DateOptions(),
    max_parallel: int = DEFAULT_PARALLEL,
) -> DataFrame:
    """Like :func:`clean_many`, but safe to stop and restart.

    Each run has a folder of its own under ``base_dir``. In an interrupted
    run, finished datasets (with an ``ok`` completion record under ``_done``)
    are skipped. Any other dataset is cleaned into ``tables/<dataset_id>``
    with ``overwrite`` (discarding partial output of an interrupted attempt),
    and only then gets its record. Once every dataset has one, the run's
    ``outcomes`` are written, which ends it, and returned.
    """
    run_dir = _unfinished_run(spark, base_dir)
    done_dir = f"{run_dir}/_done"
    finished = finished_datasets(spark, done_dir)
    attempt = uuid.uuid4().hex

    def finish(s: DatasetSpec) -> None:
        path = f"{run_dir}/tables/{s.dataset_id}"
        o = clean_one(catalog, s, path, rules, date_options)
        record = o.as_tuple() + (attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), path)
        spark.createDataFrame([record], RECORD_SCHEMA).coalesce(1).write.mode("overwrite").json(
            f"{done_dir}/{s.dataset_id}"
        )

    run_concurrently(finish, [s for s in specs if s.dataset_id not in finished], max_parallel)
    _records(spark, done_dir).coalesce(1).write.mode("overwrite").json(f"{run_dir}/outcomes")
    return spark.read.schema(RECORD_SCHEMA).json(f"{run_dir}/outcomes")
