"""Intermediate tables in the shared checkpoint folder.

Writing a step once and reading it back cuts its lineage: a lost executor
costs a re-read, not a re-run. Unlike ``DataFrame.checkpoint`` the step runs
only once and keeps its columns apart, so later scans can prune them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablescrub.session import checkpoint_dir


_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = Lock()
_writing: dict[str, tuple[int, str]] = {}  # by application: writes under way, and the setting before them


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of what runs inside are deleted when it ends. Otherwise
    they stay until the driver happens to collect garbage."""
    app = spark.sparkContext.applicationId
    with _lock:
        count, before = _writing.get(app) or (0, spark.conf.get(_CLEANUP_CONF, "false"))
        _writing[app] = count + 1, before
        spark.conf.set(_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            count, before = _writing.pop(app)
            if count > 1:
                _writing[app] = count - 1, before
            else:
                spark.conf.set(_CLEANUP_CONF, before)


class Scratch:
    """Tables that one job writes for itself, and may drop again."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._base = f"{checkpoint_dir(spark)}/tables-{uuid4().hex}"
        self._paths: dict[int, str] = {}
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written to a new folder and read back from there."""
        path = f"{self._base}/{self._count:04d}"
        self._count += 1
        with _shuffles_removed(self._spark):
            df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete the files of a table that :meth:`keep` returned, once
        nothing reads it any more."""
        path = self._paths.pop(id(table))
        jvm, conf = self._spark._jvm, self._spark._jsc.hadoopConfiguration()
        jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf).delete(jvm.org.apache.hadoop.fs.Path(path), True)
