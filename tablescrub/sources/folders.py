"""Finding files and folders in any store that Spark can open."""

from __future__ import annotations

from pyspark.sql import SparkSession


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern, in name order. An unreachable
    store raises an error rather than looking empty."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])
