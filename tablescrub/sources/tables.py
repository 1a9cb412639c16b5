"""Named tables stored as Parquet under one folder (``<base>/<name>.parquet``).

Setting ``spark.tablescrub.scanPartitions`` spreads every scanned table
round-robin over that many tasks. Leave it unset for large inputs, which the
scan already splits; it helps when a table is one large row group (a single
task) and the cleaning that follows is CPU-bound.
"""

from __future__ import annotations

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


SCAN_PARTITIONS_CONF = "spark.tablescrub.scanPartitions"

# What a missing, corrupt or unreachable table raises, when planned or when run.
READ_ERRORS = (PySparkException, Py4JError, OSError)


class TableCatalog:
    """Resolves table names to Parquet folders under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as a DataFrame; a missing table raises ``AnalysisException``."""
        df = self.spark.read.parquet(self.path(name))
        spread = self.spark.conf.get(SCAN_PARTITIONS_CONF, None)
        return df.repartition(int(spread)) if spread else df

    def try_read(self, name: str) -> DataFrame | None:
        """The table, or None when it does not exist or cannot be read."""
        try:
            return self.read(name)
        except READ_ERRORS:
            return None

    def exists(self, name: str) -> bool:
        return self.try_read(name) is not None
