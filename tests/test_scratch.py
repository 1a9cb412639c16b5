"""Intermediate tables leave no shuffle files behind."""

import time

from pyspark.sql import functions as F

from tablescrub.scratch import Scratch


def test_shuffle_files_go_once_a_table_is_written(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {path for path in files.mkString("\n").split("\n") if "shuffle_" in path}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = shuffled(), spark.conf.get(setting)
    kept = Scratch(spark).keep(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 5
    while (left := shuffled() - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert kept.count() == 7 and spark.conf.get(setting) == value
