"""Where jobs write their tables and checkpoints.

Output goes under ``spark.tablescrub.outputDir`` when it is set, otherwise
under the cluster's shared ``spark.checkpoint.dir``. Only a local-mode
session with neither set gets a fresh scratch folder of its own; on a cluster
that would be a machine-local path, so there it is an error instead.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tablescrub.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, setting one only where unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a shared folder before running on a cluster")
        configured = tempfile.mkdtemp(prefix="tablescrub-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for the output called ``name``."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
        if configured:
            base = configured.rstrip("/") + "/tablescrub-output"
        elif _is_local(spark):
            base = tempfile.mkdtemp(prefix="tablescrub-out-")
            spark.conf.set(OUTPUT_DIR_CONF, base)
        else:
            raise RuntimeError(f"set {OUTPUT_DIR_CONF} or {CHECKPOINT_DIR_CONF} to a shared folder")
    return base.rstrip("/") + "/" + name
