"""Cleaning a whole folder of CSV exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.operators.rules import qcol
from tablescrub.plans.batch import FAILED, OK, run_concurrently
from tablescrub.plans.clean import clean_table
from tablescrub.sources.csv import read_csv, write_csv
from tablescrub.sources.folders import matching
from tablescrub.sources.tables import READ_ERRORS
from tablescrub.spec import DatasetSpec

OUTCOMES = "dataset_id string, rows_in long, rows_out long, filled_cells long, status string, error string"


def _clean_export(spark: SparkSession, spec: DatasetSpec, export: str, path: str) -> tuple[int, int, int]:
    """Rows in, rows out and filled cells of one cleaned export."""
    if not matching(spark, export):
        raise FileNotFoundError(f"no export at {export}")
    raw = read_csv(spark, export)
    known = {c.lower() for c in raw.columns}
    declared = [*spec.date_columns, *spec.overrides]
    if not known or declared and not any(c.lower() in known for c in declared):
        raise ValueError(f"{export} has no header line")
    cleaned = clean_table(raw, spec).df
    write_csv(cleaned, path, mode="overwrite")
    filled = [F.count(qcol(c)) for c in cleaned.columns]
    rows, *cells = read_csv(spark, path, schema=cleaned.schema).agg(F.count(F.lit(1)), *filled).first()
    return raw.count(), rows, sum(cells)


def clean_csv_folder(spark: SparkSession, specs: Iterable[DatasetSpec], export_dir: str, out_dir: str) -> DataFrame:
    """Clean every dataset's export ``<export_dir>/<dataset_id>.csv`` into
    ``<out_dir>/<dataset_id>``, as CSV with a header, replacing earlier output.

    One outcome row per dataset. An export that is missing, has no header or
    can't be read fails alone, and its row says why. All columns are read as
    text, so an export needs no schema.
    """

    def one(spec: DatasetSpec) -> tuple:
        try:
            counts = _clean_export(spark, spec, f"{export_dir}/{spec.dataset_id}.csv", f"{out_dir}/{spec.dataset_id}")
            return (spec.dataset_id, *counts, OK, None)
        except (*READ_ERRORS, ValueError) as error:
            return (spec.dataset_id, None, None, None, FAILED, str(error).split("\n")[0] or type(error).__name__)

    return spark.createDataFrame(run_concurrently(one, list(specs)), OUTCOMES)
