"""Jobs over every dataset in the spec table, and the CSV exchange format."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescrub.jobs import common
from tablescrub.plans import clean_sql as csql
from tablescrub.jobs.profiling import _existing, union_all
from tablescrub.plans.batch import OUTCOME_SCHEMA, clean_many, clean_many_resumable, run_concurrently
from tablescrub.plans.clean import clean_table
from tablescrub.session import output_dir
from tablescrub.sources.csv import read_csv, write_csv
from tablescrub.spec import BOROUGH


def dataset_scan_by_id(spark: SparkSession, data_dir: str, dataset_id: str = common.INSPECTIONS) -> DataFrame:
    """A dataset's rows, found through its spec id; an unknown id or a
    missing table is an error naming the id."""
    return common.load_dataset(spark, data_dir, dataset_id).raw


def clean_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every dataset listed in the specs in one run, write each cleaned
    table (a rerun replaces them), and report counts, skipped date columns
    and failures per dataset."""
    out = clean_many(spark, common.catalog(spark, data_dir), common.specs(spark, data_dir), output_dir(spark, "clean_all"))
    return out.select(*OUTCOME_SCHEMA.fieldNames())


def _run_id(data_dir: str) -> str:
    return hashlib.sha1(data_dir.encode()).hexdigest()[:12]


def clean_all_datasets_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean-all run in its restartable form: finished datasets are not
    cleaned again, interrupted ones are redone from scratch, and each output
    is written exactly once. The run folder is named after the input folder,
    so runs over different inputs never mix."""
    run_dir = output_dir(spark, f"clean_all_resumable/{_run_id(data_dir)}")
    records = clean_many_resumable(spark, common.catalog(spark, data_dir), common.specs(spark, data_dir), run_dir)
    return records.select(*OUTCOME_SCHEMA.fieldNames())


def cross_dataset_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records per cleaned borough for every borough column of every
    dataset, plus an ``ALL`` row per borough summing all of them."""
    schema = T.StructType(
        [
            T.StructField("dataset_id", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("borough", T.StringType()),
            T.StructField("records", T.LongType()),
        ]
    )
    frames = []
    existing = list(_existing(spark, data_dir))
    results = run_concurrently(lambda pair: clean_table(pair[1], pair[0]), existing)
    for (s, _), result in zip(existing, results):
        for c, k in result.categories.items():
            if k != BOROUGH:
                continue
            frames.append(
                result.df.groupBy(F.col("`" + c.replace("`", "``") + "`").alias("borough"))
                .agg(F.count(F.lit(1)).alias("records"))
                .select(F.lit(s.dataset_id).alias("dataset_id"), F.lit(c).alias("column_name"), "borough", "records")
            )
    per_column = union_all(frames, schema, spark)
    total = per_column.groupBy("borough").agg(F.sum("records").alias("records")).select(
        F.lit("ALL").alias("dataset_id"), F.lit("ALL").alias("column_name"), "borough", F.col("records").cast("bigint")
    )
    return per_column.unionByName(total)


def csv_roundtrip_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job postings written as CSV parts with headers and read back with
    their schema; spaces, empty strings, nulls, quotes, tabs and newlines
    survive."""
    postings = common.catalog(spark, data_dir).read("job_postings")
    path = output_dir(spark, "csv/job_postings")
    write_csv(postings, path, mode="overwrite")
    return read_csv(spark, path, schema=postings.schema)


# Reference SQL (DuckDB) of what the dataset-wide jobs return.
DATASET_SCAN_BY_ID_SQL = "SELECT * FROM inspections"
CSV_ROUNDTRIP_JOB_POSTINGS_SQL = "SELECT * FROM job_postings"
_CLEANED = (
    ("insp-9q3d", "inspections", csql.clean_table_sql("inspections", csql.INSPECTIONS_COLUMNS, csql.INSPECTIONS_DATES)),
    ("jbps-4m9x", "job_postings", csql.clean_table_sql(
        "job_postings", csql.JOB_POSTINGS_COLUMNS, csql.JOB_POSTINGS_DATES, csql.JOB_POSTINGS_OVERRIDES)),
    ("npor-5t1c", "nonprofits", csql.clean_table_sql("nonprofits", csql.NONPROFITS_COLUMNS, overrides=csql.NONPROFITS_OVERRIDES)),
    ("pyrl-7k2a", "payroll", csql.clean_table_sql("payroll", csql.PAYROLL_COLUMNS, csql.PAYROLL_DATES)),
    ("svrq-2b8n", "service_requests", csql.clean_table_sql(
        "service_requests", csql.SERVICE_REQUESTS_COLUMNS, csql.SERVICE_REQUESTS_DATES)),
    ("vcon-8h6w", "vendor_contracts", csql.clean_table_sql(
        "vendor_contracts", csql.VENDOR_CONTRACTS_COLUMNS, csql.VENDOR_CONTRACTS_DATES)),
)
CLEAN_ALL_DATASETS_SQL = (
    " UNION ALL ".join(
        f"SELECT '{d}' AS dataset_id, '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows_in, "
        f"CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS rows_out, 'ok' AS status, "
        "CAST([] AS VARCHAR[]) AS skipped_date_columns"
        for d, t, sql in _CLEANED
    )
    + " UNION ALL SELECT 'trees-3z7y', 'street_trees', NULL, NULL, 'failed', CAST([] AS VARCHAR[])"
)
CLEAN_ALL_DATASETS_RESUME_SQL = CLEAN_ALL_DATASETS_SQL
_BOROUGH_OF = {"inspections": "BOROUGH", "nonprofits": "Borough", "payroll": "work_location_borough", "service_requests": "Borough"}
_PER_COLUMN = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset_id, '{_BOROUGH_OF[t]}' AS column_name, {_BOROUGH_OF[t]} AS borough, "
    f"CAST(count(*) AS BIGINT) AS records FROM ({sql}) GROUP BY 3"
    for d, t, sql in _CLEANED
    if t in _BOROUGH_OF
)
CROSS_DATASET_BOROUGH_COUNTS_SQL = (
    f"WITH p AS ({_PER_COLUMN}) SELECT * FROM p UNION ALL "
    "SELECT 'ALL', 'ALL', borough, CAST(sum(records) AS BIGINT) FROM p GROUP BY borough"
)
