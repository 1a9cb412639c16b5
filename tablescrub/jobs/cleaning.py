"""Whole-table cleaning jobs for each city dataset.

Each job reads its table through its dataset spec, classifies the columns by
name, checks every date column's parse rate on the whole raw input, applies
the rules in one narrow stage, writes the cleaned table (replacing an earlier
run) and returns it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescrub.jobs import common
from tablescrub.plans import clean_sql as csql
from tablescrub.operators.rules import V1, V2, DateOptions, RuleSet
from tablescrub.plans.clean import clean_table, plan_rules, quarantine_rows, write_cleaned
from tablescrub.session import output_dir
from tablescrub.sources.csv import read_csv
from tablescrub.sources.folders import matching
from tablescrub.spec import DatasetSpec, find_spec


def clean_and_write(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str,
    name: str,
    rules: RuleSet = V2,
    date_options: DateOptions = DateOptions(),
) -> DataFrame:
    ds, result = common.clean_dataset(spark, data_dir, dataset_id, rules, date_options)
    path = output_dir(spark, name)
    write_cleaned(result.plan, ds.raw, path)
    return spark.read.parquet(path)


def clean_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll cleaned with the improved rules: start dates, work boroughs,
    salaries and hours, and titles."""
    return clean_and_write(spark, data_dir, common.PAYROLL, "cleaned/payroll")


def clean_job_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job postings cleaned with the improved rules; salary frequency and
    shift text are left alone by the spec's overrides."""
    return clean_and_write(spark, data_dir, common.JOB_POSTINGS, "cleaned/job_postings")


def clean_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service requests cleaned with the improved rules; a missing date (an
    open request's close date) keeps its row."""
    return clean_and_write(spark, data_dir, common.SERVICE_REQUESTS, "cleaned/service_requests")


def clean_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pest-control inspections cleaned with the improved rules."""
    return clean_and_write(spark, data_dir, common.INSPECTIONS, "cleaned/inspections")


def clean_nonprofits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonprofit listings cleaned; the spec keeps CorporateStatus as text."""
    return clean_and_write(spark, data_dir, common.NONPROFITS, "cleaned/nonprofits")


def clean_vendor_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor contracts cleaned; a null or text hourly rate drops the contract."""
    return clean_and_write(spark, data_dir, common.VENDOR_CONTRACTS, "cleaned/vendor_contracts")


def payroll_clean_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll cleaned with the first rule set (titles keep their case), to
    compare with the improved rules."""
    return clean_and_write(spark, data_dir, common.PAYROLL, "cleaned_v1/payroll", rules=V1)


def clean_payroll_drop_null_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll cleaned with the literal date rule: a missing start date drops
    the row too."""
    return clean_and_write(
        spark, data_dir, common.PAYROLL, "cleaned_drop_null_dates/payroll", date_options=DateOptions(on_null="drop")
    )


def clean_payroll_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payroll, write the kept rows, and write every rejected row with
    the sorted names of the columns that rejected it to a quarantine table;
    the quarantine table is returned. Kept and quarantined rows partition the
    input."""
    ds = common.load_dataset(spark, data_dir, common.PAYROLL)
    plan = plan_rules(ds.raw, ds.spec)
    write_cleaned(plan, ds.raw, output_dir(spark, "quarantine/payroll/kept"))
    path = output_dir(spark, "quarantine/payroll/rejected")
    quarantine_rows(ds.raw, plan).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def contract_dates_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned vendor contracts split in two: those ending before they start
    go to quarantine (returned, with the gap in days), the rest are written as
    valid contracts."""
    cleaned = clean_and_write(spark, data_dir, common.VENDOR_CONTRACTS, "contracts/cleaned")
    inverted = (
        F.col("contract_start").isNotNull()
        & F.col("contract_end").isNotNull()
        & (F.col("contract_end") < F.col("contract_start"))
    )
    cleaned.filter(~inverted).write.mode("overwrite").parquet(output_dir(spark, "contracts/valid"))
    bad = cleaned.filter(inverted).withColumn("days", F.datediff("contract_start", "contract_end"))
    path = output_dir(spark, "contracts/quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clean_csv_export(
    spark: SparkSession, specs: Iterable[DatasetSpec], export_dir: str, dataset_id: str, schema: T.StructType, path: str
) -> DataFrame:
    """Clean the CSV export ``<export_dir>/<dataset_id>.csv`` and write the
    kept rows to ``path`` as CSV with a header, replacing an earlier run; the
    written rows are returned. An id without a spec or an export is an error
    that names it."""
    spec = find_spec(specs, dataset_id)
    export = f"{export_dir}/{dataset_id}.csv"
    if not matching(spark, export):
        raise FileNotFoundError(f"dataset {dataset_id!r}: no CSV export at {export}")
    raw = read_csv(spark, export, schema=schema)
    result = clean_table(raw, spec)
    write_cleaned(result.plan, raw, path, fmt="csv")
    return read_csv(spark, path, schema=result.df.schema)


# Reference SQL (DuckDB) of what the cleaning jobs return.
CLEAN_PAYROLL_SQL = csql.clean_table_sql("payroll", csql.PAYROLL_COLUMNS, csql.PAYROLL_DATES)
CLEAN_JOB_POSTINGS_SQL = csql.clean_table_sql(
    "job_postings", csql.JOB_POSTINGS_COLUMNS, csql.JOB_POSTINGS_DATES, csql.JOB_POSTINGS_OVERRIDES
)
CLEAN_SERVICE_REQUESTS_SQL = csql.clean_table_sql(
    "service_requests", csql.SERVICE_REQUESTS_COLUMNS, csql.SERVICE_REQUESTS_DATES
)
CLEAN_INSPECTIONS_SQL = csql.clean_table_sql("inspections", csql.INSPECTIONS_COLUMNS, csql.INSPECTIONS_DATES)
CLEAN_NONPROFITS_SQL = csql.clean_table_sql(
    "nonprofits", csql.NONPROFITS_COLUMNS, overrides=csql.NONPROFITS_OVERRIDES
)
CLEAN_VENDOR_CONTRACTS_SQL = csql.clean_table_sql(
    "vendor_contracts", csql.VENDOR_CONTRACTS_COLUMNS, csql.VENDOR_CONTRACTS_DATES
)
PAYROLL_CLEAN_V1_SQL = csql.clean_table_sql("payroll", csql.PAYROLL_COLUMNS, csql.PAYROLL_DATES, title="v1")
CLEAN_PAYROLL_DROP_NULL_DATES_SQL = csql.clean_table_sql(
    "payroll", csql.PAYROLL_COLUMNS, csql.PAYROLL_DATES, on_null="drop"
)
CONTRACT_DATES_QUARANTINE_SQL = (
    f"SELECT *, CAST(contract_start - contract_end AS INTEGER) AS days FROM ({CLEAN_VENDOR_CONTRACTS_SQL}) "
    "WHERE contract_start IS NOT NULL AND contract_end IS NOT NULL AND contract_end < contract_start"
)
