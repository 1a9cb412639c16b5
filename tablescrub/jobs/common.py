"""Shared steps of the named jobs: finding tables and specs, cleaning a
dataset by its spec, and writing results where the session says."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablescrub.operators.rules import V2, DateOptions, RuleSet
from tablescrub.plans.clean import CleanResult, clean_table
from tablescrub.session import output_dir
from tablescrub.sources.tables import TableCatalog
from tablescrub.spec import DatasetSpec, find_spec, load_specs

SPECS_TABLE = "dataset_specs"

# Spec ids of the city datasets this library ships jobs for.
PAYROLL = "pyrl-7k2a"
JOB_POSTINGS = "jbps-4m9x"
SERVICE_REQUESTS = "svrq-2b8n"
INSPECTIONS = "insp-9q3d"
NONPROFITS = "npor-5t1c"
VENDOR_CONTRACTS = "vcon-8h6w"

# The raw tables profiled by the catalogue-wide jobs.
RAW_TABLES = ("payroll", "job_postings", "service_requests", "inspections", "nonprofits", "vendor_contracts")


def catalog(spark: SparkSession, data_dir: str) -> TableCatalog:
    return TableCatalog(spark, data_dir)


def specs(spark: SparkSession, data_dir: str) -> list[DatasetSpec]:
    return load_specs(catalog(spark, data_dir).read(SPECS_TABLE))


def spec(spark: SparkSession, data_dir: str, dataset_id: str) -> DatasetSpec:
    return find_spec(specs(spark, data_dir), dataset_id)


@dataclass
class Dataset:
    spec: DatasetSpec
    raw: DataFrame


def load_dataset(spark: SparkSession, data_dir: str, dataset_id: str) -> Dataset:
    """The raw table named by a spec; an unknown id or a missing table is an
    error naming the id."""
    s = spec(spark, data_dir, dataset_id)
    df = catalog(spark, data_dir).try_read(s.table_name)
    if df is None:
        raise FileNotFoundError(f"dataset {dataset_id!r}: table {s.table_name!r} does not exist")
    return Dataset(s, df)


def clean_dataset(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str,
    rules: RuleSet = V2,
    date_options: DateOptions = DateOptions(),
) -> tuple[Dataset, CleanResult]:
    ds = load_dataset(spark, data_dir, dataset_id)
    return ds, clean_table(ds.raw, ds.spec, rules, date_options)


def write_and_reload(df: DataFrame, spark: SparkSession, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to the output folder ``name`` (replacing an earlier run)
    and return the written table, so callers read the result once rather than
    recompute it."""
    path = output_dir(spark, name)
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.format(fmt).load(path)
