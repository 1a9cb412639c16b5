"""Checking raw tables against written rules, and keeping their profiles."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions import category as cat
from tablescrub.functions.dates import parse_prepared, prepare_date
from tablescrub.functions.let import let
from tablescrub.jobs import common
from tablescrub.operators.constraints import Rule, check_rules
from tablescrub.operators.history import add_rows, profile_periods
from tablescrub.operators.profiling import every_column, long_values
from tablescrub.session import output_dir
from tablescrub.spec import BOROUGH, DATE, classify_columns

# The last two are invalid on purpose: they show how such rules are reported.
RULES = (
    Rule("pay", "payroll", "number(base_salary) >= 0"),
    Rule("range", "job_postings", "number(salary_range_from) <= number(salary_range_to)"),
    Rule("closed", "service_requests", "date(CreatedDate) <= date(ClosedDate)"),
    Rule("code", "inspections", "BORO_CODE >= 1 and BORO_CODE <= 5"),
    Rule("name", "nonprofits", "not (OrganizationName is null or length(trim(OrganizationName)) = 0)"),
    Rule("call", "vendor_contracts", "reverse(agency) = 'x'"),
    Rule("column", "payroll", "salary > 0"),
)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of the raw tables keep or break each data quality rule."""
    catalog = common.catalog(spark, data_dir)
    return check_rules(spark, {t: catalog.read(t) for t in common.RAW_TABLES}, RULES)


def column_category_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date and borough columns told by their values, beside the category that
    each column's name and spec give it, to show which ones cleaning misses."""
    catalog, found = common.catalog(spark, data_dir), []
    for spec in common.specs(spark, data_dir):
        table = catalog.try_read(spec.table_name)
        if table is not None:
            named = [(c, k) for c, k in classify_columns(table.columns, spec).items()]
            categories = spark.createDataFrame(named, "column_name string, category string")
            found.append(discover_categories(table).join(categories, "column_name").select(F.lit(spec.dataset_id).alias("dataset_id"), "*"))
    every = reduce(DataFrame.unionByName, found)
    missed = F.col("found").isNotNull() & (F.col("found") != F.col("category"))
    return every.select("dataset_id", "column_name", "filled", "date_share", "borough_share", "found", "category", missed.alias("missed"))


def discover_categories(df: DataFrame, least_share: float = 0.9) -> DataFrame:
    """``(column_name, filled, date_share, borough_share, found)``: how many values
    of each column are filled, which share of them reads as a date or passes
    the borough rule, and what the column therefore is. Each different value is
    tried once, however often it occurs."""
    value = F.col("value")
    counts = long_values(df).where(F.trim(value) != "").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    tried = {
        "date_share": let(prepare_date(value), parse_prepared).isNotNull(),
        "borough_share": cat.in_domain(cat.clean_category_value(value), cat.BOROUGHS.allowed),
    }
    shares = [(F.sum(F.when(passed, F.col("n")).otherwise(0)) / F.sum("n")).alias(name) for name, passed in tried.items()]
    per_column = every_column(counts.groupBy("column_name").agg(F.sum("n").alias("filled"), *shares), df.columns)
    found = F.when(F.col("date_share") >= least_share, DATE).when(F.col("borough_share") >= least_share, BOROUGH)
    return per_column.select("column_name", F.coalesce("filled", F.lit(0)).alias("filled"), *tried, found.alias("found"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly profiles of every service request column, one for each month in
    which requests were loaded, answered from stored monthly profiles."""
    path = output_dir(spark, f"profiles/service_requests/{uuid4().hex}")
    add_rows(common.catalog(spark, data_dir).read("service_requests"), F.col("LoadedAt"), path)
    return profile_periods(spark, path)
