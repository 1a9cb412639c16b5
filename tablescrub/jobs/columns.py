"""One-rule jobs: each applies a single cleaning step to one column of a
city dataset, so the step can be inspected and tested on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions import text
from tablescrub.jobs import common
from tablescrub.plans import clean_sql as csql
from tablescrub.operators import rules as ops
from tablescrub.operators.date_profile import measure_dates
from tablescrub.operators.rules import V1, V2, qcol


def _raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return common.catalog(spark, data_dir).read(table)


def date_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll with agency start dates rewritten as ``yyyy-MM-dd`` text
    (null when unreadable); every row kept."""
    return ops.standardize_dates(_raw(spark, data_dir, "payroll"), "agency_start_date")


def date_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job posting dates already written ``yyyy-MM-dd`` cast to dates; any
    other text becomes null."""
    df = _raw(spark, data_dir, "job_postings").select("posting_id", "posting_date")
    return ops.cast_date(df, "posting_date")


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections whose inspection date reads as a date from 1965-01-01 to
    2040-01-01 inclusive; columns unchanged."""
    return ops.filter_date_range(_raw(spark, data_dir, "inspections"), "INSPECTION_DATE")


def clean_dates(df: DataFrame, c: str, on_null: str = "keep", min_parse_rate: float | None = 0.9) -> DataFrame:
    """The whole date rule for one column: check the parse rate over the whole
    input, then read, cast and range-filter (nulls kept unless ``on_null="drop"``).
    A column that fails its check is left unchanged."""
    if min_parse_rate is not None and not measure_dates(df, [c])[c].cleanable(min_parse_rate):
        return df
    rule = ops.date_rule(df.schema[c].dataType, V2, on_null)
    tmp, prep = "__tablescrub_date", "__tablescrub_prep"
    staged = ops.apply_stages(df, [(prep, c, rule.prepare)])
    valued = ops.append_once(staged, {tmp: rule.value(F.col(prep))}).drop(prep)
    kept = valued.filter(rule.keep(F.col(tmp), qcol(c).isNull()))
    return ops.replace_column(kept, c, F.col(tmp)).drop(tmp)


def date_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job postings with the whole date rule applied to ``post_until``."""
    return clean_dates(_raw(spark, data_dir, "job_postings"), "post_until")


def category_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service request boroughs upper-cased and trimmed; no row dropped."""
    df = _raw(spark, data_dir, "service_requests").select("RequestId", "LoadedAt", F.col("Borough").alias("borough"))
    return ops.normalize_category(df, "borough")


def category_fill_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonprofits with a missing borough set to UNSPECIFIED."""
    return ops.fill_missing(_raw(spark, data_dir, "nonprofits"), "Borough")


def category_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll with the work borough RICHMOND renamed STATEN ISLAND."""
    return ops.map_aliases(_raw(spark, data_dir, "payroll"), "work_location_borough")


def category_domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections whose raw borough is exactly an allowed value."""
    return ops.filter_domain(_raw(spark, data_dir, "inspections"), "BOROUGH")


def borough_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll with the whole borough rule applied to the work borough."""
    return ops.clean_category(_raw(spark, data_dir, "payroll"), "work_location_borough")


def numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll with base salary read as a 32-bit float (null for text)."""
    return ops.cast_numeric(_raw(spark, data_dir, "payroll"), "base_salary")


def numeric_nonnegative_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll rows whose other-pay amount reads as a number of at least zero."""
    return ops.filter_min(_raw(spark, data_dir, "payroll"), "total_other_pay")


def numeric_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job postings with the whole numeric rule applied to ``salary_range_from``."""
    return ops.clean_numeric(_raw(spark, data_dir, "job_postings"), "salary_range_from")


def title_clean_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job posting business titles tidied with the first title rule."""
    df = _raw(spark, data_dir, "job_postings").select("posting_id", "business_title")
    return ops.clean_text(df, "business_title", V1.title)


def title_clean_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll with titles tidied by the improved title rule."""
    return ops.clean_text(_raw(spark, data_dir, "payroll"), "title_description", V2.title)


def name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor names normalised the way the nonprofit reference list is built."""
    df = _raw(spark, data_dir, "vendor_contracts")
    return df.select("contract_id", text.normalize_name(F.col("vendor_name")).alias("vendor_name_norm"))


def name_length_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonprofits with normalised names, dropping names of 62 characters or
    more (sentences typed into the name field) and null names."""
    df = ops.clean_text(_raw(spark, data_dir, "nonprofits"), "OrganizationName", text.normalize_name)
    return ops.filter_length(df, "OrganizationName", 61)


def name_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nonprofit organisation names alone, renamed ``Name``."""
    return ops.project_as(_raw(spark, data_dir, "nonprofits"), "OrganizationName", "Name")


# Reference SQL (DuckDB) of what the one-rule jobs return.
_P, _J, _I, _N = csql.PAYROLL_COLUMNS, csql.JOB_POSTINGS_COLUMNS, csql.INSPECTIONS_COLUMNS, csql.NONPROFITS_COLUMNS
DATE_STANDARDIZE_SQL = csql.replace_sql(
    "payroll", _P, {"agency_start_date": f"strftime({csql.date_sql('agency_start_date')}, '%Y-%m-%d')"}
)
DATE_CAST_SQL = (
    "SELECT posting_id, CASE WHEN regexp_full_match(posting_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(posting_date AS DATE) END AS posting_date FROM job_postings"
)
DATE_RANGE_FILTER_SQL = f"SELECT * FROM inspections WHERE {csql.in_range_sql(csql.date_sql('INSPECTION_DATE'))}"
DATE_CLEAN_SQL = csql.replace_sql(
    "job_postings",
    _J,
    {"post_until": csql.date_sql("post_until")},
    f"post_until IS NULL OR {csql.in_range_sql(csql.date_sql('post_until'))}",
)
CATEGORY_NORMALIZE_SQL = "SELECT RequestId, LoadedAt, trim(upper(Borough), ' ') AS borough FROM service_requests"
CATEGORY_FILL_NULL_SQL = csql.replace_sql("nonprofits", _N, {"Borough": "coalesce(Borough, 'UNSPECIFIED')"})
CATEGORY_ALIAS_SQL = csql.replace_sql(
    "payroll",
    _P,
    {"work_location_borough": "CASE WHEN work_location_borough = 'RICHMOND' THEN 'STATEN ISLAND' ELSE work_location_borough END"},
)
CATEGORY_DOMAIN_FILTER_SQL = (
    "SELECT * FROM inspections WHERE BOROUGH IN ('BROOKLYN', 'MANHATTAN', 'BRONX', 'STATEN ISLAND', 'QUEENS', 'UNSPECIFIED')"
)
BOROUGH_CLEAN_SQL = csql.replace_sql(
    "payroll",
    _P,
    {"work_location_borough": csql.borough_value_sql("work_location_borough")},
    csql.borough_keep_sql(csql.borough_value_sql("work_location_borough")),
)
NUMERIC_CAST_SQL = csql.replace_sql("payroll", _P, {"base_salary": csql.number_sql("base_salary")})
NUMERIC_NONNEGATIVE_FILTER_SQL = f"SELECT * FROM payroll WHERE {csql.number_sql('total_other_pay')} >= 0"
NUMERIC_CLEAN_SQL = csql.replace_sql(
    "job_postings",
    _J,
    {"salary_range_from": csql.number_sql("salary_range_from")},
    f"{csql.number_sql('salary_range_from')} >= 0",
)
TITLE_CLEAN_V1_SQL = f"SELECT posting_id, {csql.title_v1_sql('business_title')} AS business_title FROM job_postings"
TITLE_CLEAN_V2_SQL = csql.replace_sql("payroll", _P, {"title_description": csql.title_v2_sql("title_description")})
NAME_NORMALIZE_SQL = f"SELECT contract_id, {csql.name_norm_sql('vendor_name')} AS vendor_name_norm FROM vendor_contracts"
NAME_LENGTH_FILTER_SQL = csql.replace_sql(
    "nonprofits",
    _N,
    {"OrganizationName": csql.name_norm_sql("OrganizationName")},
    f"length({csql.name_norm_sql('OrganizationName')}) <= 61",
)
NAME_PROJECT_SQL = "SELECT OrganizationName AS Name FROM nonprofits"
