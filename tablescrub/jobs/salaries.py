"""Advertised salaries against those that are paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions import numeric
from tablescrub.jobs import common
from tablescrub.operators.ranges import count_in_ranges
from tablescrub.plans import clean_sql as csql


def posting_range_vs_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each advertised annual salary range, how many of the salaries paid
    for the same title lie inside it."""
    ends = ("salary_range_from", "salary_range_to")
    postings = common.clean_dataset(spark, data_dir, common.JOB_POSTINGS)[1].df.where(
        (F.col("salary_frequency") == "Annual") & F.col("civil_service_title").isNotNull() & numeric.is_finite(F.col(ends[0])) & numeric.is_finite(F.col(ends[1]))
    )
    paid = common.clean_dataset(spark, data_dir, common.PAYROLL)[1].df.where((F.col("pay_basis") == "per Annum") & numeric.is_finite(F.col("base_salary")))
    return ranges_against_salaries(
        postings.select("posting_id", F.col("civil_service_title").alias("title"), *ends),
        paid.select(F.col("title_description").alias("title"), "base_salary"),
    )


def ranges_against_salaries(postings: DataFrame, paid: DataFrame) -> DataFrame:
    """``postings`` with the salaries of the same title and those in range."""
    salaries = paid.where(F.col("title").isNotNull())
    counted = count_in_ranges(salaries, postings, "title", "base_salary", "salary_range_from", "salary_range_to", width=1000.0)
    total, inside = (F.coalesce(c, F.lit(0)).cast("long") for c in ("total", "inside"))
    return counted.select(
        *postings.columns, total.alias("salaries"), inside.alias("in_range"), (F.col("inside") / F.col("total")).alias("in_range_share")
    )


# Reference SQL (DuckDB) of what the job returns.
POSTING_RANGE_VS_PAYROLL_SQL = (
    f"WITH p AS ({csql.clean_table_sql('payroll', csql.PAYROLL_COLUMNS, csql.PAYROLL_DATES)}), "
    f"j AS ({csql.clean_table_sql('job_postings', csql.JOB_POSTINGS_COLUMNS, csql.JOB_POSTINGS_DATES, csql.JOB_POSTINGS_OVERRIDES)}) "
    "SELECT posting_id, civil_service_title AS title, salary_range_from, salary_range_to, count(base_salary) AS salaries, "
    "count(base_salary) FILTER (base_salary BETWEEN salary_range_from AND salary_range_to) AS in_range, "
    "count(base_salary) FILTER (base_salary BETWEEN salary_range_from AND salary_range_to) / nullif(count(base_salary), 0) AS in_range_share "
    "FROM j LEFT JOIN p ON title_description = civil_service_title AND pay_basis = 'per Annum' AND isfinite(base_salary) "
    "WHERE salary_frequency = 'Annual' AND civil_service_title IS NOT NULL AND isfinite(salary_range_from) AND isfinite(salary_range_to) "
    "GROUP BY ALL"
)
