"""Reports over cleaned city data.

Each report starts from the kept rows of a whole-table cleaning (computed
lazily, in the same job as the report) and then aggregates. Aggregations use
partial (map-side) aggregation, so a dominant agency, title or complaint type
is combined inside each task before the shuffle and never lands whole on one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.functions import category as cat
from tablescrub.functions import numeric
from tablescrub.jobs import common
from tablescrub.plans import clean_sql as csql
from tablescrub.operators.rules import with_dates
from tablescrub.plans.clean import clean_table, evaluate, plan_rules
from tablescrub.scratch import Scratch


def _cleaned(spark: SparkSession, data_dir: str, dataset_id: str) -> DataFrame:
    return common.clean_dataset(spark, data_dir, dataset_id)[1].df


def _finite_double(c: Column) -> Column:
    return F.when(numeric.is_finite(c), c.cast("double"))


def borough_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payroll records per cleaned work borough, repeats counted."""
    cleaned = _cleaned(spark, data_dir, common.PAYROLL)
    return cleaned.groupBy("work_location_borough").agg(F.count(F.lit(1)).alias("records"))


def payroll_salary_by_agency_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual base salaries per agency and fiscal year: records, mean and
    largest finite salary."""
    cleaned = _cleaned(spark, data_dir, common.PAYROLL).filter(F.col("pay_basis") == "per Annum")
    salary = _finite_double(F.col("base_salary"))
    return cleaned.groupBy(F.trim(F.upper("agency_name")).alias("agency"), "fiscal_year").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(salary).alias("avg_base_salary"),
        F.max(F.when(numeric.is_finite(F.col("base_salary")), F.col("base_salary"))).alias("max_base_salary"),
    )


def top_by_total(totals: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows of ``totals`` whose rank by ``value`` (descending; 1 + the number
    of larger values) is at most ``k``, ties at the edge included.

    Rows without a value share the rank after all others. Only the ``k``
    largest different values are ranked together; the rows then take their
    rank from those, so any number of ties stays spread out.
    """
    order = F.col("__value").desc_nulls_last()
    top = totals.groupBy(F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__n")).orderBy(order).limit(k)
    larger = F.sum("__n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranks = top.select("__value", (F.coalesce(larger, F.lit(0)) + 1).alias(rank_name)).where(F.col(rank_name) <= k)
    return totals.join(F.broadcast(ranks), F.col(value).eqNullSafe(F.col("__value"))).drop("__value")


def payroll_overtime_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty cleaned payroll titles with the most overtime hours, ties at
    the edge included."""
    cleaned = _cleaned(spark, data_dir, common.PAYROLL).filter(F.col("title_description").isNotNull())
    totals = cleaned.groupBy("title_description").agg(
        F.sum(_finite_double(F.col("ot_hours"))).alias("total_ot_hours"),
        F.count(F.lit(1)).alias("records"),
    )
    return top_by_total(Scratch(spark).keep(totals), "total_ot_hours", 20).withColumn("rank", F.col("rank").cast("int"))


def posting_duration_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cleaned postings stay open, per agency: count, mean and
    longest duration in days."""
    cleaned = _cleaned(spark, data_dir, common.JOB_POSTINGS)
    days = F.datediff("post_until", "posting_date")
    valid = cleaned.filter(F.col("posting_date").isNotNull() & F.col("post_until").isNotNull() & (days >= 0))
    return valid.groupBy("agency").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg(days).cast("double").alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def service_request_resolution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days closed requests took, per complaint type and cleaned borough:
    count, mean and lower median."""
    cleaned = _cleaned(spark, data_dir, common.SERVICE_REQUESTS)
    days = F.datediff("ClosedDate", "CreatedDate")
    closed = cleaned.filter(
        (F.col("Status") == "Closed")
        & F.col("CreatedDate").isNotNull()
        & F.col("ClosedDate").isNotNull()
        & (days >= 0)
    ).select("RequestId", "ComplaintType", "Borough", days.alias("days"))
    # Repeated sends of a request are identical, so they also are in these columns.
    return closed.distinct().groupBy("ComplaintType", "Borough").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("days").cast("double").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
    )


def inspection_results_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned inspections per borough, month and result."""
    cleaned = _cleaned(spark, data_dir, common.INSPECTIONS).filter(F.col("INSPECTION_DATE").isNotNull())
    return cleaned.groupBy(
        "BOROUGH", F.trunc("INSPECTION_DATE", "month").alias("month"), "RESULT"
    ).agg(F.count(F.lit(1)).alias("inspections"))


def salary_outliers_by_title(spark: SparkSession, data_dir: str, min_rows: int = 30, z: float = 3.0) -> DataFrame:
    """Cleaned annual salaries more than ``z`` population standard deviations
    from their title's mean, for titles with at least ``min_rows`` salaries.

    The salaries are cleaned once and written; per-title statistics are one
    aggregation over them, joined back by title.
    The statistics side has one row per title, so adaptive execution
    broadcasts it when it is measured small, and splits a dominant title's
    partition if it is skewed.
    """
    cleaned = _cleaned(spark, data_dir, common.PAYROLL)
    rows = Scratch(spark).keep(
        cleaned.filter(
            (F.col("pay_basis") == "per Annum")
            & F.col("title_description").isNotNull()
            & numeric.is_finite(F.col("base_salary"))
        )
    )
    salary = F.col("base_salary").cast("double")
    stats = (
        rows.groupBy("title_description")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.avg(salary).alias("title_mean"),
            F.stddev_pop(salary).alias("title_std"),
        )
        .filter(F.col("__n") >= min_rows)
        .drop("__n")
    )
    joined = rows.join(stats, "title_description")
    dev = salary - F.col("title_mean")
    flagged = joined.filter(F.abs(dev) > F.lit(z) * F.col("title_std"))
    return flagged.select(*cleaned.columns, "title_mean", "title_std", (dev / F.col("title_std")).alias("z"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of cleaned annual base salaries per agency.

    ``percentile_approx`` keeps a bounded sketch per agency and merges
    sketches across tasks, so a dominant agency costs no more memory than a
    small one. ``accuracy=10000`` bounds the rank error by rows / 10000.
    """
    cleaned = _cleaned(spark, data_dir, common.PAYROLL).filter(F.col("pay_basis") == "per Annum")
    q = F.percentile_approx("base_salary", [0.25, 0.5, 0.75], accuracy)
    agg = cleaned.groupBy(F.trim(F.upper("agency_name")).alias("agency")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("__q")
    )
    return agg.select(
        "agency",
        "rows",
        *[F.col("__q")[i].cast("float").alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
    )


def inspection_borough_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned inspections whose borough name disagrees with their numeric
    borough code, or whose code is not a borough. Raw and cleaned borough
    come out of the same evaluation of the rules, so no join is needed."""
    ds = common.load_dataset(spark, data_dir, common.INSPECTIONS)
    ev = evaluate(ds.raw, plan_rules(ds.raw, ds.spec), keep_raw=True)
    borough = ev.values.get("BOROUGH", F.col("BOROUGH"))
    raw_borough = ev.raws.get("BOROUGH", F.col("BOROUGH"))
    name = cat.code_to_name(F.col("BORO_CODE"))
    bad = name.isNull() | ((borough != F.lit(cat.UNSPECIFIED)) & (borough != name))
    return ev.frame.where(ev.keep_all() & bad).select(
        "INSPECTION_ID", "BORO_CODE", raw_borough.alias("raw_borough"), borough.alias("borough")
    )


def inspection_approval_lag_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from inspection to approval per cleaned borough and inspection
    type, over current and archived inspections. Inspections approved before
    they took place are counted apart and written as a table of their own."""
    spec = common.spec(spark, data_dir, common.INSPECTIONS)
    parts = []
    for name in ("inspections", "inspections_archive"):
        result = clean_table(common.catalog(spark, data_dir).read(name), spec)
        unread = {c: F.lit(None).cast("date") for c in result.skipped_date_columns}
        parts.append(result.df.withColumns(unread) if unread else result.df)
    dated = parts[0].unionByName(parts[1], allowMissingColumns=True).where(
        F.col("INSPECTION_DATE").isNotNull() & F.col("APPROVED_DATE").isNotNull()
    )
    dated = Scratch(spark).keep(dated)
    lag = F.datediff("APPROVED_DATE", "INSPECTION_DATE")
    common.write_and_reload(dated.where(lag < 0), spark, "inspections/approved_early")
    lags = dated.select("BOROUGH", "INSPECTION_TYPE", F.when(lag >= 0, lag).alias("days"))
    return lags.groupBy("BOROUGH", "INSPECTION_TYPE").agg(
        F.count("days").alias("approved"),
        F.avg("days").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.max("days").alias("max_days"),
        F.count_if(F.col("days").isNull()).alias("approved_early"),
    )


def posting_salary_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned postings whose salary range is inverted (to below from)."""
    cleaned = _cleaned(spark, data_dir, common.JOB_POSTINGS)
    lo, hi = F.col("salary_range_from"), F.col("salary_range_to")
    ok = lo.isNotNull() & hi.isNotNull() & ~F.isnan(lo) & ~F.isnan(hi)
    return cleaned.filter(ok & (hi < lo)).select(
        "posting_id", "agency", "salary_range_from", "salary_range_to", "salary_frequency"
    )


def service_requests_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service requests with repeated sends removed: one row per request id.
    Repeated sends are identical in every column."""
    return common.catalog(spark, data_dir).read("service_requests").distinct()


def service_requests_late_rows(spark: SparkSession, data_dir: str, max_lag_days: int = 30) -> DataFrame:
    """Requests that arrived more than ``max_lag_days`` after they were created."""
    raw = common.catalog(spark, data_dir).read("service_requests").select("RequestId", "CreatedDate", "LoadedAt")
    dated = with_dates(raw.distinct(), {"created_date": "CreatedDate"})
    lag = F.datediff(F.to_date("LoadedAt"), "created_date")
    return dated.filter(F.col("created_date").isNotNull() & (lag > max_lag_days)).select(
        "RequestId", "created_date", "LoadedAt", lag.alias("lag_days")
    )


def borough_from_zip_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For cleaned requests with borough UNSPECIFIED, the most common borough
    of their five-digit zip code among the other requests.

    Votes are aggregated per (zip, borough) first; the ranking window then
    runs over at most six rows per zip, and the requests are joined to one
    row per zip.
    """
    cleaned = _cleaned(spark, data_dir, common.SERVICE_REQUESTS)
    zip_code = F.btrim(F.col("ZipCode"), F.lit(" "))
    with_zip = cleaned.select("RequestId", "Borough", F.when(zip_code.rlike(r"^\d{5}\z"), zip_code).alias("zip")).filter(
        F.col("zip").isNotNull()
    ).distinct()
    votes = (
        with_zip.filter(F.col("Borough") != cat.UNSPECIFIED)
        .groupBy("zip", "Borough")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    ranked = votes.withColumn(
        "__r", F.row_number().over(Window.partitionBy("zip").orderBy(F.col("votes").desc(), F.col("Borough")))
    ).withColumn("zip_votes", F.sum("votes").over(Window.partitionBy("zip")))
    best = ranked.filter(F.col("__r") == 1).select(
        "zip", F.col("Borough").alias("predicted_borough"), F.col("votes").alias("support"), "zip_votes"
    )
    unknown = with_zip.filter(F.col("Borough") == cat.UNSPECIFIED).select("RequestId", "zip")
    return unknown.join(best, "zip", "left").select(
        "RequestId", "zip", "predicted_borough", "support", "zip_votes"
    )


# Reference SQL (DuckDB) of what the reports return.
_PAY = csql.clean_table_sql("payroll", csql.PAYROLL_COLUMNS, csql.PAYROLL_DATES)
_JOBS = csql.clean_table_sql(
    "job_postings", csql.JOB_POSTINGS_COLUMNS, csql.JOB_POSTINGS_DATES, csql.JOB_POSTINGS_OVERRIDES
)
_SR = csql.clean_table_sql("service_requests", csql.SERVICE_REQUESTS_COLUMNS, csql.SERVICE_REQUESTS_DATES)
_INSP = csql.clean_table_sql("inspections", csql.INSPECTIONS_COLUMNS, csql.INSPECTIONS_DATES)
_FINITE = "CASE WHEN isfinite(base_salary) THEN base_salary END"

BOROUGH_RECORD_COUNTS_SQL = (
    f"SELECT work_location_borough, CAST(count(*) AS BIGINT) AS records FROM ({_PAY}) GROUP BY work_location_borough"
)
PAYROLL_SALARY_BY_AGENCY_YEAR_SQL = (
    f"SELECT trim(upper(agency_name), ' ') AS agency, fiscal_year, CAST(count(*) AS BIGINT) AS records, "
    f"avg(CAST({_FINITE} AS DOUBLE)) AS avg_base_salary, max({_FINITE}) AS max_base_salary "
    f"FROM ({_PAY}) WHERE pay_basis = 'per Annum' GROUP BY 1, 2"
)
PAYROLL_OVERTIME_TOP_TITLES_SQL = (
    "SELECT title_description, total_ot_hours, records, rank FROM ("
    "SELECT title_description, total_ot_hours, records, "
    "CAST(rank() OVER (ORDER BY total_ot_hours DESC NULLS LAST) AS INTEGER) AS rank FROM ("
    "SELECT title_description, sum(CASE WHEN isfinite(ot_hours) THEN CAST(ot_hours AS DOUBLE) END) AS total_ot_hours, "
    f"CAST(count(*) AS BIGINT) AS records FROM ({_PAY}) WHERE title_description IS NOT NULL GROUP BY 1)) "
    "WHERE rank <= 20"
)
POSTING_DURATION_BY_AGENCY_SQL = (
    "SELECT agency, CAST(count(*) AS BIGINT) AS postings, avg(CAST(post_until - posting_date AS DOUBLE)) AS avg_days, "
    f"CAST(max(post_until - posting_date) AS INTEGER) AS max_days FROM ({_JOBS}) "
    "WHERE posting_date IS NOT NULL AND post_until IS NOT NULL AND post_until >= posting_date GROUP BY agency"
)
INSPECTION_RESULTS_BY_MONTH_SQL = (
    "SELECT BOROUGH, CAST(date_trunc('month', INSPECTION_DATE) AS DATE) AS month, RESULT, "
    f"CAST(count(*) AS BIGINT) AS inspections FROM ({_INSP}) WHERE INSPECTION_DATE IS NOT NULL GROUP BY 1, 2, 3"
)
POSTING_SALARY_RANGE_CHECK_SQL = (
    "SELECT posting_id, agency, salary_range_from, salary_range_to, salary_frequency "
    f"FROM ({_JOBS}) WHERE NOT isnan(salary_range_from) AND NOT isnan(salary_range_to) "
    "AND salary_range_to < salary_range_from"
)
SERVICE_REQUESTS_DEDUP_SQL = "SELECT DISTINCT * FROM service_requests"
SERVICE_REQUESTS_LATE_ROWS_SQL = (
    "SELECT RequestId, created_date, LoadedAt, CAST(CAST(LoadedAt AS DATE) - created_date AS INTEGER) AS lag_days FROM ("
    f"SELECT DISTINCT RequestId, {csql.date_sql('CreatedDate')} AS created_date, LoadedAt FROM service_requests) "
    "WHERE created_date IS NOT NULL AND CAST(LoadedAt AS DATE) - created_date > 30"
)
SERVICE_REQUEST_RESOLUTION_DAYS_SQL = (
    "WITH d AS (SELECT DISTINCT RequestId, ComplaintType, Borough, CAST(ClosedDate - CreatedDate AS INTEGER) AS days "
    f"FROM ({_SR}) WHERE Status = 'Closed' AND CreatedDate IS NOT NULL AND ClosedDate IS NOT NULL "
    "AND ClosedDate >= CreatedDate), "
    "r AS (SELECT *, count(*) OVER (PARTITION BY ComplaintType, Borough) AS n, "
    "count(*) OVER (PARTITION BY ComplaintType, Borough ORDER BY days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le "
    "FROM d) "
    "SELECT ComplaintType, Borough, CAST(count(*) AS BIGINT) AS requests, avg(CAST(days AS DOUBLE)) AS avg_days, "
    "CAST(min(CASE WHEN 2 * le >= n THEN days END) AS INTEGER) AS median_days FROM r GROUP BY 1, 2"
)
SALARY_OUTLIERS_BY_TITLE_SQL = (
    f"WITH k AS (SELECT * FROM ({_PAY}) WHERE pay_basis = 'per Annum' AND title_description IS NOT NULL "
    "AND isfinite(base_salary)), "
    "s AS (SELECT title_description, avg(CAST(base_salary AS DOUBLE)) AS title_mean, "
    "stddev_pop(CAST(base_salary AS DOUBLE)) AS title_std FROM k GROUP BY 1 HAVING count(*) >= 30) "
    "SELECT k.*, s.title_mean, s.title_std, (CAST(k.base_salary AS DOUBLE) - s.title_mean) / s.title_std AS z "
    "FROM k JOIN s USING (title_description) "
    "WHERE abs(CAST(k.base_salary AS DOUBLE) - s.title_mean) > 3 * s.title_std"
)
INSPECTION_BOROUGH_CODE_MISMATCH_SQL = (
    "SELECT c.INSPECTION_ID, c.BORO_CODE, r.BOROUGH AS raw_borough, c.BOROUGH AS borough "
    f"FROM ({_INSP}) c JOIN inspections r USING (INSPECTION_ID) "
    "WHERE c.BORO_CODE NOT IN (1, 2, 3, 4, 5) OR (c.BOROUGH <> 'UNSPECIFIED' AND c.BOROUGH <> "
    "CASE c.BORO_CODE WHEN 1 THEN 'MANHATTAN' WHEN 2 THEN 'BRONX' WHEN 3 THEN 'BROOKLYN' "
    "WHEN 4 THEN 'QUEENS' WHEN 5 THEN 'STATEN ISLAND' END)"
)
BOROUGH_FROM_ZIP_IMPUTATION_SQL = (
    "WITH k AS (SELECT DISTINCT RequestId, Borough, CASE WHEN regexp_full_match(trim(ZipCode, ' '), '[0-9]{5}') "
    f"THEN trim(ZipCode, ' ') END AS zip FROM ({_SR})), "
    "v AS (SELECT zip, Borough, count(*) AS votes FROM k WHERE zip IS NOT NULL AND Borough <> 'UNSPECIFIED' "
    "GROUP BY 1, 2), "
    "b AS (SELECT zip, Borough AS predicted_borough, votes AS support, sum(votes) OVER (PARTITION BY zip) AS zip_votes, "
    "row_number() OVER (PARTITION BY zip ORDER BY votes DESC, Borough) AS rn FROM v) "
    "SELECT k.RequestId, k.zip, b.predicted_borough, CAST(b.support AS BIGINT) AS support, "
    "CAST(b.zip_votes AS BIGINT) AS zip_votes FROM k LEFT JOIN (SELECT * FROM b WHERE rn = 1) b USING (zip) "
    "WHERE k.Borough = 'UNSPECIFIED' AND k.zip IS NOT NULL"
)
