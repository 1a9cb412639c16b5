"""Audit samples of the city datasets, saved raw and cleaned side by side.

Each sample is written once and read back before it is cleaned, so the raw
and cleaned files always describe the same rows, even for samplers whose
draw depends on the input layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescrub.jobs import common
from tablescrub.operators.rules import V1, V2, DateOptions, RuleSet, qcol
from tablescrub.operators.sampling import draw_sample, plan_sample, with_row_key
from tablescrub.plans import clean_sql as csql
from tablescrub.plans.batch import run_concurrently
from tablescrub.plans.clean import clean_table, evaluate, plan_rules, write_cleaned
from tablescrub.scratch import Scratch
from tablescrub.session import output_dir
from tablescrub.sources.csv import read_csv, write_csv
from tablescrub.sources.tables import READ_ERRORS
from tablescrub.spec import DATE, DatasetSpec

SEED = 1


def sample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll rows, each kept independently with probability sample size
    over row count (seed 1)."""
    payroll = common.catalog(spark, data_dir).read("payroll")
    plan = plan_sample(payroll)
    return draw_sample(payroll, plan.fraction, SEED)


def sample_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections chosen by a hash of their id: the same rows whatever the
    partitioning or order of the input."""
    inspections = common.catalog(spark, data_dir).read("inspections")
    plan = plan_sample(inspections)
    return draw_sample(inspections, plan.fraction, SEED, key="INSPECTION_ID")


def sample_pair(
    spark: SparkSession,
    raw: DataFrame,
    spec: DatasetSpec,
    rules: RuleSet,
    name: str,
    key: str | None,
) -> tuple[DataFrame, DataFrame, int, int]:
    """Draw, save raw, clean (date checks measured on the sample), save
    cleaned. Returns (raw sample, cleaned sample, rows in, sample target)."""
    plan = plan_sample(raw)
    if key is None:
        raw, key_used = with_row_key(raw), None
    else:
        key_used = key
    sample = draw_sample(raw, plan.fraction, SEED, key=key_used)
    raw_path = output_dir(spark, f"samples/{name}/raw")
    sample.write.mode("overwrite").parquet(raw_path)
    saved = spark.read.parquet(raw_path)
    result = clean_table(saved, spec, rules, DateOptions())
    cleaned_path = output_dir(spark, f"samples/{name}/cleaned_{rules.name}")
    write_cleaned(result.plan, saved, cleaned_path)
    return saved, spark.read.parquet(cleaned_path), plan.rows, plan.target


def _posting_pair(spark: SparkSession, data_dir: str, rules: RuleSet) -> DataFrame:
    ds = common.load_dataset(spark, data_dir, common.JOB_POSTINGS)
    return sample_pair(spark, ds.raw, ds.spec, rules, f"job_postings_{rules.name}", "posting_id")[1]


def sample_pair_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed audit sample of job postings, saved raw and cleaned with the
    first rule set; the cleaned sample is returned."""
    return _posting_pair(spark, data_dir, V1)


def sample_pair_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed audit sample of job postings, saved raw and cleaned with the
    improved rule set; the cleaned sample is returned."""
    return _posting_pair(spark, data_dir, V2)


def audit_review_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed audit sample of job postings for reviewers: one CSV file each
    of the raw sample, of the cleaned one, and of a sheet with each original
    value beside its cleaned one. The sheet is returned."""
    ds = common.load_dataset(spark, data_dir, common.JOB_POSTINGS)
    return write_review(spark, ds.raw, ds.spec, "posting_id", output_dir(spark, "samples/job_postings_review"))


def write_review(spark: SparkSession, raw: DataFrame, spec: DatasetSpec, key: str, path: str, rules: RuleSet = V2) -> DataFrame:
    """Write ``raw``, ``cleaned`` and ``review`` under ``path``, each one CSV file
    in key order, and return the review sheet as read back.

    The sheet has every sampled row, ``kept`` or not. Columns with a rule come
    twice, as they were and, ending in ``_cleaned``, as cleaned; a date column
    that failed its check repeats what was there. Dropped rows have no cleaned
    values. The sample's size is bounded, so one file each is no bottleneck.
    """
    sample = Scratch(spark).keep(draw_sample(raw, plan_sample(raw).fraction, SEED, key=key))
    plan = plan_rules(sample, spec, rules)
    ev = evaluate(sample, plan, keep_raw=True)
    kept, pairs = ev.keep_all(), []
    for c in sample.columns:
        if c in plan.rules or c in plan.skipped_date_columns:
            before = ev.raws.get(c, qcol(c))
            after = ev.values.get(c, before)
            after = F.date_format(after, "yyyy-MM-dd") if plan.categories[c] == DATE and c in plan.rules else after
            pairs += [before.alias(c), F.when(kept, after).alias(f"{c}_cleaned")]
    sheet = ev.frame.select(qcol(key), kept.alias("kept"), *pairs)
    for name, df in (("raw", sample), ("cleaned", ev.frame.where(kept).select(*ev.cleaned_columns())), ("review", sheet)):
        write_csv(df.coalesce(1).sortWithinPartitions(key), f"{path}/{name}", mode="overwrite")
    return read_csv(spark, f"{path}/review", schema=sheet.schema)


PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("sample_target", T.LongType()),
        T.StructField("sample_rows", T.LongType()),
        T.StructField("cleaned_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def sample_pairs_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every dataset, its audit sample saved raw and cleaned (v2), with
    sizes per dataset. Keyed datasets are sampled by key hash; others get a
    row key and an independent sample. A missing table is reported as
    failed and the run goes on."""
    cat_ = common.catalog(spark, data_dir)

    def one(s: DatasetSpec) -> tuple:
        raw = cat_.try_read(s.table_name)
        if raw is None:
            return (s.dataset_id, None, None, None, None, "failed")
        try:
            saved, cleaned, n, target = sample_pair(spark, raw, s, V2, s.dataset_id, s.key_column)
            return (s.dataset_id, n, target, saved.count(), cleaned.count(), "ok")
        except READ_ERRORS:
            return (s.dataset_id, None, None, None, None, "failed")

    return spark.createDataFrame(run_concurrently(one, common.specs(spark, data_dir)), PAIRS_SCHEMA)




# Reference SQL (DuckDB) of the keyed samples.
def _keyed_sql(table: str, key: str) -> str:
    h = f"CAST(('0x' || substr(md5('1:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"
    n = f"(SELECT count(*) FROM {table})"
    size = f"round(150.0625 / (1 + 149.0625 / {n}))"
    return f"SELECT * FROM {table} WHERE {n} > 0 AND {h} < {size} / {n} * 4294967296"


SAMPLE_KEYED_SQL = _keyed_sql("inspections", "INSPECTION_ID")
SAMPLE_PAIR_V1_SQL = csql.clean_table_sql(
    "job_postings", csql.JOB_POSTINGS_COLUMNS, csql.JOB_POSTINGS_DATES, csql.JOB_POSTINGS_OVERRIDES,
    title="v1", source=_keyed_sql("job_postings", "posting_id"),
)
SAMPLE_PAIR_V2_SQL = csql.clean_table_sql(
    "job_postings", csql.JOB_POSTINGS_COLUMNS, csql.JOB_POSTINGS_DATES, csql.JOB_POSTINGS_OVERRIDES,
    source=_keyed_sql("job_postings", "posting_id"),
)
