"""Scoring the cleaning of job postings against reviewer judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions import text
from tablescrub.jobs import common
from tablescrub.plans import clean_sql as csql
from tablescrub.operators.audit import audit_frame, confusion_counts, diff_cells, dropped_rows, precision_recall
from tablescrub.plans.clean import plan_rules
from tablescrub.scratch import Scratch
from tablescrub.spec import DATE, TITLE

KEY = "posting_id"
# Columns the reviewers give a right value for.
LABELLED = ("business_title",)


def _postings(spark: SparkSession, data_dir: str):
    ds = common.load_dataset(spark, data_dir, common.JOB_POSTINGS)
    return ds, plan_rules(ds.raw, ds.spec)


def _judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.catalog(spark, data_dir).read("audit_judgments")


def audit_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date or title cell of a kept job posting whose cleaned text
    differs from the raw text."""
    ds, plan = _postings(spark, data_dir)
    audited = [c for c, k in plan.categories.items() if k in (DATE, TITLE)]
    return diff_cells(audit_frame(ds.raw, plan, KEY, audited), KEY, audited)


def audit_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw job postings the improved cleaning removes."""
    ds, plan = _postings(spark, data_dir)
    return dropped_rows(ds.raw, plan)


def audit_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, FP and FN of the improved cleaning for row removal and titles."""
    ds, plan = _postings(spark, data_dir)
    frame = audit_frame(ds.raw, plan, KEY, LABELLED)
    return confusion_counts(frame, _judgments(spark, data_dir), KEY, LABELLED)


def audit_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the improved cleaning per audited column and
    for the whole dataset."""
    return precision_recall(audit_confusion_counts(spark, data_dir))


def audit_ruleset_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the first and the improved rule sets on the
    same postings. The rule sets differ only in the title rule, which never
    drops a row, so both are scored from one evaluation, written once."""
    ds, plan = _postings(spark, data_dir)
    titles = audit_frame(ds.raw, plan, KEY, LABELLED, alternatives={c: text.title_v1 for c in LABELLED})
    frame = Scratch(spark).keep(titles)
    judgments = _judgments(spark, data_dir)
    v2 = precision_recall(confusion_counts(frame, judgments, KEY, LABELLED))
    v1 = precision_recall(confusion_counts(frame, judgments, KEY, LABELLED, new_prefix="alt_"))
    return v1.select(F.lit("v1").alias("rule_set"), "*").unionByName(v2.select(F.lit("v2").alias("rule_set"), "*"))


def should_drop_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from reviewer judgments which postings are beyond repair, and
    predict it for postings nobody judged.

    Features are the outcomes of the cleaning rules on each posting (which
    rules reject it, which dates are missing, how much a title changes), all
    computed in one pass; a logistic regression is trained on the judged
    postings with Spark ML and applied to the rest.
    """
    from tablescrub.operators.classifier import posting_features, train_and_predict

    ds, plan = _postings(spark, data_dir)
    features = posting_features(ds.raw, plan, KEY)
    return train_and_predict(features, _judgments(spark, data_dir), KEY)


# Reference SQL (DuckDB) of what the audit jobs return.
_J = csql.JOB_POSTINGS_COLUMNS
_CLEAN = csql.clean_table_sql("job_postings", _J, csql.JOB_POSTINGS_DATES, csql.JOB_POSTINGS_OVERRIDES)
AUDIT_DROPPED_ROWS_SQL = csql.raw_kept_sql(
    "job_postings", _J, csql.JOB_POSTINGS_DATES, csql.JOB_POSTINGS_OVERRIDES, kept=False
)
_AUDITED = ("posting_date", "post_until", "posting_updated", "process_date", "business_title", "civil_service_title", "title_code_no")
AUDIT_CELL_DIFF_SQL = " UNION ALL ".join(
    f"SELECT c.posting_id, '{c}' AS column_name, r.{c} AS old_value, CAST(c.{c} AS VARCHAR) AS new_value "
    f"FROM ({_CLEAN}) c JOIN job_postings r USING (posting_id) WHERE r.{c} IS DISTINCT FROM CAST(c.{c} AS VARCHAR)"
    for c in _AUDITED
)


def _confusion_sql(title_sql) -> str:
    flags = (
        f"SELECT r.posting_id, c.posting_id IS NOT NULL AS kept, r.business_title AS old, "
        f"{title_sql('r.business_title')} AS new, j.should_drop, j.business_title AS truth "
        f"FROM job_postings r JOIN audit_judgments j USING (posting_id) LEFT JOIN ({_CLEAN}) c USING (posting_id)"
    )
    scope = "kept AND truth IS NOT NULL"
    return (
        f"WITH f AS ({flags}) "
        "SELECT '<row>' AS column_name, CAST(count(*) FILTER (WHERE NOT kept AND should_drop) AS BIGINT) AS tp, "
        "CAST(count(*) FILTER (WHERE NOT kept AND NOT should_drop) AS BIGINT) AS fp, "
        "CAST(count(*) FILTER (WHERE kept AND should_drop) AS BIGINT) AS fn FROM f "
        "UNION ALL SELECT 'business_title', "
        f"CAST(count(*) FILTER (WHERE {scope} AND new IS DISTINCT FROM old AND new IS NOT DISTINCT FROM truth) AS BIGINT), "
        f"CAST(count(*) FILTER (WHERE {scope} AND new IS DISTINCT FROM old AND new IS DISTINCT FROM truth) AS BIGINT), "
        f"CAST(count(*) FILTER (WHERE {scope} AND new IS DISTINCT FROM truth AND old IS DISTINCT FROM truth) AS BIGINT) "
        "FROM f"
    )


def _precision_recall_sql(counts: str) -> str:
    return (
        f"WITH c AS ({counts}), a AS (SELECT * FROM c UNION ALL SELECT 'ALL', CAST(sum(tp) AS BIGINT), "
        "CAST(sum(fp) AS BIGINT), CAST(sum(fn) AS BIGINT) FROM c) "
        "SELECT column_name, tp, fp, fn, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, "
        "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM a"
    )


AUDIT_CONFUSION_COUNTS_SQL = _confusion_sql(csql.title_v2_sql)
AUDIT_PRECISION_RECALL_SQL = _precision_recall_sql(AUDIT_CONFUSION_COUNTS_SQL)
AUDIT_RULESET_COMPARE_SQL = (
    f"SELECT 'v1' AS rule_set, * FROM ({_precision_recall_sql(_confusion_sql(csql.title_v1_sql))}) "
    f"UNION ALL SELECT 'v2', * FROM ({AUDIT_PRECISION_RECALL_SQL})"
)
