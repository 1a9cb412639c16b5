"""Profiles, reports and audit counts on small rows with known results."""

import datetime as dt

from pyspark.sql import functions as F

from tablescrub.jobs import cleaning, common, reports
from tablescrub.operators import audit

SPEC_SCHEMA = "dataset_id string, table_name string, date_columns array<string>, key_column string, overrides array<struct<column_name string, category string>>"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_top_ranks_share_ties_and_put_missing_totals_last(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 3.0), ("d", 1.0), ("e", None), ("f", None)], "t string, v double")
    assert rows(reports.top_by_total(df, "v", 2), "t", "rank") == [("a", 1), ("b", 2), ("c", 2)]
    assert rows(reports.top_by_total(df, "v", 5), "t", "rank") == [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 5), ("f", 5)]


def test_audit_counts_by_hand(spark):
    # Made-up judgments: posting, whether it should go, its right title.
    truth = spark.createDataFrame(
        [(1, True, None), (2, False, "B"), (3, True, None), (4, False, "D"), (5, False, "E"), (6, False, "F")],
        "id int, should_drop boolean, title string",
    )
    frame = spark.createDataFrame(
        [(1, False, "a", "A"), (2, False, "b", "B"), (3, True, "c", "C"), (4, True, "d", "D"), (5, True, "e", "X"), (6, True, "f", "f"), (7, True, "g", "G")],
        "id int, __kept boolean, old_title string, new_title string",
    )
    counts = audit.confusion_counts(frame, truth, "id", ["title"])
    # Titles count on kept rows only: 4 is mended, 5 is changed wrongly, 6 is left wrong.
    assert rows(counts, "column_name", "tp", "fp", "fn") == [("<row>", 1, 1, 1), ("title", 1, 1, 2)]
    assert rows(audit.precision_recall(counts), "column_name", "precision", "recall") == [
        ("<row>", 0.5, 0.5), ("ALL", 0.5, 0.4), ("title", 0.5, 1 / 3),
    ]


def test_approval_lag_counts_early_approvals_apart(spark, scratch_dir):
    specs = [(common.INSPECTIONS, "inspections", ["INSPECTION_DATE", "APPROVED_DATE"], None, [])]
    spark.createDataFrame(specs, SPEC_SCHEMA).write.parquet(f"{scratch_dir}/dataset_specs.parquet")
    schema = "INSPECTION_TYPE string, BOROUGH string, INSPECTION_DATE string, APPROVED_DATE string"
    now = [("Initial", "Queens", "1/1/2021", "1/3/2021"), ("Initial", "QUEENS", "1/1/2021", "1/11/2021"), ("Initial", "Queens", "1/5/2021", None)]
    old = [("Initial", "queens ", "1/9/2021", "1/1/2021"), ("Bait", "Bronx", "1/9/2021", "1/1/2021")]
    spark.createDataFrame(now, schema).write.parquet(f"{scratch_dir}/inspections.parquet")
    spark.createDataFrame(old, schema).write.parquet(f"{scratch_dir}/inspections_archive.parquet")
    got = rows(reports.inspection_approval_lag_days(spark, scratch_dir), "*")
    assert got == [("BRONX", "Bait", 0, None, None, None, 1), ("QUEENS", "Initial", 2, 6.0, 2, 10, 1)]


def test_csv_export_is_cleaned_by_id(spark, scratch_dir):
    from tablescrub.sources.csv import write_csv
    from tablescrub.spec import DatasetSpec

    df = spark.createDataFrame([(1, "3/4/2021", "a\nb"), (2, "junk", "x"), (3, None, "\\N"), (4, "1/1/2021", " ")] + [(5, "1/1/2021", None)] * 8, "id bigint, d string, note string")
    write_csv(df, f"{scratch_dir}/abc.csv")
    specs = [DatasetSpec("abc", "t", date_columns=("d",))]
    out = cleaning.clean_csv_export(spark, specs, scratch_dir, "abc", df.schema, f"{scratch_dir}/out")
    assert dict(out.dtypes) == {"id": "bigint", "d": "date", "note": "string"}
    assert rows(out.where("id < 5"), "*") == [(1, dt.date(2021, 3, 4), "a\nb"), (3, None, "\\N"), (4, dt.date(2021, 1, 1), " ")]
    assert out.where(F.col("note").isNull()).count() == 8
