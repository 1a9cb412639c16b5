"""Whole-table cleaning: plan shape, partition of the input, odd rows,
restartable multi-dataset runs."""

import os

import pytest
from pyspark.sql import functions as F

from tablescrub.jobs import cleaning, common
from tablescrub.operators.date_profile import profile_dates
from tablescrub.plans.batch import clean_many, clean_many_resumable
from tablescrub.plans.clean import clean_table, quarantine_rows
from tablescrub.sources.tables import TableCatalog
from tablescrub.spec import DatasetSpec


def test_cleaning_plan_is_one_narrow_stage(spark, sf001, capsys):
    ds = common.load_dataset(spark, sf001, common.SERVICE_REQUESTS)
    clean_table(ds.raw, ds.spec).df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert plan.count("try_to_date") == 6 * 11
    # One copy of the preparation (time cut and two year expansions) per date column.
    assert plan.count("regexp_replace") == 6 * 3


def test_kept_and_quarantined_rows_partition_the_input(spark, data_root):
    odd = os.path.join(data_root, "odd")
    ds = common.load_dataset(spark, odd, common.PAYROLL)
    result = clean_table(ds.raw, ds.spec)
    rejected = quarantine_rows(ds.raw, result.plan)
    assert result.df.count() + rejected.count() == ds.raw.count()
    assert rejected.where(F.size("failed_columns") == 0).count() == 0
    assert rejected.drop("failed_columns").exceptAll(ds.raw).count() == 0


def test_cleaning_is_independent_of_column_order(spark, sf001):
    ds = common.load_dataset(spark, sf001, common.JOB_POSTINGS)
    a = clean_table(ds.raw, ds.spec).df
    reordered = ds.raw.select(*reversed(ds.raw.columns))
    b = clean_table(reordered, ds.spec).df.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_date_profile_reports_missing_columns(spark):
    df = spark.createDataFrame([("2021-01-01",), ("x",), (None,)], "d string")
    rows = {r.column_name: r for r in profile_dates(df, ["D", "nope"]).collect()}
    assert (rows["D"].rows, rows["D"].non_null, rows["D"].parsed) == (3, 2, 1)
    assert rows["D"].cleanable is False and rows["D"].parse_rate == 0.5
    assert (rows["nope"].rows, rows["nope"].non_null, rows["nope"].cleanable) == (3, 0, False)


def test_skipped_date_column_keeps_raw_text(spark):
    df = spark.createDataFrame([("junk",), ("2021-01-01",), ("more junk",)], "d string")
    result = clean_table(df, DatasetSpec("t", "t", date_columns=("d",)))
    assert result.skipped_date_columns == ["d"]
    assert dict(result.df.dtypes)["d"] == "string" and result.df.count() == 3


def test_clean_job_rerun_replaces_output(spark, sf001):
    first = cleaning.clean_nonprofits(spark, sf001).count()
    assert cleaning.clean_nonprofits(spark, sf001).count() == first


def _write_tables(spark, root):
    t1 = spark.createDataFrame([(1, "3/4/2021", " queens"), (2, "N/A", "x"), (3, None, None)], "id int, d string, Borough string")
    t2 = spark.createDataFrame([(1, "10"), (2, "-1"), (2, "10")], "id int, salary string")
    t1.write.parquet(os.path.join(root, "t1.parquet"))
    t2.write.parquet(os.path.join(root, "t2.parquet"))
    return [
        DatasetSpec("a", "t1", date_columns=("d",)),
        DatasetSpec("b", "t2"),
        DatasetSpec("c", "missing_table"),
    ]


def test_clean_many_records_failures_and_goes_on(spark, scratch_dir):
    specs = _write_tables(spark, scratch_dir)
    out = {r.dataset_id: r for r in clean_many(spark, TableCatalog(spark, scratch_dir), specs, scratch_dir + "/out").collect()}
    assert (out["a"].rows_in, out["a"].rows_out, out["a"].status) == (3, 2, "ok")
    assert (out["b"].rows_in, out["b"].rows_out) == (3, 2)
    assert out["c"].status == "failed" and out["c"].rows_in is None


def test_resumed_run_skips_finished_and_discards_partial_output(spark, scratch_dir):
    specs = _write_tables(spark, scratch_dir)
    catalog = TableCatalog(spark, scratch_dir)
    run = scratch_dir + "/run"

    class Stopping(TableCatalog):
        def read(self, name):
            if name == "t2":
                raise RuntimeError("stopped")
            return super().read(name)

    with pytest.raises(RuntimeError):
        clean_many_resumable(spark, Stopping(spark, scratch_dir), specs, run, max_parallel=1)
    # The interrupted second dataset left a partial file behind.
    tables = run + "/run-00000001/tables"
    spark.createDataFrame([(99, 99.0)], "id int, salary float").write.parquet(tables + "/b")
    records = {r.dataset_id: r for r in clean_many_resumable(spark, catalog, specs, run).collect()}
    assert records["a"].attempt != records["b"].attempt == records["c"].attempt
    assert sorted(r.id for r in spark.read.parquet(tables + "/b").collect()) == [1, 2]
    assert (records["b"].rows_in, records["b"].rows_out, records["c"].status) == (3, 2, "failed")


def test_a_finished_run_is_followed_by_a_fresh_one(spark, scratch_dir):
    specs = _write_tables(spark, scratch_dir)
    catalog = TableCatalog(spark, scratch_dir)
    first = clean_many_resumable(spark, catalog, specs, scratch_dir + "/run")
    spark.createDataFrame([(7, "5")], "id int, salary string").write.mode("append").parquet(scratch_dir + "/t2.parquet")
    second = clean_many_resumable(spark, catalog, specs, scratch_dir + "/run")
    rows = [{r.dataset_id: r.rows_in for r in run.collect()} for run in (first, second)]
    assert rows == [{"a": 3, "b": 3, "c": None}, {"a": 3, "b": 4, "c": None}]


def test_title_rule_runs_after_the_filter_and_only_if_read(spark, capsys):
    df = spark.createDataFrame([(" clerk(", "5"), ("x", "-1")], "job_title string, salary string")
    cleaned = clean_table(df, DatasetSpec("t", "t")).df
    assert [tuple(r) for r in cleaned.collect()] == [("CLERK", 5.0)]
    cleaned.groupBy("salary").count().explain()
    assert "upper" not in capsys.readouterr().out
