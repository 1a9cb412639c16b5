"""Single values and tables at the edges of the rules."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tablescrub.functions.dates import parse_prepared, prepare_date
from tablescrub.jobs.reports import top_by_total
from tablescrub.plans.batch import clean_many
from tablescrub.sources.tables import TableCatalog
from tablescrub.spec import DatasetSpec


def test_two_digit_years_split_at_65(spark):
    years = {"59": 2059, "60": 2060, "64": 2064, "65": 1965, "99": 1999}
    df = spark.createDataFrame([(f"12/31/{y}",) for y in years], "d string")
    got = [r[0] for r in df.select(parse_prepared(prepare_date(F.col("d")))).collect()]
    assert got == [dt.date(y, 12, 31) for y in years.values()]


def test_an_unreadable_table_fails_alone(spark, scratch_dir):
    spark.createDataFrame([("1", "x")], "base_salary string, note string").write.parquet(f"{scratch_dir}/good.parquet")
    os.mkdir(f"{scratch_dir}/bad.parquet")
    with open(f"{scratch_dir}/bad.parquet/part-0.parquet", "wb") as f:
        f.write(b"PAR1 not a table PAR1")
    specs = [DatasetSpec(n, n) for n in ("bad", "good", "missing")]
    out = clean_many(spark, TableCatalog(spark, scratch_dir), specs, f"{scratch_dir}/out")
    assert {r.dataset_id: r.status for r in out.collect()} == {"bad": "failed", "good": "ok", "missing": "failed"}


def test_rows_without_a_total_rank_last(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", None), ("c", 5.0), ("d", None)], "t string, n double")
    assert {r.t: r["rank"] for r in top_by_total(df, "n", 3).collect()} == {"c": 1, "a": 2, "b": 3, "d": 3}
    assert {r.t for r in top_by_total(df, "n", 2).collect()} == {"c", "a"}
