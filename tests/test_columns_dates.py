"""The mixed-format date rule on hand-made values."""

import datetime as dt

from pyspark.sql import functions as F

from tablescrub.jobs.columns import clean_dates
from tablescrub.operators import rules as ops

D = dt.date
# (raw text, date after the whole rule; "drop" means the row is removed)
DATE_CASES = [
    ("3/4/2021", D(2021, 3, 4)),
    ("03/04/2021 11:59:59 PM", D(2021, 3, 4)),
    ("2021-03-04T23:30:00.000-05:00", D(2021, 3, 4)),
    ("04-MAR-2021", D(2021, 3, 4)),
    ("March 4, 2021", D(2021, 3, 4)),
    ("20210304", D(2021, 3, 4)),
    ("13/04/2021", D(2021, 4, 13)),
    ("3/4/21", D(2021, 3, 4)),
    ("3/4/99", D(1999, 3, 4)),
    ("1965-01-01", D(1965, 1, 1)),
    ("01/01/2040 11:59:59 PM", D(2040, 1, 1)),
    ("Mar 4, 2021", D(2021, 3, 4)),
    ("4 march 2021", D(2021, 3, 4)),
    ("2021/3/4", D(2021, 3, 4)),
    ("3-4-2021", D(2021, 3, 4)),
    ("  2021-03-04  ", D(2021, 3, 4)),
    ("12/31/1964", "drop"),
    ("2040-01-02", "drop"),
    ("02/30/2021", "drop"),
    ("March 2021", "drop"),
    ("N/A", "drop"),
    ("", "drop"),
    (None, None),
]


def frame(spark):
    return spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DATE_CASES)], "id int, v string")


def test_whole_date_rule(spark):
    got = {r.id: r.v for r in clean_dates(frame(spark), "v", min_parse_rate=None).collect()}
    for i, (raw, want) in enumerate(DATE_CASES):
        if want == "drop":
            assert i not in got, raw
        else:
            assert got[i] == want, raw


def test_null_dates_drop_rows_when_asked(spark):
    got = {r.id for r in clean_dates(frame(spark), "v", on_null="drop", min_parse_rate=None).collect()}
    assert len(DATE_CASES) - 1 not in got


def test_standardize_keeps_every_row(spark):
    out = {r.id: r.v for r in ops.standardize_dates(frame(spark), "v").collect()}
    assert len(out) == len(DATE_CASES)
    assert out[0] == "2021-03-04" and out[len(DATE_CASES) - 1] is None
    assert out[16] == "1964-12-31"


def test_parse_rate_check_skips_unreadable_columns(spark):
    df = spark.createDataFrame([(1, "x"), (2, "2021-01-01"), (3, None)], "id int, v string")
    assert sorted(r.v for r in clean_dates(df, "v").collect() if r.v is not None) == ["2021-01-01", "x"]


def test_cast_date_accepts_only_exact_iso(spark):
    df = spark.createDataFrame([("2021-03-04",), ("2021-3-4",), (" 2021-03-04",), ("2021-02-30",), (None,)], "v string")
    got = [r.v for r in ops.cast_date(df, "v").collect()]
    assert got == [D(2021, 3, 4), None, None, None, None]


def test_range_filter_leaves_text_unchanged(spark):
    out = ops.filter_date_range(frame(spark), "v").collect()
    assert {r.v for r in out} >= {"3/4/2021", "1965-01-01"}
    assert "N/A" not in {r.v for r in out}


def test_single_copy_of_the_parser_in_the_cleaning_plan(spark, capsys):
    df = frame(spark).withColumn("v", F.col("v"))
    clean_dates(df, "v", min_parse_rate=None).explain()
    plan = capsys.readouterr().out
    assert plan.count("try_to_date") == 11
