"""Written rules and stored profiles on small made-up rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tablescrub.functions.conditions import Condition, ConditionError
from tablescrub.functions.numeric import to_number
from tablescrub.jobs.quality import discover_categories
from tablescrub.operators.constraints import Rule, check_rules
from tablescrub.operators.history import add_rows, profile_periods


@pytest.fixture
def table(spark):
    rows = [("5", " a ", 1, "01/02/2021", math.nan), ("x", "", None, "2021-01-02", 1.0), (None, None, 3, "junk", None)]
    return spark.createDataFrame(rows, "pay string, `Name` string, code int, day string, f double")


@pytest.mark.parametrize(
    "condition,values",
    [
        ("number(pay) >= 5", [True, None, None]),
        ("not (name is null or length(trim(name)) = 0)", [True, False, False]),
        ("code = 1 or code = 3 and pay = 'x'", [True, None, None]),
        ("(code = 1 or code = 3) and f > 1000", [True, False, None]),
        ("date(day) = '2021-01-02'", [True, True, None]),
        ("f <> -1.5 AND Pay is not null", [True, True, False]),
        ("name = 'it''s'", [False, False, None]),
    ],
)
def test_conditions_follow_sql(table, condition, values):
    column = Condition(condition, {f.name: f.dataType for f in table.schema}).column
    assert [r[0] for r in table.coalesce(1).select(column).collect()] == values


@pytest.mark.parametrize("bad", ["", "code", "code >", "code > 'x'", "code = 1 code", "exec(pay) = 'x'", "nothing = 1", "pay; drop", "not", "(code = 1", "length(code) = 1", "code = 1 or 2", "is null", "'open"])
def test_unreadable_conditions_say_why(table, bad):
    with pytest.raises(ConditionError, match="."):
        Condition(bad, {f.name: f.dataType for f in table.schema})


def test_an_invalid_rule_stops_no_other(spark, table):
    rules = [Rule("a", "t", "code > 1"), Rule("b", "t", "sleep(1) = 1"), Rule("c", "nowhere", "x = 1"), Rule("d", "t", "code is null")]
    found = {r.rule: r for r in check_rules(spark, {"t": table}, rules).collect()}
    assert [tuple(found["a"])[2:], tuple(found["d"])[2:]] == [(1, 1, 1, None), (1, 2, 0, None)]
    assert found["b"].passed is None and "sleep" in found["b"].error and "nowhere" in found["c"].error


def test_numbers_written_as_code_are_text(spark):
    texts = ["5d", "5F", "0x1p3", "5", " 5.5 ", "-1e3", "Infinity", "NaN", ".5", "five", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    got = [r[0] for r in df.select(to_number(F.col("t"))).collect()]
    assert got[:7] == [None, None, None, 5.0, 5.5, -1000.0, math.inf] and math.isnan(got[7]) and got[8:] == [0.5, None, None, None]


def test_stored_profiles_answer_any_period(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(dt.date(2020 + k % 3, 1 + k % 12, 3), rng.choice((None, f"v{rng.randrange(5000)}")), rng.choice((math.nan, 0.0, -0.0))) for k in range(9000)]
    df = spark.createDataFrame(rows, "day date, v string, f double")
    add_rows(df, F.col("day"), f"{scratch_dir}/once")
    for part in (df.where("month(day) < 7"), df.where("month(day) >= 6 and month(day) <> 6"), df.limit(0)):
        add_rows(part, F.col("day"), f"{scratch_dir}/parts")
    once = {tuple(r)[:2]: tuple(r)[2:] for r in profile_periods(spark, f"{scratch_dir}/once").collect()}
    parts = {tuple(r)[:2]: tuple(r)[2:] for r in profile_periods(spark, f"{scratch_dir}/parts").collect()}
    assert once == parts
    months = sorted({d.replace(day=1) for d, _, _ in rows})
    assert set(once) == {(m, c) for m in months for c in df.columns}
    for month in months:
        own = [r for r in rows if 0 <= (month.year - r[0].year) * 12 + month.month - r[0].month < 12]
        different = len({v for _, v, _ in own} - {None})
        count, nulls, estimate = once[month, "v"]
        assert (count, nulls) == (len(own), sum(v is None for _, v, _ in own)) and abs(estimate - different) <= max(2, 0.05 * different)
        assert once[month, "f"][2] == 2


def test_columns_are_told_by_their_values(spark):
    rows = [("1/2/2020", "bronx ", "x", 1, None)] * 9 + [("soon", "Queens", "2020-01-01", 2, " "), (" ", None, "", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d int, e string").withColumn("f", F.lit("2020-01-02 03:04:05").cast("timestamp_ntz"))
    assert {tuple(r) for r in discover_categories(df).collect()} == {
        ("a", 10, 0.9, 0.0, "DATE"),
        ("b", 10, 0.0, 1.0, "BOROUGH"),
        ("c", 10, 0.1, 0.0, None),
        ("d", 10, 0.0, 0.0, None),
        ("e", 0, None, None, None),
        ("f", 11, 1.0, 0.0, "DATE"),
    }
