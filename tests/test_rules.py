"""Edge cases of each cleaning rule, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tablescrub.functions import text
from tablescrub.operators import rules as ops
from tablescrub.operators.rules import V1, V2
from tablescrub.spec import DatasetSpec, classify_column


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, {name} string")


BOROUGH_CASES = [
    (" brooklyn ", "BROOKLYN"),
    (" Richmond", "STATEN ISLAND"),
    ("unspecified", "UNSPECIFIED"),
    (None, "UNSPECIFIED"),
    ("  ", None),
    ("\tQUEENS", None),
    ("Richmond Hill", None),
    ("3", None),
    ("The Bronx", None),
    ("", None),
]


def test_borough_rule(spark):
    df = one_column(spark, [v for v, _ in BOROUGH_CASES])
    got = {r.id: r.v for r in ops.clean_category(df, "v").collect()}
    for i, (_, want) in enumerate(BOROUGH_CASES):
        assert got.get(i) == want, BOROUGH_CASES[i]


def test_borough_rule_is_idempotent(spark):
    df = one_column(spark, [v for v, _ in BOROUGH_CASES])
    once = ops.clean_category(df, "v")
    assert sorted(once.collect()) == sorted(ops.clean_category(once, "v").collect())


NUMBER_CASES = [
    ("0", 0.0),
    (" 1e3 ", 1000.0),
    ("473274.17", 473274.15625),
    ("Infinity", math.inf),
    ("-0.01", None),
    ("$5", None),
    ("1,000", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


def test_numeric_rule(spark):
    df = one_column(spark, [v for v, _ in NUMBER_CASES])
    got = {r.id: r.v for r in ops.clean_numeric(df, "v").collect()}
    for i, (_, want) in enumerate(NUMBER_CASES):
        assert got.get(i) == want, NUMBER_CASES[i]


def test_numeric_cast_keeps_every_row_and_nan(spark):
    df = one_column(spark, ["NaN", "-3", "x"])
    rows = {r.id: r.v for r in ops.cast_numeric(df, "v").collect()}
    assert math.isnan(rows[0]) and rows[1] == -3.0 and rows[2] is None
    kept = ops.filter_min(df, "v").collect()
    assert [r.id for r in kept] == [0] and kept[0].v == "NaN"


TEXT_CASES = [
    ("?*Clerk- ", "Clerk", "CLERK", "CLERK"),
    ("#Clerk", "#Clerk", "CLERK", "CLERK"),
    ("Clerk (", "Clerk (", "CLERK ", "CLERK "),
    ("Clerk((", "Clerk((", "CLERK(", "CLERK("),
    ("Clerk(\n", "Clerk(\n", "CLERK(\n", "CLERK"),
    ("Co-op (C#)", "Co-op (C#)", "CO-OP (C#)", "CO-OP (C#)"),
    ('%The "A" Fund"', '%The "A" Fund"', '%THE "A" FUND"', "THE A FUND"),
    ("?*-", "", "", ""),
    (None, None, None, None),
]


def test_text_rules(spark):
    df = one_column(spark, [c[0] for c in TEXT_CASES])
    out = df.select(
        "id",
        text.title_v1(F.col("v")).alias("t1"),
        text.title_v2(F.col("v")).alias("t2"),
        text.normalize_name(F.col("v")).alias("r"),
    ).collect()
    for r in out:
        _, t1, t2, name = TEXT_CASES[r.id]
        assert (r.t1, r.t2, r.r) == (t1, t2, name), TEXT_CASES[r.id]


def test_reference_list_drops_nulls_and_sentences(spark):
    df = one_column(spark, ["A" * 61, "B" * 62, None, "?*", "x"], name="OrganizationName")
    got = sorted(r.Name for r in ops.build_reference_list(df, "OrganizationName").collect())
    assert got == ["", "A" * 61, "X"]


def test_title_v1_is_idempotent_but_v2_is_not(spark):
    df = one_column(spark, ["Clerk (", "?*x- ", "a-"])
    v1 = ops.clean_text(df, "v", V1.title)
    assert sorted(v1.collect()) == sorted(ops.clean_text(v1, "v", V1.title).collect())
    v2 = ops.clean_text(df, "v", V2.title)
    assert sorted(v2.collect()) != sorted(ops.clean_text(v2, "v", V2.title).collect())


@pytest.mark.parametrize(
    "name,want",
    [
        ("POSTING DATE", "DATE"),
        ("Rate Date", "DATE"),
        ("Start Date", "NONE"),
        ("Borough Rate", "BOROUGH"),
        ("BORO", "NONE"),
        ("Title Salary", "NUMERIC"),
        ("Corporate Name", "NUMERIC"),
        ("Salary Frequency", "NONE"),
        ("Hours/Shift", "NONE"),
        ("salary frequency", "NUMERIC"),
        ("Title No.", "TITLE"),
    ],
)
def test_classify_column(name, want):
    assert classify_column(name, ["Posting Date", "Rate Date"]) == want


def test_override_replaces_category():
    spec = DatasetSpec("x", "t", overrides={"CorporateStatus": "NONE"})
    assert classify_column("CorporateStatus", spec.date_columns, spec.overrides) == "NONE"
    assert classify_column("CorporateStatus") == "NUMERIC"


def test_dotted_column_names_are_quoted(spark):
    df = spark.createDataFrame([(" queens",)], "`Work.Borough` string")
    assert ops.clean_category(df, "Work.Borough").collect()[0][0] == "QUEENS"


def test_dates_of_other_types_are_read(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 3, 4), dt.datetime(2021, 3, 4, 1, 2, 3), 20210304)], "d date, ts timestamp, n int"
    )
    out = ops.standardize_dates(ops.standardize_dates(ops.standardize_dates(df, "d"), "ts"), "n").collect()[0]
    assert tuple(out) == ("2021-03-04", "2021-03-04", "2021-03-04")
