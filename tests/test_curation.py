"""Merging, graph components, fuzzy matching and title fixpoints, each
checked against a brute-force version on small rows built here."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablescrub.functions import text
from tablescrub.jobs import curation
from tablescrub.operators.merge import merge_latest
from tablescrub.operators.reference import connected_components, probe_keys, within_edit_distance
from tablescrub.operators.titles import fixpoint


def test_latest_version_is_order_and_batch_independent(spark):
    d = dt.date
    rows = [
        (1, 10, "Internal", None),
        (2, 10, "Internal", d(2020, 1, 1)),
        (3, 10, "Internal", d(2020, 1, 1)),
        (4, 10, "External", None),
        (5, 11, "Internal", d(2019, 5, 5)),
        (6, 11, "Internal", d(2018, 5, 5)),
    ]
    schema = "posting_id bigint, job_id bigint, posting_type string, posting_updated date"
    df = spark.createDataFrame(rows, schema)
    version = curation.posting_version()
    whole = sorted(merge_latest(None, df, curation.POSTING_KEYS, version).collect())
    assert [r.posting_id for r in whole] == [3, 4, 5]
    a, b = df.where("posting_id % 2 = 0"), df.where("posting_id % 2 = 1")
    step = merge_latest(merge_latest(None, b, curation.POSTING_KEYS, version), a, curation.POSTING_KEYS, version)
    again = merge_latest(step, a, curation.POSTING_KEYS, version)
    assert sorted(step.collect()) == whole and sorted(again.collect()) == whole


def test_upsert_table_rerun_is_harmless(spark, scratch_dir):
    rows = [(1, 10, "Internal", dt.date(2020, 1, 1)), (2, 10, "Internal", dt.date(2021, 1, 1))]
    df = spark.createDataFrame(rows, "posting_id bigint, job_id bigint, posting_type string, posting_updated date")
    path = scratch_dir + "/current"
    first = sorted(curation.upsert_latest(spark, df, path).collect())
    assert sorted(curation.upsert_latest(spark, df, path).collect()) == first == [tuple(rows[1])]


def test_upsert_survives_an_interrupted_merge(spark, scratch_dir):
    schema = "posting_id bigint, job_id bigint, posting_type string, posting_updated date"
    path = scratch_dir + "/current"
    curation.upsert_latest(spark, spark.createDataFrame([(1, 10, "Internal", None)], schema), path)
    fails = spark.createDataFrame([(2, 11, "Internal", None)], schema).withColumn(
        "posting_id", F.raise_error(F.lit("stopped")).cast("bigint")
    )
    with pytest.raises(PySparkException):
        curation.upsert_latest(spark, fails, path)
    third = curation.upsert_latest(spark, spark.createDataFrame([(3, 12, "Internal", None)], schema), path)
    assert sorted(r.posting_id for r in third.collect()) == [1, 3]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, k in edges:
        find(n)
        by_link.setdefault(k, []).append(n)
    for names in by_link.values():
        for other in names[1:]:
            ra, rb = find(names[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    names = [f"N{i:03d}" for i in range(60)]
    # A long chain plus random links, so several rounds are needed.
    edges = [(names[i], f"chain{i}") for i in range(30)] + [(names[i + 1], f"chain{i}") for i in range(29)]
    edges += [(rng.choice(names), f"k{rng.randrange(25)}") for _ in range(40)]
    df = spark.createDataFrame(edges, "name string, link string")
    got = {r.name: r.component for r in connected_components(df, "name", "link").collect()}
    assert got == _union_find(edges)


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_edit_distance_matches_brute_force(spark):
    rng = random.Random(11)
    alphabet = "ABC "
    left = {"".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 7))) for _ in range(60)}
    right = {"".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 7))) for _ in range(60)}
    ldf = spark.createDataFrame([(x,) for x in left], "a string")
    rdf = spark.createDataFrame([(x,) for x in right], "b string")
    got = {(r.a, r.b, r.distance) for r in within_edit_distance(ldf, "a", rdf, "b", 2).collect()}
    want = {(a, b, _lev(a, b)) for a, b in itertools.product(left, right) if 1 <= _lev(a, b) <= 2}
    assert got == want


def test_long_names_match_from_few_keys(spark):
    rng = random.Random(5)
    right = ["".join(rng.choice("ABCDE ") for _ in range(rng.randrange(50, 62))) for _ in range(40)]

    def edited(s):
        for _ in range(rng.randrange(1, 4)):
            i = rng.randrange(len(s))
            s = s[:i] + rng.choice(["", "X", "X" + s[i]]) + s[i + 1 :]
        return s

    left = [edited(s) for s in right for _ in range(5)]
    ldf, rdf = (spark.createDataFrame([(x,) for x in names], f"{c} string") for c, names in (("a", left), ("b", right)))
    got = {(r.a, r.b, r.distance) for r in within_edit_distance(ldf, "a", rdf, "b", 2).collect()}
    assert got == {(a, b, _lev(a, b)) for a, b in itertools.product(left, right) if 1 <= _lev(a, b) <= 2}
    assert len(probe_keys(F.col("a"), 2)) < 20


def _title_v2(s):
    s = s.upper().strip("#?*- ")
    return s[:-1] if s.endswith("(") else s


def test_fixpoint_matches_repeated_application(spark):
    # Made-up titles with trailing marks and parentheses.
    titles = ["Clerk (", "Clerk ((( ", "A (#( ", "?*x- ", "", "(", "Co-op (C#)", "Clerk(\n", "ok"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    fixed = fixpoint(text.title_v2, F.col("t"))
    got = {r.t: (r.v, r.n) for r in df.select("t", fixed["value"].alias("v"), fixed["rounds"].alias("n")).collect()}
    for t in titles:
        v, n = t, 0
        while _title_v2(v) != v:
            v, n = _title_v2(v), n + 1
        assert got[t] == (v, n), t
