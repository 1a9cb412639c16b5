"""CSV round trips, single-file export, sample sizes and sampling laws."""

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablescrub.functions.sampling import sample_size
from tablescrub.jobs import sampling
from tablescrub.operators.sampling import draw_sample
from tablescrub.sources.csv import read_csv, write_csv

EDGE_VALUES = [" a ", "", None, 'x "q", y', "l1\nl2", "\ttab\t", "\\", "\\N", "\\\\N", "trailing\n"]


def test_csv_round_trip_keeps_every_value(spark, scratch_dir):
    df = spark.createDataFrame(list(enumerate(EDGE_VALUES)), "id int, v string")
    path = os.path.join(scratch_dir, "rt")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_write_refuses_to_replace_unless_asked(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    path = os.path.join(scratch_dir, "once")
    write_csv(df, path)
    with pytest.raises(AnalysisException):
        write_csv(df, path)
    write_csv(df, path, mode="overwrite")


def test_single_file_export_has_one_header(spark, scratch_dir):
    df = spark.range(100).select(F.col("id").cast("string").alias("Name")).repartition(4)
    path = os.path.join(scratch_dir, "single")
    write_csv(df, path, single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines.count("Name") == 1 and len(lines) == 101


def test_inferred_types(spark, scratch_dir):
    df = spark.createDataFrame(
        [("2021-03-04", "2021-03-04T01:02:03.000", "03/04/2021", "20210304")], "a string, b string, c string, d string"
    )
    path = os.path.join(scratch_dir, "infer")
    write_csv(df, path)
    types = dict(read_csv(spark, path, infer=True).dtypes)
    assert types == {"a": "date", "b": "timestamp", "c": "string", "d": "int"}


# Row counts and audit sample sizes of fourteen city datasets (95% confidence, 8-point margin).
KNOWN_SIZES = [
    (2915, 143), (825691, 150), (2018180, 150), (1147, 133), (665, 123), (3023, 143), (104316, 150),
    (3406, 144), (29953, 149), (155, 76), (14, 13), (197, 85), (2097151, 150), (74881, 150), (0, 0),
]


def test_sample_sizes(spark):
    df = spark.createDataFrame([(n,) for n, _ in KNOWN_SIZES], "n bigint")
    got = [r.s for r in df.select(sample_size(F.col("n")).alias("s")).collect()]
    assert got == [s for _, s in KNOWN_SIZES]


def test_keyed_sample_ignores_partitioning_and_order(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r.k for r in draw_sample(df, 0.05, key="k").collect()}
    b = {r.k for r in draw_sample(df.repartition(7).orderBy(F.rand(3)), 0.05, key="k").collect()}
    assert a == b and 150 < len(a) < 350


def test_bernoulli_sample_is_a_sub_multiset_within_bounds(spark, sf001):
    payroll = spark.read.parquet(os.path.join(sf001, "payroll.parquet"))
    sample = sampling.sample_bernoulli(spark, sf001)
    n, got = payroll.count(), sample.count()
    target = sample_size(F.lit(n)).cast("double")
    f = spark.range(1).select(target).first()[0] / n
    assert abs(got - f * n) <= 5 * math.sqrt(f * n * (1 - f))
    assert sample.exceptAll(payroll).count() == 0
