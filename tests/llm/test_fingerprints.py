"""Fingerprints of passages held against plain Python, and the plans they make."""

import random

from pyspark.sql import functions as F

from tablescrub.llm import decontaminate as dc


def test_a_bit_is_set_if_over_half_of_the_shingles_have_it(spark):
    rng = random.Random(3)
    sets = [[rng.randrange(-(1 << 63), 1 << 63) for _ in range(n)] for n in (1, 2, 5, 40)]
    sets.append([sets[0][0]] * 3 + sets[1])  # repeats count each time
    df = spark.createDataFrame([(s,) for s in sets], "s array<long>")
    for row in df.select("s", dc.fingerprint_of(F.col("s")).alias("found")).collect():
        wanted = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in row.s) > len(row.s))
        assert row.found % (1 << 64) == wanted


def test_plans_stay_small_enough_for_a_small_driver(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, f"before {text} after")], "doc_id long, text string")
    found = dc.find_passages(df, spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert [(r.doc_id, r.start) for r in found.collect()] == [(1, 1)]
    size = len(found._jdf.queryExecution().analyzed().toJSON())
    assert size < 500_000, size
