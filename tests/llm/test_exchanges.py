"""Packing leftovers stay bounded; draws don't depend on partitions."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescrub.llm import importance, packing


def test_lower_bound_never_exceeds_the_best_packing():
    rng = random.Random(1)
    for _ in range(150):
        size = rng.choice([12, 20, 30])
        lengths = [rng.randrange(1, size + 1) for _ in range(rng.randrange(1, 7))]
        fewest = min(
            max(places) + 1
            for places in itertools.product(range(len(lengths)), repeat=len(lengths))
            if set(places) == set(range(max(places) + 1))
            and all(sum(n for n, p in zip(lengths, places) if p == q) <= size for q in set(places))
        )
        assert packing.lower_bound(np.array(lengths), size) <= fewest


@pytest.mark.parametrize("low,high", [(600, 600), (560, 680), (420, 500)])
def test_thirds_and_quarters_of_a_sequence_are_certified(low, high):
    lengths = np.random.default_rng(2).integers(low, high + 1, 12_000)
    left = packing.best_fit(lengths, 2048)[2]
    assert packing.lower_bound(lengths, 2048) >= len(left) - 1


def test_exchanges_are_bounded_and_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(packing, "_GROUP_ROWS", 1600)
    # Lengths whose bound has a gap, so that partitions want to give up much.
    lengths = np.random.default_rng(3).choice([350, 390, 700, 900], 8000)
    df = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = packing.pack(df).toPandas()
    assert sorted(packed.doc_id) == list(range(8000))
    levels = (packed.sequence_id // 2**56).value_counts()
    assert len(levels) > 1 and levels[levels.index.max()] <= 1600 + 16 * 6
    ends = packed.sort_values("offset").groupby("sequence_id").agg(total=("length", "sum"), last=("offset", "max"))
    assert (ends.total <= 2048).all()
    assert len(ends) <= len(packing.best_fit(lengths, 2048)[2]) * 1.01


def test_draws_ignore_partitions_and_keep_their_size(spark):
    rows = [(i % 90, f"word{i % 90} common text {'good' if i % 90 < 30 else 'bad'}") for i in range(180)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = df.where("doc_id < 30").select("doc_id")
    draws = [importance.resample(df.repartition(n, F.rand(n)), wanted, 0.25).toPandas().doc_id.sort_values().tolist() for n in (1, 7)]
    assert draws[0] == draws[1] and len(draws[0]) == 45
