"""Near-duplicate documents by SimHash and the general pigeonhole principle.

Fingerprints within ``max_distance`` bits of each other are found without
comparing all pairs. The bits are dealt into parts, correlated bits together,
and part ``i`` gets a threshold ``t_i``. If the thresholds add up to
``max_distance - parts + 1``, any two close fingerprints agree on some part
up to its threshold (Qin et al., "GPH: Similarity Search in Hamming Space",
2018). The thresholds are allocated by dynamic programming on the number of
candidates expected from the bit statistics of all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.operators.components import connected_components
from tablescrub.scratch import Scratch

BITS = 64
_HASH_SEED = 42
_BLOCK = 1 << 16  # shingles hashed at a time, so that a very long text needs no more memory


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text, as a signed number; 0 without any word.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles
    count every time. A bit is set if it is set in over half the hashes.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        return int(np.uint64(xxhash.xxh64_intdigest(b" ".join(words), _HASH_SEED)).view(np.int64))
    total = len(words) - shingle_words + 1
    counts = np.zeros(BITS, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, _BLOCK):
        end = min(total, start + _BLOCK)
        rows = zip(*(words[start + k : end + k] for k in range(shingle_words)))
        hashes = np.fromiter((digest(join(row), _HASH_SEED) for row in rows), np.uint64, end - start)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


@dataclass(frozen=True)
class Part:
    """Some bits of the fingerprint and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int


def bit_statistics(prints: DataFrame, name: str) -> tuple[int, np.ndarray]:
    """The number of fingerprints and how often each pair of bits is set
    together, over all of them: 64 by 64 sums, whatever the table's size."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch[name].to_numpy(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            sums += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": sums.ravel()})

    cells = prints.select(name).mapInPandas(add_up, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    sums = np.zeros(BITS * BITS)
    for cell, n in cells.collect():
        sums[cell] = n
    return prints.count(), sums.reshape(BITS, BITS)


def _group_bits(sums: np.ndarray, count: int, parts: int) -> list[list[int]]:
    """Deal the bits into parts of about equal width: each part starts from a
    free bit and takes the free bits most correlated with those it has."""
    share = np.diag(sums) / max(1, count)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    correlation = np.abs((sums / max(1, count) - np.outer(share, share)) / np.outer(spread, spread))
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            best = max(sorted(free), key=lambda b: correlation[b, group].mean())
            group.append(best)
            free.discard(best)
        groups.append(sorted(group))
    return groups


def _agreement(sums: np.ndarray, count: int, bits: list[int], most: int) -> list[float]:
    """Chance that two unrelated fingerprints differ in at most 0, 1, ... of
    ``bits``, with correlated bits counting for less."""
    share = np.diag(sums)[bits] / max(1, count)
    differ = np.clip(2 * share * (1 - share), 1e-6, 1)
    chance = np.array([1.0])
    for p in differ:
        chance = np.convolve(chance, [1 - p, p])
    together = sums[np.ix_(bits, bits)] / max(1, count) - np.outer(share, share)
    spread = np.sqrt(np.clip(share * (1 - share), 1e-9, None))
    independent = len(bits) ** 2 / max(len(bits), float(((together / np.outer(spread, spread)) ** 2).sum()))
    return [float(min(1.0, chance[: t + 1].sum()) ** (independent / len(bits))) for t in range(most + 1)]


def plan_parts(count: int, sums: np.ndarray, max_distance: int) -> list[Part]:
    """The parts and thresholds with the least expected work, which is probes
    made plus candidates met. A threshold of -1 leaves a part out."""
    best: tuple[float, list[Part]] | None = None
    count = max(1, count)  # a probe is never free, not even into an empty table
    for parts in range(1, max_distance + 2):
        groups = _group_bits(sums, count, parts)
        budget = max_distance - parts + 1
        # Thresholds are shifted by one, so that "left out" is 0 and the sum is budget + parts.
        plans: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for bits in groups:
            agree = _agreement(sums, count, bits, budget + parts - 1)
            following: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, budget + parts - used):
                    probes = sum(comb(len(bits), k) for k in range(t + 1))
                    work = cost + (count * probes + count * count / 2 * agree[t] if t >= 0 else 0.0)
                    if used + t + 1 not in following or work < following[used + t + 1][0]:
                        following[used + t + 1] = (work, (*chosen, t))
            plans = following
        cost, chosen = plans[budget + parts]
        if best is None or cost < best[0]:
            best = (cost, [Part(tuple(b), t) for b, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _mask(bits: tuple[int, ...]) -> int:
    return int(np.uint64(sum(1 << b for b in bits)).view(np.int64))


def close_pairs(prints: DataFrame, name: str, max_distance: int) -> DataFrame:
    """``(low, high)``: distinct fingerprints at most ``max_distance`` bits
    apart. ``prints`` holds each fingerprint once."""
    parts = plan_parts(*bit_statistics(prints, name), max_distance)
    own = [F.struct(F.lit(i).alias("part"), F.col(name).bitwiseAND(F.lit(_mask(p.bits))).alias("value")) for i, p in enumerate(parts)]
    probes = [
        F.struct(F.lit(i).alias("part"), F.col(name).bitwiseAND(F.lit(_mask(p.bits))).bitwiseXOR(F.lit(_mask(flip))).alias("value"))
        for i, p in enumerate(parts)
        for k in range(p.threshold + 1)
        for flip in combinations(p.bits, k)
    ]
    index = prints.select(F.col(name).alias("low"), F.inline(F.array(*own)))
    asked = prints.select(F.col(name).alias("high"), F.inline(F.array(*probes)))
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_distance
    return index.join(asked, ["part", "value"]).where((F.col("low") < F.col("high")) & near).select("low", "high")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(id_col, fingerprint long, component_id)`` for every row of ``df``.

    Rows whose fingerprints are at most ``max_distance`` bits apart, directly
    or through other rows, share a component, named by its smallest id. Equal
    texts have equal fingerprints and meet in one aggregation before any
    pair is looked for, so large groups of copies cost no pairs. Null and
    empty texts have fingerprint zero and are linked like any other. Rows with
    a null id get a component of the others they are close to; it is null only
    if all of its ids are. Other columns of ``df`` are not read.
    """
    scratch = Scratch(df.sparkSession)
    prints = scratch.keep(df.select(F.col(id_col).alias("__id"), simhash(F.col(text_col), shingle_words).alias("__print")))
    firsts = scratch.keep(prints.groupBy("__print").agg(F.min("__id").alias("__first")))
    components = connected_components(close_pairs(firsts, "__print", max_distance), "low", "high")
    groups = firsts.join(components.withColumnRenamed("node", "__print"), "__print", "left").withColumn(
        "component", F.coalesce("component", "__print")
    )
    named = groups.groupBy("component").agg(F.min("__first").alias("component_id"))
    classes = groups.join(named, "component").select("__print", "component_id")
    return prints.join(classes, "__print").select(F.col("__id").alias(id_col), F.col("__print").alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near
    duplicates, over three-word shingles at up to three differing bits."""
    grouped = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, max_distance=3)
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
