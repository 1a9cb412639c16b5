"""Probabilistic record linkage: which known entity a record belongs to.

After Fellegi and Sunter ("A Theory for Record Linkage", 1969). A record and an
entity agree or differ in each field. How often unrelated ones agree follows
from how many entities hold a value. How often related ones agree isn't known;
expectation-maximisation learns it from the records themselves, without labels.
If one entity alone holds a value, only chance can bring a stranger with the
same one; that chance is taken from how often entities share values at all.

Only pairs that share a telling key are formed: a key held by more than
``MAX_HOLDERS`` entities says too little to choose between them, so it counts
only together with another field. Agreement is looked up by value, so an
entity with very many records costs no more than its different values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.scratch import Scratch

MAX_HOLDERS = 20
_ROUNDS = 100
_UNSEEN = 0.01  # other holders of a value to expect even where none was seen


@dataclass(frozen=True)
class Weights:
    """What was learnt: ``prior`` is the chance that any record and any entity
    belong together, ``related`` and ``unrelated`` the chances to agree."""

    prior: float
    related: dict[str, float]
    unrelated: dict[str, float]
    entities: int


def _values(df: DataFrame, ident: str, fields: Mapping[str, Column]) -> DataFrame:
    """``(ident, field, value)``; missing values have no row."""
    cells = F.inline(F.array(*[F.struct(F.lit(name).alias("field"), F.xxhash64(c).alias("value"), c.isNotNull().alias("__known")) for name, c in fields.items()]))
    return df.select(ident, cells).where("__known").drop("__known")


def _keys(df: DataFrame, ident: str, fields: Mapping[str, Column], keys: Sequence[Sequence[str]]) -> DataFrame:
    """``(ident, key)``, one for each combination of fields without a missing one."""
    made = [
        F.when(F.greatest(*[fields[f].isNull() for f in key], F.lit(False)), None).otherwise(F.xxhash64(F.lit(k), *[fields[f] for f in key]))
        for k, key in enumerate(keys)
    ]
    return df.select(ident, F.explode(F.array(*made)).alias("key")).where(F.col("key").isNotNull()).distinct()


def compare(
    records: DataFrame, record: str, known: DataFrame, entity: str, fields: Mapping[str, Column], keys: Sequence[Sequence[str]]
) -> DataFrame:
    """``(record, entity, *fields, share)`` for each pair with a common key.

    A field is true if any of the entity's records has the same value, false
    if none has, and null if the record lacks it. ``share`` is the binary
    logarithm, rounded down, of how many entities hold the record's value of
    the first field.
    """
    held = _keys(known, entity, fields, keys)
    telling = held.groupBy("key").count().where(F.col("count") <= MAX_HOLDERS).select("key")
    pairs = _keys(records, record, fields, keys).join(held.join(telling, "key"), "key").select(record, entity).distinct()
    values = _values(known, entity, fields).distinct()
    holders = values.groupBy("field", "value").agg(F.floor(F.log2(F.count(F.lit(1)))).cast("int").alias("share"))
    mine = _values(records, record, fields).join(holders, ["field", "value"], "left")
    cells = pairs.join(mine, record).join(values.withColumn("__same", F.lit(True)), [entity, "field", "value"], "left")
    first = next(iter(fields))
    return cells.groupBy(record, entity).agg(
        *[F.max(F.when(F.col("field") == f, F.coalesce("__same", F.lit(False)))).alias(f) for f in fields],
        F.coalesce(F.max(F.when(F.col("field") == first, F.col("share"))), F.lit(0)).alias("share"),
    )


def learn(pairs: DataFrame, records: int, known: DataFrame, entity: str, fields: Mapping[str, Column]) -> Weights:
    """Expectation-maximisation over comparison patterns. There are at most
    three outcomes a field and one for each doubling of ``share``, so the
    driver gets a small table of counts whatever the number of pairs."""
    names = list(fields)
    entities = max(1, known.select(entity).distinct().count())
    held = _values(known, entity, fields).distinct().groupBy("field", "value").count()
    # Holders of the first field are counted value by value, in ``share``; to them comes the chance of one more, not seen yet.
    one_more = F.avg((F.col("count") > 1).cast("double"))
    others = F.sum(F.col("count") * (F.col("count") - 1)) / F.sum("count")
    sums = held.groupBy("field").agg(F.when(F.col("field") == names[0], one_more).otherwise(others).alias("others")).collect()
    chances = {r.field: min((r.others + _UNSEEN) / entities, 0.99) for r in sums}
    unrelated = {f: chances.get(f, 0.5) for f in names}
    rows = pairs.groupBy(*names, "share").count().orderBy(*names, "share").collect()
    if not rows:
        return Weights(0.0, {f: 0.9 for f in names}, unrelated, entities)
    seen = np.array([[-1.0 if r[f] is None else float(r[f]) for f in names] for r in rows])
    count = np.array([r["count"] for r in rows], float)
    by_chance = np.tile([unrelated[f] for f in names], (len(rows), 1))
    by_chance[:, 0] = np.minimum((2.0 ** np.array([r.share for r in rows]) - 1) / entities + unrelated[names[0]], 0.99)
    all_pairs = float(max(records, 1)) * entities
    # The first guess: a record belongs to one of the entities that share its first field.
    match = count * (seen[:, 0] > 0) / 2.0 ** np.array([r.share for r in rows])
    for _ in range(_ROUNDS):
        # Pairs that were not formed count as unrelated.
        prior = min(max(match.sum() / all_pairs, 1e-15), 0.5)
        related = ((match[:, None] * (seen > 0)).sum(axis=0) + 1) / ((match[:, None] * (seen >= 0)).sum(axis=0) + 2)
        ratio = np.where(seen < 0, 1.0, np.where(seen > 0, related / by_chance, (1 - related) / (1 - by_chance))).prod(axis=1)
        match = count * prior * ratio / (prior * ratio + 1 - prior)
    return Weights(float(prior), dict(zip(names, related.tolist())), unrelated, entities)


def propose(pairs: DataFrame, record: str, entity: str, weights: Weights, least: float = 0.5) -> DataFrame:
    """``(record, entity, probability)``: the likeliest entity of each record,
    weighed against all its others and against none, if at least ``least``
    likely. Above one half there can be no tie."""
    odds = F.lit(weights.prior / (1 - weights.prior))
    for k, (name, related) in enumerate(weights.related.items()):
        chance = F.lit(weights.unrelated[name])
        if k == 0:
            chance = F.least((F.pow(F.lit(2.0), "share") - 1) / weights.entities + chance, F.lit(0.99))
        odds = odds * F.when(F.col(name), related / chance).when(~F.col(name), (1 - related) / (1 - chance)).otherwise(1.0)
    best = pairs.withColumn("__odds", odds).groupBy(record).agg(
        F.max(F.struct("__odds", entity)).alias("__best"), F.sum("__odds").alias("__all")
    )
    chosen = best.select(record, F.col(f"__best.{entity}").alias(entity), (F.col("__best.__odds") / (1 + F.col("__all"))).alias("probability"))
    return chosen.where(F.col("probability") >= least)


def link(
    records: DataFrame, record: str, known: DataFrame, entity: str, fields: Mapping[str, Column], keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Learn from the given records and propose an entity for each; see
    :func:`propose`. ``record`` must be unique; ``known`` may hold any number
    of records per entity."""
    pairs = Scratch(records.sparkSession).keep(compare(records, record, known, entity, fields, keys))
    return propose(pairs, record, entity, learn(pairs, records.count(), known, entity, fields))
