"""Counting the rows that keep or break rules written as text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescrub.functions.conditions import Condition, ConditionError


class Rule(NamedTuple):
    name: str
    table: str
    condition: str


RESULT = "rule string, table_name string, passed long, failed long, unknown long, error string"


def check_rules(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``(rule, table_name, passed, failed, unknown, error)``: rows for which each
    rule is true, false or null. A rule that cannot be read has an error and no
    counts, and stops no other. Each table is read once for all its rules."""
    found = {}
    for name, df in tables.items():
        types, ready = {f.name: f.dataType for f in df.schema.fields}, []
        for rule in (r for r in rules if r.table == name):
            try:
                ready.append((rule, Condition(rule.condition, types).column))
            except ConditionError as error:
                found[rule] = (*rule[:2], None, None, None, str(error))
        if ready:
            counts = [F.count_if(c).alias(f"{k}_{n}") for k, (_, held) in enumerate(ready) for n, c in enumerate((held, ~held, held.isNull()))]
            row = df.agg(*counts).first()
            found |= {rule: (*rule[:2], *row[3 * k : 3 * k + 3], None) for k, (rule, _) in enumerate(ready)}
    for rule in rules:
        if rule not in found:
            found[rule] = (*rule[:2], None, None, None, f"no table {rule.table!r}")
    return spark.createDataFrame([found[r] for r in rules], RESULT)
