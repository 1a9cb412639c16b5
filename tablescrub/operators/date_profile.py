"""The parse-rate check that decides whether a date column can be cleaned.

All declared date columns of a table are measured in **one** aggregation over
the whole raw input (only those columns are read from columnar files), so the
decision never depends on column order, partitioning or which rows happen to
come first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.functions import dates
from tablescrub.operators.rules import V2, RuleSet, with_dates

DEFAULT_MIN_PARSE_RATE = 0.9


@dataclass(frozen=True)
class DateColumnStats:
    """Counts over one date column."""

    rows: int
    non_null: int
    parsed: int
    in_range: int

    @property
    def parse_rate(self) -> float | None:
        return None if self.non_null == 0 else self.parsed / self.non_null

    def cleanable(self, min_parse_rate: float | None = DEFAULT_MIN_PARSE_RATE) -> bool:
        """False when no value is present or too few parse; a check turned
        off (``min_parse_rate=None``) passes every column."""
        if min_parse_rate is None:
            return True
        rate = self.parse_rate
        return rate is not None and rate >= min_parse_rate


def resolve_columns(columns: Sequence[str], declared: Sequence[str]) -> dict[str, str | None]:
    """Map each declared name to the table column it names, ignoring case."""
    by_lower = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    return {d: by_lower.get(d.lower()) for d in declared}


def _date_aggregates(df: DataFrame, columns: Sequence[str], rules: RuleSet) -> DataFrame:
    parsed = with_dates(df.select(*[F.col("`" + c.replace("`", "``") + "`") for c in columns]),
                        {f"d{i}": c for i, c in enumerate(columns)}, rules.date_patterns)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        d = F.col(f"d{i}")
        aggs += [
            F.count(F.col("`" + c.replace("`", "``") + "`")).alias(f"nn{i}"),
            F.count(d).alias(f"ok{i}"),
            F.count_if(dates.in_date_range(d, rules.date_lo, rules.date_hi)).alias(f"in{i}"),
        ]
    return parsed.agg(*aggs)


def measure_dates(df: DataFrame, columns: Sequence[str], rules: RuleSet = V2) -> dict[str, DateColumnStats]:
    """Counts for each of ``columns`` from one aggregation; only a single row
    of totals reaches the driver."""
    if not columns:
        return {}
    row = _date_aggregates(df, columns, rules).first()
    return {c: DateColumnStats(row["rows"], row[f"nn{i}"], row[f"ok{i}"], row[f"in{i}"]) for i, c in enumerate(columns)}


def profile_dates(
    df: DataFrame,
    declared: Sequence[str],
    rules: RuleSet = V2,
    min_parse_rate: float = DEFAULT_MIN_PARSE_RATE,
) -> DataFrame:
    """One row per declared date column: rows, non-null, parsed and in-range
    counts, the parse rate and whether the column is cleanable.

    A declared name the table lacks gets its row count and zeros. The result
    is computed by one aggregation and reshaped on the cluster with
    ``inline``; nothing is collected.
    """
    resolved = resolve_columns(df.columns, declared)
    present = [c for c in dict.fromkeys(v for v in resolved.values() if v is not None)]
    idx = {c: i for i, c in enumerate(present)}
    totals = _date_aggregates(df, present, rules)
    zero = F.lit(0).cast("bigint")
    structs = []
    for name, actual in resolved.items():
        if actual is None:
            nn = ok = inr = zero
        else:
            i = idx[actual]
            nn, ok, inr = F.col(f"nn{i}"), F.col(f"ok{i}"), F.col(f"in{i}")
        structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("rows").alias("rows"),
                nn.alias("non_null"),
                ok.alias("parsed"),
                inr.alias("in_range"),
            )
        )
    if not structs:
        return totals.select(
            F.lit(None).cast("string").alias("column_name"),
            F.col("rows"),
            *[zero.alias(n) for n in ("non_null", "parsed", "in_range")],
        ).limit(0).withColumn("parse_rate", F.lit(None).cast("double")).withColumn("cleanable", F.lit(False))
    rows = totals.select(F.inline(F.array(*structs)))
    rate = F.when(F.col("non_null") > 0, F.col("parsed") / F.col("non_null"))
    return rows.withColumn("parse_rate", rate.cast("double")).withColumn(
        "cleanable", F.coalesce(F.col("parse_rate") >= F.lit(min_parse_rate), F.lit(False))
    )
