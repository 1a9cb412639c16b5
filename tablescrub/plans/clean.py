"""Whole-table cleaning: classify every column, apply its rule, keep the rows
that pass every rule.

Plan shape
----------
Each column's rule reads only its own column, so the whole table is cleaned by
**one projection and one filter**: a narrow, shuffle-free stage that runs in
whole-stage code generation with no Python worker.

Catalyst would normally push the filter below the projection by copying the
projected expressions into it, which evaluates the date parser three times
per value. The cleaned values are therefore produced by a one-row generator,
``inline(array(struct(...)))``, which predicates cannot be pushed through:
each value is computed once and the filter reads the generated fields.
Columns without a rule stay outside the generator, so column pruning and
filter pushdown on them still reach the scan. So do columns whose rule never
drops a row (titles): their values are computed after the filter, for kept
rows only, and not at all when nothing reads them.

The only extra work is the date check: one aggregation over the raw date
columns (see :mod:`tablescrub.operators.date_profile`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.operators.date_profile import DateColumnStats, measure_dates
from tablescrub.operators.rules import V2, ColumnRule, DateOptions, RuleSet, apply_stages, qcol, rule_for
from tablescrub.sources.csv import read_csv, write_csv
from tablescrub.spec import DATE, NONE, DatasetSpec, classify_columns

_PREFIX = "__tablescrub_"


@dataclass
class RulePlan:
    """The rules chosen for one table, before they are applied."""

    columns: list[str]
    categories: dict[str, str]
    rules: dict[str, ColumnRule]
    date_stats: dict[str, DateColumnStats] = field(default_factory=dict)
    skipped_date_columns: list[str] = field(default_factory=list)


def plan_rules(
    df: DataFrame,
    spec: DatasetSpec,
    rules: RuleSet = V2,
    date_options: DateOptions = DateOptions(),
) -> RulePlan:
    """Classify the columns of ``df``, run the date check, and pick each
    column's rule. A date column that fails its check gets no rule and keeps
    its raw values."""
    categories = classify_columns(df.columns, spec)
    date_cols = [c for c, k in categories.items() if k == DATE]
    stats: dict[str, DateColumnStats] = {}
    skipped: list[str] = []
    if date_cols and date_options.min_parse_rate is not None:
        stats = measure_dates(df, date_cols, rules)
        skipped = sorted(c for c in date_cols if not stats[c].cleanable(date_options.min_parse_rate))
    chosen: dict[str, ColumnRule] = {}
    for c, k in categories.items():
        if k == NONE or c in skipped:
            continue
        r = rule_for(k, df.schema[c].dataType, rules, date_options.on_null)
        if r is not None:
            chosen[c] = r
    return RulePlan(list(df.columns), categories, chosen, stats, skipped)


@dataclass
class Evaluated:
    """Rule values computed once per row, ready to filter or reshape."""

    frame: DataFrame
    plan: RulePlan
    keeps: dict[str, Column]
    values: dict[str, Column]
    raws: dict[str, Column]

    def keep_all(self) -> Column:
        out = F.lit(True)
        for k in self.keeps.values():
            out = out & k
        return out

    def cleaned_columns(self) -> list[Column]:
        return [self.values[c].alias(c) if c in self.values else qcol(c) for c in self.plan.columns]

    def raw_columns(self) -> list[Column]:
        return [self.raws[c].alias(c) if c in self.raws else qcol(c) for c in self.plan.columns]


def evaluate(df: DataFrame, plan: RulePlan, keep_raw: bool = False) -> Evaluated:
    """Compute every rule's value once per row (see the module notes).

    With ``keep_raw`` the raw values of rewritten columns are carried along
    too, so cleaned and raw rows can be compared without a join.
    """
    fields, keeps, values, raws, items = [], {}, {}, {}, []
    late = {c: r for c, r in plan.rules.items() if r.keep is None and not r.prepare}
    early = {c: r for c, r in plan.rules.items() if c not in late}
    for c, r in late.items():
        values[c] = r.value(qcol(c))
        raws[c] = qcol(c)
    for i, (c, r) in enumerate(early.items()):
        if r.prepare:
            items.append((f"{_PREFIX}p{i}", c, r.prepare))
            source = F.col(f"{_PREFIX}p{i}")
        else:
            source = qcol(c)
        v = f"{_PREFIX}v{i}"
        fields.append(r.value(source).alias(v))
        values[c] = F.col(v)
        if r.keep is not None:
            n = f"{_PREFIX}n{i}"
            fields.append(qcol(c).isNull().alias(n))
            keeps[c] = F.coalesce(r.keep(F.col(v), F.col(n)), F.lit(False))
        if keep_raw:
            raws[c] = F.col(f"{_PREFIX}r{i}")
    passthrough = [qcol(c) for c in plan.columns if c not in early]
    raw_cols = [qcol(c).alias(f"{_PREFIX}r{i}") for i, c in enumerate(early)] if keep_raw else []
    if not fields:
        return Evaluated(df.select(*passthrough, *raw_cols), plan, keeps, values, raws)
    base = df.select(*passthrough, *raw_cols, *[qcol(c) for c in early])
    staged = apply_stages(base, items) if items else base
    raw_names = [F.col(f"{_PREFIX}r{i}") for i in range(len(early))] if keep_raw else []
    frame = staged.select(*passthrough, *raw_names, F.inline(F.array(F.struct(*fields))))
    return Evaluated(frame, plan, keeps, values, raws)


@dataclass
class CleanResult:
    """Kept, cleaned rows plus what the cleaner decided."""

    df: DataFrame
    plan: RulePlan

    @property
    def categories(self) -> dict[str, str]:
        return self.plan.categories

    @property
    def skipped_date_columns(self) -> list[str]:
        return self.plan.skipped_date_columns


def clean_table(
    df: DataFrame,
    spec: DatasetSpec,
    rules: RuleSet = V2,
    date_options: DateOptions = DateOptions(),
) -> CleanResult:
    """Clean a whole table: one rule per column, chosen from its name; a row is
    kept only if it passes every rule. Column names and order stay, repeated
    rows stay, and no row or column is added."""
    plan = plan_rules(df, spec, rules, date_options)
    ev = evaluate(df, plan)
    kept = ev.frame.filter(ev.keep_all()).select(*ev.cleaned_columns())
    return CleanResult(kept, plan)


def quarantine_rows(df: DataFrame, plan: RulePlan, label: str = "failed_columns") -> DataFrame:
    """Rows some rule drops, with raw values and the sorted names of the
    columns whose own rule drops them."""
    ev = evaluate(df, plan, keep_raw=True)
    failed = F.array_sort(F.array_compact(F.array(*[F.when(~k, F.lit(c)) for c, k in ev.keeps.items()])))
    if not ev.keeps:
        return ev.frame.select(*ev.raw_columns(), F.array().cast("array<string>").alias(label)).limit(0)
    return ev.frame.filter(~ev.keep_all()).select(*ev.raw_columns(), failed.alias(label))


def failing_counts(df: DataFrame, plan: RulePlan) -> DataFrame:
    """One row of counts: all rows, and per ruled column the rows its rule
    alone would drop (column ``fail_<i>`` for the i-th ruled column)."""
    ev = evaluate(df, plan)
    aggs = [F.count(F.lit(1)).alias("rows_in")]
    aggs += [F.count_if(~k).alias(f"fail_{i}") for i, k in enumerate(ev.keeps.values())]
    return ev.frame.agg(*aggs)


@dataclass
class WriteCounts:
    rows_in: int
    rows_out: int


def write_cleaned(
    plan: RulePlan,
    source: DataFrame,
    path: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
) -> WriteCounts:
    """Write the cleaned rows and report rows in and out.

    Rows in come from the date check, which already counted every row, or
    else from a count of the source; rows out from a count of the written
    files. For Parquet both counts are answered from file footers, so
    neither re-reads the data. (Counting with ``observe`` during the write
    would avoid even that, but on Spark 4.1 an observed write leaves the
    session unable to serialise later ML tasks.)
    """
    ev = evaluate(source, plan)
    kept = ev.frame.filter(ev.keep_all()).select(*ev.cleaned_columns())
    if fmt == "csv":
        write_csv(kept, path, mode)
        written = read_csv(source.sparkSession, path, schema=kept.schema)
    else:
        kept.write.mode(mode).format(fmt).save(path)
        written = source.sparkSession.read.format(fmt).load(path)
    stats = next(iter(plan.date_stats.values()), None)
    rows_in = stats.rows if stats is not None else source.count()
    rows_out = written.count()
    return WriteCounts(int(rows_in), int(rows_out))


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*[qcol(c) for c in names])
