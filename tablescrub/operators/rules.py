"""Cleaning rules, one per column category, and the single-column operators.

A rule is a cleaned **value** plus a **keep** predicate that may drop the
whole row. The same definitions serve the whole-table cleaner
(:mod:`tablescrub.plans.clean`) and the one-column operators below, which
are plain ``DataFrame -> DataFrame`` functions usable with ``df.transform``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescrub.functions import category as cat
from tablescrub.functions import dates, numeric, text
from tablescrub.spec import BOROUGH, DATE, NUMERIC, TITLE


def qcol(name: str) -> Column:
    """A column by its exact name, even with dots, spaces or backticks in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def replace_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Replace one column in place, keeping every other column and the order."""
    return df.select(*[value.alias(c) if c == name else qcol(c) for c in df.columns])


@dataclass(frozen=True)
class RuleSet:
    """The rules applied to each column category."""

    name: str
    title: Callable[[Column], Column]
    domain: cat.CategoryDomain = cat.BOROUGHS
    numeric_dtype: str = "float"
    numeric_min: float = 0.0
    date_patterns: tuple[str, ...] = dates.DATE_PATTERNS
    date_lo: str = dates.MIN_DATE
    date_hi: str = dates.MAX_DATE


# First rule set: titles keep their case.
V1 = RuleSet("v1", title=text.title_v1)
# Improved rule set: titles are upper-cased and lose one trailing "(".
V2 = RuleSet("v2", title=text.title_v2)


@dataclass(frozen=True)
class ColumnRule:
    """How one column is rewritten and when it drops its row.

    ``value`` maps the column's input to its cleaned value. ``prepare`` is a
    sequence of functions applied in successive projections before the
    value is computed (see :func:`apply_stages`), so an expensive
    intermediate (prepared date text) is evaluated once.
    ``keep`` receives the cleaned value and a flag telling whether the raw
    value was null, and returns a boolean; ``None`` means the rule never
    drops a row.
    """

    value: Callable[[Column], Column]
    keep: Callable[[Column, Column], Column] | None = None
    prepare: tuple = ()


@dataclass(frozen=True)
class DateOptions:
    """How the date rule treats nulls and its parse-rate check."""

    on_null: str = "keep"
    min_parse_rate: float | None = 0.9

    def __post_init__(self):
        if self.on_null not in ("keep", "drop"):
            raise ValueError("on_null must be 'keep' or 'drop'")


def date_rule(dtype: T.DataType, rules: RuleSet, on_null: str = "keep") -> ColumnRule:
    patterns, lo, hi = rules.date_patterns, rules.date_lo, rules.date_hi

    stages = dates.prepare_stages(dtype)

    def value(prepared: Column) -> Column:
        return dates.date_from(prepared, dtype, patterns)

    if on_null == "keep":
        return ColumnRule(value, lambda v, was_null: was_null | dates.in_date_range(v, lo, hi), stages)
    return ColumnRule(value, lambda v, was_null: dates.in_date_range(v, lo, hi), stages)


def borough_rule(rules: RuleSet) -> ColumnRule:
    domain = rules.domain
    return ColumnRule(lambda raw: cat.clean_category_value(raw, domain), lambda v, _: cat.in_domain(v, domain.allowed))


def numeric_rule(rules: RuleSet) -> ColumnRule:
    dtype, lo = rules.numeric_dtype, rules.numeric_min
    return ColumnRule(lambda raw: numeric.to_number(raw, dtype), lambda v, _: numeric.at_least(v, lo))


def title_rule(rules: RuleSet) -> ColumnRule:
    return ColumnRule(rules.title)


def rule_for(category: str, dtype: T.DataType, rules: RuleSet, on_null: str = "keep") -> ColumnRule | None:
    """The rule of a category, or None for a column that passes through."""
    if category == DATE:
        return date_rule(dtype, rules, on_null)
    if category == BOROUGH:
        return borough_rule(rules)
    if category == NUMERIC:
        return numeric_rule(rules)
    if category == TITLE:
        return title_rule(rules)
    return None


def apply_stages(df: DataFrame, items: Sequence[tuple[str, str, tuple]]) -> DataFrame:
    """Add one column per ``(name, source column, stages)``: the source run
    through each stage function in its own projection.

    Each stage reads the previous stage's column more than once or builds on
    it, so Catalyst keeps the projections apart and every intermediate is
    computed once per row. Callers compute the final value with a generator
    (:func:`append_once`), which cannot be merged into these projections.
    """
    carry = [qcol(c) for c in df.columns]
    out = df.select(*carry, *[qcol(src).alias(name) for name, src, _ in items])
    depth = max((len(stages) for _, _, stages in items), default=0)
    for k in range(depth):
        cols = [
            stages[k](F.col(name)).alias(name) if k < len(stages) else F.col(name) for name, _, stages in items
        ]
        out = out.select(*[qcol(c) for c in df.columns], *cols)
    return out


def with_dates(df: DataFrame, sources: Mapping[str, str], patterns: tuple[str, ...] = dates.DATE_PATTERNS) -> DataFrame:
    """Append one date column per ``alias -> source column``, read by the
    mixed-format rule. Preparation runs in staged projections and parsing in
    a generator, so each value's regular expressions run once."""
    tmp = {alias: f"__tablescrub_prep_{i}" for i, alias in enumerate(sources)}
    items = [(tmp[a], src, dates.prepare_stages(df.schema[src].dataType)) for a, src in sources.items()]
    staged = apply_stages(df, items)
    parsed = {a: dates.date_from(F.col(tmp[a]), df.schema[src].dataType, patterns) for a, src in sources.items()}
    return append_once(staged, parsed).drop(*tmp.values())


def append_once(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Append computed columns through a one-row generator, so that a later
    filter on them cannot be pushed below and re-evaluate the expressions."""
    fields = [e.alias(n) for n, e in exprs.items()]
    return df.select(*[qcol(c) for c in df.columns], F.inline(F.array(F.struct(*fields))))


# ---------------------------------------------------------------------------
# Single-column operators
# ---------------------------------------------------------------------------


def _dtype(df: DataFrame, c: str) -> T.DataType:
    return df.schema[c].dataType


def standardize_dates(df: DataFrame, c: str, patterns: tuple[str, ...] = dates.DATE_PATTERNS) -> DataFrame:
    """Rewrite mixed-format dates in ``c`` as ``yyyy-MM-dd`` text; unreadable
    values become null and no row is dropped."""
    tmp = "__tablescrub_date"
    parsed = with_dates(df, {tmp: c}, patterns)
    return replace_column(parsed, c, F.date_format(F.col(tmp), "yyyy-MM-dd")).drop(tmp)


def cast_date(df: DataFrame, c: str) -> DataFrame:
    """Cast text that is exactly ``yyyy-MM-dd`` to a date; anything else is null."""
    return replace_column(df, c, dates.iso_date_or_null(qcol(c)))


def filter_date_range(df: DataFrame, c: str, lo: str = dates.MIN_DATE, hi: str = dates.MAX_DATE) -> DataFrame:
    """Keep rows whose date, read from ``c``, lies in ``[lo, hi]``; null and
    unreadable values fail. Columns are left unchanged."""
    tmp = "__tablescrub_date"
    parsed = with_dates(df, {tmp: c})
    return parsed.filter(dates.in_date_range(F.col(tmp), lo, hi)).drop(tmp)


def normalize_category(df: DataFrame, c: str) -> DataFrame:
    """Upper-case and trim spaces from ``c``; no row is dropped."""
    return replace_column(df, c, cat.normalize_category(qcol(c)))


def fill_missing(df: DataFrame, c: str, sentinel: str = cat.UNSPECIFIED) -> DataFrame:
    """Replace null in ``c`` with ``sentinel``."""
    return replace_column(df, c, cat.fill_missing(qcol(c), sentinel))


def map_aliases(df: DataFrame, c: str, aliases: Mapping[str, str] = cat.BOROUGHS.aliases) -> DataFrame:
    """Replace whole values of ``c`` that are aliases (exact match)."""
    return replace_column(df, c, cat.map_aliases(qcol(c), aliases))


def filter_domain(df: DataFrame, c: str, allowed: Sequence[str] = cat.BOROUGHS.allowed) -> DataFrame:
    """Keep rows whose ``c`` is exactly one of ``allowed``; null fails."""
    return df.filter(cat.in_domain(qcol(c), allowed))


def clean_category(df: DataFrame, c: str, domain: cat.CategoryDomain = cat.BOROUGHS) -> DataFrame:
    """The whole categorical rule: normalise, fill, alias, then keep the domain."""
    rule = borough_rule(RuleSet("category", title=text.title_v2, domain=domain))
    out = replace_column(df, c, rule.value(qcol(c)))
    return out.filter(rule.keep(qcol(c), F.lit(False)))


def cast_numeric(df: DataFrame, c: str, dtype: str = "float") -> DataFrame:
    """Cast ``c`` to a number; text that is not a number becomes null."""
    return replace_column(df, c, numeric.to_number(qcol(c), dtype))


def filter_min(df: DataFrame, c: str, lo: float = 0.0, dtype: str = "float") -> DataFrame:
    """Keep rows whose ``c``, read as a number, is at least ``lo``; the column
    itself is left as it was."""
    return df.filter(numeric.at_least(numeric.to_number(qcol(c), dtype), lo))


def clean_numeric(df: DataFrame, c: str, dtype: str = "float", lo: float = 0.0) -> DataFrame:
    """The whole numeric rule: cast, then drop null and values below ``lo``."""
    out = replace_column(df, c, numeric.to_number(qcol(c), dtype))
    return out.filter(numeric.at_least(qcol(c), lo))


def clean_text(df: DataFrame, c: str, rule: Callable[[Column], Column] = text.title_v2) -> DataFrame:
    """Rewrite ``c`` with a text rule (a title rule or name normalisation)."""
    return replace_column(df, c, rule(qcol(c)))


def filter_length(df: DataFrame, c: str, max_len: int = 61) -> DataFrame:
    """Keep rows whose ``c`` has at most ``max_len`` characters; null fails."""
    return df.filter(F.coalesce(F.length(qcol(c)) <= max_len, F.lit(False)))


def project_as(df: DataFrame, c: str, alias: str) -> DataFrame:
    """Keep only ``c``, renamed ``alias``."""
    return df.select(qcol(c).alias(alias))


@dataclass(frozen=True)
class ReferenceListOptions:
    alias: str = "Name"
    max_len: int = 61
    distinct: bool = False
    normalize: Callable[[Column], Column] = field(default=text.normalize_name)


def build_reference_list(df: DataFrame, c: str, options: ReferenceListOptions = ReferenceListOptions()) -> DataFrame:
    """Normalise the names in ``c``, drop nulls and sentences (longer than
    ``max_len``), and keep that one column under ``alias``.

    Repeated names are kept unless ``distinct``; de-duplication is a partial
    and a final hash aggregate, so it scales with the number of names.
    """
    out = df.select(options.normalize(qcol(c)).alias(options.alias))
    out = filter_length(out, options.alias, options.max_len)
    return out.distinct() if options.distinct else out
