"""Column expressions that read mixed-format date text.

Open-data exports write one calendar date many ways (``3/4/2021``,
``2021-03-04T00:00:00.000``, ``04-MAR-2021``, ``March 4, 2021`` ...). The
expressions here turn such text into a ``DateType`` value using only built-in
Spark functions, so they run inside whole-stage code generation with no Python
worker.

A value is read in three steps:

1. trim spaces and cut off any time part (a space or ``T`` followed by
   ``h:mm`` and anything after it);
2. expand the year of ``M/d/yy`` to four digits: 65-99 become 19yy, the rest
   20yy, in line with the 1965 lower bound of the range check;
3. take the first pattern of :data:`DATE_PATTERNS` that reads a real calendar
   date. Each pattern is only attempted on text of its own shape (a cheap
   regular-expression guard), so at most one or two parse attempts are made
   per value instead of eleven exception-driven ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The accepted written forms, in the order they are tried (month names ignore case).
DATE_PATTERNS: tuple[str, ...] = (
    "yyyy-M-d",
    "M/d/yyyy",
    "yyyy/M/d",
    "M-d-yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "yyyyMMdd",
    "d/M/yyyy",
)

# Each pattern's text as a regular expression (for the SQL form of the rule).
PATTERN_SHAPES: dict[str, str] = {
    "yyyy-M-d": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "yyyy/M/d": r"^\d{4}/\d{1,2}/\d{1,2}$",
    "M-d-yyyy": r"^\d{1,2}-\d{1,2}-\d{4}$",
    "d-MMM-yyyy": r"^\d{1,2}-[A-Za-z]{3}-\d{4}$",
    "MMM d, yyyy": r"^[A-Za-z]{3} \d{1,2}, \d{4}$",
    "MMMM d, yyyy": r"^[A-Za-z]{3,9} \d{1,2}, \d{4}$",
    "d MMM yyyy": r"^\d{1,2} [A-Za-z]{3} \d{4}$",
    "d MMMM yyyy": r"^\d{1,2} [A-Za-z]{3,9} \d{4}$",
    "yyyyMMdd": r"^\d{8}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
}

# Inclusive bounds of a plausible date in the cleaned tables.
MIN_DATE = "1965-01-01"
MAX_DATE = "2040-01-01"

TIME_PART = r"(?s)[T ]\d{1,2}:\d{2}.*$"
# M/d/yy years 65-99 belong to the 1900s, 00-64 to the 2000s.
SHORT_YEAR_OLD = r"^(?<md>\d{1,2}/\d{1,2}/)(?<yy>6[5-9]|[7-9]\d)$"
SHORT_YEAR_NEW = r"^(?<md>\d{1,2}/\d{1,2}/)(?<yy>[0-5]\d|6[0-4])$"


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _token_shapes(token: str) -> list[str]:
    """Written shapes one pattern letter run can take (digits as 9, letters as A)."""
    if token in ("d", "M"):
        return ["9", "99"]
    if token in ("dd", "MM"):
        return ["99"]
    if token == "yyyy":
        return ["9999"]
    if token == "MMM":
        return ["AAA"]
    if token == "MMMM":
        return ["A" * n for n in range(3, 10)]
    return [token]


def _pattern_shapes(pattern: str) -> list[str]:
    """Every written shape of a date pattern: ``M/d/yyyy`` gives ``9/9/9999``,
    ``99/9/9999``, ``9/99/9999`` and ``99/99/9999``."""
    tokens, i = [], 0
    while i < len(pattern):
        j = i
        while j < len(pattern) and pattern[j] == pattern[i] and pattern[i].isalpha():
            j += 1
        tokens.append(pattern[i:j] if j > i else pattern[i])
        i = max(j, i + 1)
    shapes = [""]
    for t in tokens:
        shapes = [a + b for a in shapes for b in _token_shapes(t)]
    return shapes


def cut_time(c: Column) -> Column:
    """Trimmed text with any time part cut off (only text with a colon can
    have one, so the regular expression runs only there)."""
    s = F.btrim(_as_text(c), F.lit(" "))
    return F.when(F.instr(s, ":") > 0, F.regexp_replace(s, TIME_PART, "")).otherwise(s)


def expand_short_year(s: Column) -> Column:
    """``M/d/yy`` with its year written in full; other text unchanged. Pass
    the output of :func:`cut_time` computed in an earlier projection."""
    short = (F.length(s) <= 8) & (F.instr(s, "/") > 0)
    expanded = F.regexp_replace(F.regexp_replace(s, SHORT_YEAR_OLD, "${md}19${yy}"), SHORT_YEAR_NEW, "${md}20${yy}")
    return F.when(short, expanded).otherwise(s)


def prepare_date_text(c: Column) -> Column:
    """Trim, cut the time part and expand a two-digit ``M/d/yy`` year, in one
    expression; :func:`prepare_stages` is the staged form used in plans."""
    return expand_short_year(cut_time(c))


def with_shape(prepared_text: Column) -> Column:
    """Prepared text and its written shape, as ``struct(text, shape)``: what
    :func:`parse_prepared` reads. Pass a column computed in an earlier
    projection, so the preparation is not repeated for the shape."""
    return F.struct(prepared_text.alias("text"), text_shape(prepared_text).alias("shape"))


def prepare_date(c: Column) -> Column:
    """Preparation and shape in one expression (the preparation is evaluated
    twice); :func:`prepare_stages` is the staged form used in plans."""
    return with_shape(prepare_date_text(c))


def parse_with_pattern(prepared: Column, pattern: str) -> Column:
    """The date ``pattern`` alone reads from a prepared value (see
    :func:`prepare_date`), else null. The parser is only tried when the
    value's shape is one the pattern can have (a hash-set lookup)."""
    return F.when(
        prepared["shape"].isin(_pattern_shapes(pattern)), F.try_to_date(prepared["text"], pattern)
    )


def parse_prepared(prepared: Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Read a prepared value (:func:`prepare_date`) with the first pattern
    that gives a real date; null if none does.

    ``prepared`` is referenced once per pattern, so pass a column computed in
    an earlier projection rather than the preparation itself; otherwise the
    generated code repeats the preparation per pattern.
    """
    return F.coalesce(*[parse_with_pattern(prepared, p) for p in patterns])


def needs_text_parse(dtype: T.DataType) -> bool:
    """True when values of this type are read through the text patterns."""
    return not isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def date_from(value: Column, dtype: T.DataType, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """A date from a column of type ``dtype``.

    Dates pass as they are and timestamps keep their calendar date. For any
    other type ``value`` must already be prepared (:func:`prepare_date`).
    """
    if isinstance(dtype, T.DateType):
        return value
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(value)
    return parse_prepared(value, patterns)


def prepare_stages(dtype: T.DataType) -> tuple:
    """The projections that turn a raw column of type ``dtype`` into what
    :func:`date_from` expects, one function per projection: trimmed text
    without its time part, then the year expanded, then the text with its
    shape. Each stage reads the
    previous stage's output column, so no preparation is computed twice.
    Dates and timestamps need none."""
    return (cut_time, expand_short_year, with_shape) if needs_text_parse(dtype) else ()


def in_date_range(d: Column, lo: str = MIN_DATE, hi: str = MAX_DATE) -> Column:
    """True when the date lies in ``[lo, hi]``; null dates give false."""
    return F.coalesce(d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")), F.lit(False))


def iso_date_or_null(c: Column) -> Column:
    """Cast text that is exactly ``yyyy-MM-dd`` (a real date) to a date; else null."""
    s = _as_text(c)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


_DIGITS = "0123456789"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def text_shape(c: Column) -> Column:
    """The written shape of a value: digits become ``9``, ASCII letters ``A``."""
    return F.translate(_as_text(c), _DIGITS + _LETTERS, "9" * len(_DIGITS) + "A" * len(_LETTERS))


def duckdb_parse_date_sql(col_sql: str) -> str:
    """The same reading rule as a DuckDB SQL expression, for cross-engine tests."""
    fmt = {
        "yyyy-M-d": "%Y-%m-%d",
        "M/d/yyyy": "%m/%d/%Y",
        "yyyy/M/d": "%Y/%m/%d",
        "M-d-yyyy": "%m-%d-%Y",
        "d-MMM-yyyy": "%d-%b-%Y",
        "MMM d, yyyy": "%b %d, %Y",
        "MMMM d, yyyy": "%B %d, %Y",
        "d MMM yyyy": "%d %b %Y",
        "d MMMM yyyy": "%d %B %Y",
        "yyyyMMdd": "%Y%m%d",
        "d/M/yyyy": "%d/%m/%Y",
    }
    s = f"trim(CAST({col_sql} AS VARCHAR), ' ')"
    s = f"regexp_replace({s}, '(?s)[T ]\\d{{1,2}}:\\d{{2}}.*$', '')"
    s = f"regexp_replace({s}, '^(\\d{{1,2}}/\\d{{1,2}}/)(6[5-9]|[7-9]\\d)$', '\\119\\2')"
    s = f"regexp_replace({s}, '^(\\d{{1,2}}/\\d{{1,2}}/)([0-5]\\d|6[0-4])$', '\\120\\2')"
    arms = [
        f"CASE WHEN regexp_matches({s}, '{PATTERN_SHAPES[p]}') "
        f"THEN CAST(try_strptime({s}, '{fmt[p]}') AS DATE) END"
        for p in DATE_PATTERNS
    ]
    return "coalesce(" + ", ".join(arms) + ")"
