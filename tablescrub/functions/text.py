"""Column expressions that tidy titles and organisation names.

All are built-in string functions (``upper``, ``btrim``, ``regexp_replace``),
so they stay JVM-side. Null in gives null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the first title rule strips from both ends.
TITLE_V1_STRIP = "?*- "
# Characters the improved title rule strips from both ends.
TITLE_V2_STRIP = "#?*- "
# Characters stripped from both ends of an organisation name.
NAME_STRIP = '"\n%#?*- '

# One final "(" (absolute end of text: a trailing newline is not skipped).
_FINAL_PAREN = r"\(\z"


def _text(c: Column) -> Column:
    return c.cast("string")


def title_v1(c: Column) -> Column:
    """First title rule: strip ``? * -`` and spaces from both ends, keep case."""
    return F.btrim(_text(c), F.lit(TITLE_V1_STRIP))


def title_v2(c: Column) -> Column:
    """Improved title rule: upper-case, strip ``# ? * -`` and spaces from both
    ends, then remove one final ``(``. Nothing is stripped after that, so the
    rule is not idempotent (``'Clerk ('`` gives ``'CLERK '``)."""
    return F.regexp_replace(F.btrim(F.upper(_text(c)), F.lit(TITLE_V2_STRIP)), _FINAL_PAREN, "")


def normalize_name(c: Column) -> Column:
    """Organisation-name normalisation used for the reference list: upper-case,
    strip quotes, newlines, ``% # ? * -`` and spaces from both ends, delete every
    remaining double quote, then remove one final ``(``."""
    s = F.btrim(F.upper(_text(c)), F.lit(NAME_STRIP))
    s = F.replace(s, F.lit('"'), F.lit(""))
    return F.regexp_replace(s, _FINAL_PAREN, "")
