"""Column expressions that read numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_number(c: Column, dtype: str = "float") -> Column:
    """Cast to a number; text that is not a number becomes null instead of
    failing, whatever the session's ANSI setting. Surrounding spaces are
    ignored; ``Infinity`` and ``NaN`` are read as themselves. Numbers written
    as in program code, such as ``5d`` or ``0x1p3``, are text."""
    return F.when(~c.cast("string").rlike(r"[0-9.][dDfF]\s*$|0[xX]"), c.try_cast(dtype))


def at_least(c: Column, lo: float = 0.0) -> Column:
    """True when the number is ``>= lo`` (NaN counts as the largest value);
    null gives false."""
    return F.coalesce(c >= F.lit(lo), F.lit(False))


def is_finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
