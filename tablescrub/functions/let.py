"""Binding a costly value once inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once.

    A plain column reference inside a lambda such as that of ``transform`` may
    be replaced by its definition and run again for every element; a lambda's
    own variable cannot.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
