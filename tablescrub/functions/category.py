"""Column expressions that map free-text categories onto a known domain.

The domain, its aliases and the sentinel for a missing value are arguments;
:data:`BOROUGHS` is the preset for New York City boroughs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel written for a missing category value.
UNSPECIFIED = "UNSPECIFIED"


@dataclass(frozen=True)
class CategoryDomain:
    """Allowed values of a categorical column, with aliases and a sentinel."""

    allowed: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)
    sentinel: str = UNSPECIFIED


# The five boroughs, the missing-value sentinel, and Richmond as the county name of Staten Island.
BOROUGHS = CategoryDomain(
    allowed=("BROOKLYN", "MANHATTAN", "BRONX", "STATEN ISLAND", "QUEENS", UNSPECIFIED),
    aliases={"RICHMOND": "STATEN ISLAND"},
)

# Borough code to borough name, as used by city agencies.
BOROUGH_CODES = {1: "MANHATTAN", 2: "BRONX", 3: "BROOKLYN", 4: "QUEENS", 5: "STATEN ISLAND"}


def normalize_category(c: Column) -> Column:
    """Upper-case and trim spaces (U+0020 only; tabs and inner spaces stay)."""
    return F.trim(F.upper(c.cast("string")))


def fill_missing(c: Column, sentinel: str = UNSPECIFIED) -> Column:
    """Replace null with the sentinel; an empty string is not null."""
    return F.coalesce(c, F.lit(sentinel))


def map_aliases(c: Column, aliases: Mapping[str, str]) -> Column:
    """Replace whole values found in ``aliases``; other values are unchanged."""
    out = c
    for src, dst in aliases.items():
        out = F.when(out == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def in_domain(c: Column, allowed: Sequence[str]) -> Column:
    """True when the value is exactly one of ``allowed``; null gives false."""
    return F.coalesce(c.isin(list(allowed)), F.lit(False))


def clean_category_value(c: Column, domain: CategoryDomain = BOROUGHS) -> Column:
    """The whole categorical rewrite: upper-case, fill null, trim, map aliases."""
    return map_aliases(fill_missing(normalize_category(c), domain.sentinel), domain.aliases)


def code_to_name(code: Column, codes: Mapping[int, str] = BOROUGH_CODES) -> Column:
    """Name of a numeric category code; null for unknown codes."""
    pairs = []
    for k, v in codes.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code.cast("int"))
