"""Data quality rules that users write as text.

A condition is read into a tree and becomes one column expression. It can name
columns and the functions listed here, and nothing else, so a rule from outside
cannot run anything but checks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescrub.functions.dates import parse_prepared, prepare_date
from tablescrub.functions.let import let
from tablescrub.functions.numeric import to_number

NUMBER, TEXT, DATE, TRUTH = "number", "text", "date", "condition"

_TOKEN = re.compile(r"\s*(?:(?P<number>\d+(?:\.\d*)?|\.\d+)|'(?P<text>(?:[^']|'')*)'|(?P<name>[A-Za-z_]\w*)|(?P<mark><=|>=|<>|[-=<>(),])|(?P<end>\Z))")
_KEYWORDS = {"and", "or", "not", "is", "null"}
_COMPARE = {"=": "__eq__", "<>": "__ne__", "<": "__lt__", "<=": "__le__", ">": "__gt__", ">=": "__ge__"}
# What each function takes and gives.
FUNCTIONS = {"trim": (TEXT, TEXT), "length": (TEXT, NUMBER), "number": (TEXT, NUMBER), "date": (TEXT, DATE)}


class ConditionError(ValueError):
    """A condition that cannot be read; the message says why."""


def _read_date(text: Column) -> Column:
    return let(prepare_date(text), parse_prepared)


@dataclass
class Value:
    column: Column
    kind: str


class Condition:
    """The expression (``column``) of a condition over columns of the given
    types. Names match whatever their case."""

    def __init__(self, text: str, columns: Mapping[str, T.DataType]) -> None:
        self._columns = {name.lower(): (name, dtype) for name, dtype in columns.items()}
        self._tokens, at = [], 0
        while not self._tokens or self._tokens[-1][0] != "end":
            found = _TOKEN.match(text, at)
            if not found:
                raise ConditionError(f"cannot read {text[at:at + 20].strip()!r}")
            at = found.end()
            self._tokens.append((found.lastgroup, found[found.lastgroup]))
        self._at = 0
        self.column = self._wanted(self._either(), TRUTH).column
        if self._next()[0] != "end":
            raise ConditionError(f"unexpected {self._tokens[self._at - 1][1]!r}")

    def _next(self) -> tuple[str, str]:
        self._at += 1
        return self._tokens[self._at - 1]

    def _takes(self, *words: str) -> str | None:
        group, word = self._tokens[self._at]
        if group in ("name", "mark") and word.lower() in words:
            self._at += 1
            return word.lower()
        return None

    def _must(self, word: str) -> None:
        if not self._takes(word):
            raise ConditionError(f"expected {word!r} before {self._tokens[self._at][1] or 'the end'!r}")

    @staticmethod
    def _wanted(value: Value, kind: str) -> Value:
        if value.kind != kind:
            raise ConditionError(f"expected a {kind}, found a {value.kind}")
        return value

    def _either(self) -> Value:
        left = self._both()
        while self._takes("or"):
            left = Value(self._wanted(left, TRUTH).column | self._wanted(self._both(), TRUTH).column, TRUTH)
        return left

    def _both(self) -> Value:
        left = self._one()
        while self._takes("and"):
            left = Value(self._wanted(left, TRUTH).column & self._wanted(self._one(), TRUTH).column, TRUTH)
        return left

    def _one(self) -> Value:
        if self._takes("not"):
            return Value(~self._wanted(self._one(), TRUTH).column, TRUTH)
        left = self._value()
        if self._takes("is"):
            absent = not self._takes("not")
            self._must("null")
            return Value(left.column.isNull() if absent else left.column.isNotNull(), TRUTH)
        sign = self._takes(*_COMPARE)
        if not sign:
            return left
        right = self._value()
        if {left.kind, right.kind} == {DATE, TEXT}:
            left, right = (v if v.kind == DATE else Value(v.column.try_cast("date"), DATE) for v in (left, right))
        return Value(getattr(left.column, _COMPARE[sign])(self._wanted(right, left.kind).column), TRUTH)

    def _value(self) -> Value:
        if self._takes("("):
            inner = self._either()
            self._must(")")
            return inner
        if self._takes("-"):
            return Value(-self._wanted(self._value(), NUMBER).column, NUMBER)
        group, word = self._next()
        if group == "number":
            return Value(F.lit(float(word)), NUMBER)
        if group == "text":
            return Value(F.lit(word.replace("''", "'")), TEXT)
        if group != "name" or word.lower() in _KEYWORDS:
            raise ConditionError(f"expected a value, found {word or 'the end'!r}")
        return self._call(word) if self._takes("(") else self._column(word)

    def _column(self, word: str) -> Value:
        if word.lower() not in self._columns:
            raise ConditionError(f"no column {word!r}")
        name, dtype = self._columns[word.lower()]
        column = F.col(f"`{name}`")
        if isinstance(dtype, T.NumericType):
            return Value(column, NUMBER)
        return Value(column, DATE) if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)) else Value(column.cast("string"), TEXT)

    def _call(self, word: str) -> Value:
        if word.lower() not in FUNCTIONS:
            raise ConditionError(f"no function {word!r}; there are {', '.join(FUNCTIONS)}")
        takes, gives = FUNCTIONS[word.lower()]
        of = self._either()
        self._must(")")
        if word.lower() == "number" and of.kind == NUMBER:
            return of
        column = self._wanted(of, takes).column
        return Value({"trim": F.trim, "length": F.length, "number": to_number, "date": _read_date}[word.lower()](column), gives)
