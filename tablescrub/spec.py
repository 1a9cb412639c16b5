"""Dataset specs and column classification.

A :class:`DatasetSpec` tells the cleaner which table to read, which columns
hold dates, which column identifies a row, and which columns must be given a
category by hand. Every other column gets its category from its **name**
alone (:func:`classify_column`); values are never inspected.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

DATE = "DATE"
BOROUGH = "BOROUGH"
NUMERIC = "NUMERIC"
TITLE = "TITLE"
NONE = "NONE"
CATEGORIES = (DATE, BOROUGH, NUMERIC, TITLE, NONE)

# Substrings of a lower-cased column name that mark it as numeric.
NUMERIC_NAME_PARTS = ("salary", "hour", "rate")
# Exact column names that would match NUMERIC_NAME_PARTS but hold words.
NUMERIC_NAME_EXCLUSIONS = ("Salary Frequency", "Hours/Shift")


@dataclass(frozen=True)
class DatasetSpec:
    """How to find and clean one table."""

    dataset_id: str
    table_name: str
    date_columns: tuple[str, ...] = ()
    key_column: str | None = None
    overrides: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_row(cls, row: Row) -> DatasetSpec:
        overrides = {o["column_name"]: o["category"] for o in (row["overrides"] or [])}
        return cls(
            dataset_id=row["dataset_id"],
            table_name=row["table_name"],
            date_columns=tuple(row["date_columns"] or ()),
            key_column=row["key_column"],
            overrides=overrides,
        )


SPEC_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("date_columns", T.ArrayType(T.StringType()), False),
        T.StructField("key_column", T.StringType(), True),
        T.StructField(
            "overrides",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("column_name", T.StringType()),
                        T.StructField("category", T.StringType()),
                    ]
                )
            ),
            False,
        ),
    ]
)


def load_specs(specs_df: DataFrame) -> list[DatasetSpec]:
    """Read a spec table (one row per dataset) into specs, ordered by id.

    A spec table is configuration: a handful of rows that does not grow with
    the data, so it is brought to the driver.
    """
    rows = specs_df.select(*SPEC_SCHEMA.fieldNames()).orderBy("dataset_id").collect()
    return [DatasetSpec.from_row(r) for r in rows]


def find_spec(specs: Iterable[DatasetSpec], dataset_id: str) -> DatasetSpec:
    """The spec with this id; a missing id is an error naming it."""
    for s in specs:
        if s.dataset_id == dataset_id:
            return s
    raise KeyError(f"no dataset spec with id {dataset_id!r}")


def classify_column(name: str, date_columns: Sequence[str] = (), overrides: Mapping[str, str] | None = None) -> str:
    """The cleaning category of a column, from its name.

    The first match wins: DATE if the name equals a declared date column
    ignoring case; BOROUGH if it contains ``borough``; NUMERIC if it contains
    ``salary``, ``hour`` or ``rate`` (unless it is exactly one of the
    case-sensitive exclusions); TITLE if it contains ``title``; else NONE.
    An override for that exact name replaces the result.
    """
    if overrides and name in overrides:
        return overrides[name]
    lower = name.lower()
    if lower in {d.lower() for d in date_columns}:
        return DATE
    if "borough" in lower:
        return BOROUGH
    if any(p in lower for p in NUMERIC_NAME_PARTS) and name not in NUMERIC_NAME_EXCLUSIONS:
        return NUMERIC
    if "title" in lower:
        return TITLE
    return NONE


def classify_columns(columns: Sequence[str], spec: DatasetSpec) -> dict[str, str]:
    """Category of every column of a table, in the table's column order."""
    return {c: classify_column(c, spec.date_columns, spec.overrides) for c in columns}


CLASSIFY_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("category", T.StringType(), False),
    ]
)


def classification_frame(spark: SparkSession, entries: Iterable[tuple[DatasetSpec, Sequence[str]]]) -> DataFrame:
    """One row per (dataset, column) with its ordinal and category.

    Built from table schemas only, so it costs no scan.
    """
    rows = []
    for spec, columns in entries:
        for i, (c, cat) in enumerate(classify_columns(columns, spec).items(), start=1):
            rows.append((spec.dataset_id, spec.table_name, c, i, cat))
    return spark.createDataFrame(rows, CLASSIFY_SCHEMA)
