"""Measuring a cleaning run against the raw rows and reviewer judgments.

Raw and cleaned values of a row come out of the **same** evaluation of the
rules (:func:`tablescrub.plans.clean.evaluate` with ``keep_raw``), so
comparing them needs no join of the table with itself. Only the reviewer
judgments, a small labelled subset, are joined in by key.

Counts follow the usual definitions for data repair (Rekatsinas et al.,
HoloClean, PVLDB 2017): a true positive is a correct change, a false positive
a wrong change, a false negative an error left in place.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescrub.operators.rules import qcol
from tablescrub.plans.clean import RulePlan, evaluate

ROW = "<row>"
ALL = "ALL"
KEPT = "__kept"


def audit_frame(
    raw: DataFrame,
    plan: RulePlan,
    key: str,
    columns: Sequence[str],
    alternatives: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Per row: the key, whether cleaning keeps it, and for each of
    ``columns`` the raw text (``old_<c>``) and cleaned text (``new_<c>``).

    ``alternatives`` adds ``alt_<c>``: the value another rule would give the
    raw value, evaluated in the same pass.
    """
    ev = evaluate(raw, plan, keep_raw=True)
    out = [qcol(key).alias(key) if key not in ev.raws else ev.raws[key].alias(key), ev.keep_all().alias(KEPT)]
    for c in columns:
        old = ev.raws.get(c, qcol(c))
        new = ev.values.get(c, qcol(c))
        out += [old.cast("string").alias(f"old_{c}"), new.cast("string").alias(f"new_{c}")]
        if alternatives and c in alternatives:
            out.append(alternatives[c](old).cast("string").alias(f"alt_{c}"))
    return ev.frame.select(*out)


def diff_cells(frame: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, column_name, old_value, new_value)`` for every cell of a kept
    row whose cleaned text differs from its raw text (null-safe)."""
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("old_value"), F.col(f"new_{c}").alias("new_value"))
            for c in columns
        ]
    )
    kept = frame.where(F.col(KEPT)).select(key, F.inline(cells))
    return kept.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def dropped_rows(raw: DataFrame, plan: RulePlan) -> DataFrame:
    """The raw rows cleaning removes, all columns unchanged."""
    ev = evaluate(raw, plan, keep_raw=True)
    return ev.frame.where(~ev.keep_all()).select(*ev.raw_columns())


def confusion_counts(
    frame: DataFrame,
    truth: DataFrame,
    key: str,
    label_columns: Sequence[str],
    new_prefix: str = "new_",
) -> DataFrame:
    """TP, FP and FN for row removal (``<row>``) and for each labelled column.

    ``truth`` has the key, ``should_drop`` and the right value of each
    labelled column (null where not judged). Only rows present in both are
    counted. Cells are compared as text, null-safely, on kept rows whose
    right value is known.
    """
    judged = frame.join(truth.select(key, "should_drop", *[F.col(c).alias(f"truth_{c}") for c in label_columns]), key)
    kept, drop = F.col(KEPT), F.col("should_drop")
    aggs = [
        F.count_if(~kept & drop).alias("tp_row"),
        F.count_if(~kept & ~drop).alias("fp_row"),
        F.count_if(kept & drop).alias("fn_row"),
    ]
    for i, c in enumerate(label_columns):
        old, new, right = F.col(f"old_{c}"), F.col(f"{new_prefix}{c}"), F.col(f"truth_{c}").cast("string")
        scope = kept & right.isNotNull()
        changed = ~new.eqNullSafe(old)
        correct = new.eqNullSafe(right)
        aggs += [
            F.count_if(scope & changed & correct).alias(f"tp_{i}"),
            F.count_if(scope & changed & ~correct).alias(f"fp_{i}"),
            F.count_if(scope & ~correct & ~old.eqNullSafe(right)).alias(f"fn_{i}"),
        ]
    rows = [F.struct(F.lit(ROW).alias("column_name"), F.col("tp_row").alias("tp"), F.col("fp_row").alias("fp"), F.col("fn_row").alias("fn"))]
    rows += [
        F.struct(F.lit(c).alias("column_name"), F.col(f"tp_{i}").alias("tp"), F.col(f"fp_{i}").alias("fp"), F.col(f"fn_{i}").alias("fn"))
        for i, c in enumerate(label_columns)
    ]
    return judged.agg(*aggs).select(F.inline(F.array(*rows)))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).cast("double")


def precision_recall(counts: DataFrame) -> DataFrame:
    """Counts per column plus an ``ALL`` row summing them, with precision
    ``tp / (tp + fp)`` and recall ``tp / (tp + fn)`` (null for a zero
    denominator)."""
    total = counts.agg(
        F.lit(ALL).alias("column_name"), F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")
    )
    both = counts.unionByName(total).select(
        "column_name", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn")]
    )
    return both.withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp"))).withColumn(
        "recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    )
