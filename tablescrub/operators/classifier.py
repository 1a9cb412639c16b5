"""A learned judge of rows beyond repair, trained on reviewer labels.

Each row is described by what the cleaning rules do to it, computed in the
same single pass as the cleaning. Spark ML's logistic regression trains on
the labelled rows (a distributed optimisation over the cluster) and scores
the unlabelled ones.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.operators.rules import qcol
from tablescrub.plans.clean import RulePlan, evaluate

FEATURE_PREFIX = "f_"


def posting_features(raw: DataFrame, plan: RulePlan, key: str) -> DataFrame:
    """Per row: the key, whether cleaning keeps it, and numeric features: one
    flag per rejecting rule, one per missing raw value of a ruled column, the
    number of rejecting rules, and how much each rewritten text shrank."""
    ev = evaluate(raw, plan, keep_raw=True)
    feats = []
    for i, (c, k) in enumerate(ev.keeps.items()):
        feats.append((~k).cast("double").alias(f"{FEATURE_PREFIX}fail_{i}"))
    for i, c in enumerate(plan.rules):
        feats.append(ev.raws[c].isNull().cast("double").alias(f"{FEATURE_PREFIX}null_{i}"))
        if c in ev.values and plan.categories[c] == "TITLE":
            shrink = F.coalesce(F.length(ev.raws[c].cast("string")) - F.length(ev.values[c]), F.lit(0))
            feats.append(shrink.cast("double").alias(f"{FEATURE_PREFIX}shrink_{i}"))
    fails = sum(((~k).cast("double") for k in ev.keeps.values()), F.lit(0.0))
    feats.append(fails.alias(f"{FEATURE_PREFIX}fail_count"))
    return ev.frame.select(qcol(key).alias(key), ev.keep_all().alias("rule_keeps"), *feats)


def train_and_predict(features: DataFrame, labels: DataFrame, key: str, reg: float = 0.01) -> DataFrame:
    """Fit on rows with a ``should_drop`` label and score rows without one:
    ``key``, ``rule_drops``, ``probability`` and ``predicted_should_drop``."""
    cols = [c for c in features.columns if c.startswith(FEATURE_PREFIX)]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    labelled = features.join(labels.select(key, F.col("should_drop").cast("double").alias("label")), key)
    model = LogisticRegression(regParam=reg, maxIter=50).fit(assembler.transform(labelled))
    unlabelled = features.join(labels.select(key), key, "left_anti")
    scored = model.transform(assembler.transform(unlabelled))
    return scored.select(
        key,
        (~F.col("rule_keeps")).alias("rule_drops"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted_should_drop"),
    )
