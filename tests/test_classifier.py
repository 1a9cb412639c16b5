"""The should-drop classifier learns a known labelling and predicts held-out
rows it never saw."""

from pyspark.sql import functions as F

from tablescrub.jobs import common
from tablescrub.operators.classifier import posting_features, train_and_predict
from tablescrub.plans.clean import plan_rules


def test_held_out_accuracy(spark, sf001):
    ds = common.load_dataset(spark, sf001, common.JOB_POSTINGS)
    features = posting_features(ds.raw, plan_rules(ds.raw, ds.spec), "posting_id")
    # Labels a careful reviewer would give: a posting is beyond repair when a rule rejects it.
    truth = features.select("posting_id", (~F.col("rule_keeps")).alias("should_drop"))
    held_out = F.abs(F.hash("posting_id")) % 3 == 0
    train = truth.where(~held_out)
    predicted = train_and_predict(features, train, "posting_id")
    scored = predicted.join(truth.where(held_out), "posting_id")
    n = scored.count()
    right = scored.where(F.col("predicted_should_drop") == F.col("should_drop")).count()
    assert n > 50 and right / n >= 0.95
