"""Condition prediction: held-out accuracy beats always predicting the majority class."""

from pyspark.sql import functions as F

from gensight.plans import messages
from tests.conftest import data_dir


def test_holdout_accuracy(spark):
    scored = messages.predict_from_features(spark, data_dir("sf0.01"))
    hold = scored.where(F.col("split") == "holdout")
    n = hold.count()
    assert n > 0
    acc = hold.where(F.col("label") == F.col("prediction")).count() / n
    faults = hold.where(F.col("label") == 1.0).count() / n
    majority = max(faults, 1 - faults)
    assert acc >= 0.97
    assert acc >= majority
    caught = hold.where((F.col("label") == 1.0) & (F.col("prediction") == 1.0)).count()
    assert faults == 0 or caught / hold.where(F.col("label") == 1.0).count() >= 0.5


def test_messages_without_a_time_are_scored(spark):
    scored = messages.predict_from_features(spark, data_dir("sf0.1")).cache()
    assert scored.count() == messages.feature_vectors(spark, data_dir("sf0.1")).count()
    untimed = scored.where("time IS NULL")
    assert untimed.count() > 0 and untimed.where("split <> 'untimed' OR prediction IS NULL").count() == 0
