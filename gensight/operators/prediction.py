"""Predicting generator condition from electrical feature vectors (Spark MLlib).

The condition to predict is whether a message's electrical readings show a
fault (a reading outside its sensor limits). The model sees only the
six-reading vector; training uses the earlier messages (by event time) and
every message is scored, so the later ones are held out. Messages without a
time are in neither part (``split`` is ``untimed``). Training and scoring
are distributed MLlib stages; nothing is collected except the time cutoff.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.schemas import FEATURE_ORDER
from gensight.settings import checkpoint_dir

PREDICTION_COLUMNS = ["id", "rpi", "time", "split", "label", "prediction", "p_fault"]


def fault_labels(vectors: DataFrame, limits: DataFrame) -> DataFrame:
    """``label`` = 1.0 when any of the six readings lies outside its limits."""
    lim = {r["sensor"]: (r["lo"], r["hi"]) for r in
           limits.where(F.col("sensor").isin(*FEATURE_ORDER)).select("sensor", "lo", "hi").collect()}
    bad = F.lit(False)
    for s in FEATURE_ORDER:
        lo, hi = lim.get(s, (None, None))
        if lo is not None:
            bad = bad | (F.col(s) < F.lit(lo))
        if hi is not None:
            bad = bad | (F.col(s) > F.lit(hi))
    return vectors.withColumn("label", bad.cast("double"))


def train_and_score(labelled: DataFrame, train_share: float = 0.8, seed: int = 7,
                    trees: int = 16, depth: int = 6) -> DataFrame:
    """Fit a random forest on the earliest ``train_share`` of messages and score all.

    The labelled rows are checkpointed first: the time cutoff, the class
    balance and the forest's metadata and split passes each read them again.
    """
    checkpoint_dir(labelled.sparkSession)
    labelled = labelled.checkpoint(eager=True)
    cutoff = labelled.approxQuantile("time", [train_share], 0.001)[0]
    data = labelled.withColumn("fv", array_to_vector("features")).withColumn(
        "split", F.when(F.col("time").isNull(), F.lit("untimed"))
        .when(F.col("time") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("holdout")))
    train = data.where(F.col("split") == "train")
    # faults are rare: weight each class by the inverse of its share, so a fault
    # counts as much in the trees' splits as all normal rows together
    share = train.agg(F.avg("label").alias("p")).collect()[0]["p"] or 0.0
    w_fault = 0.5 / share if share > 0 else 1.0
    w_normal = 0.5 / (1.0 - share) if share < 1 else 1.0
    train = train.withColumn("w", F.when(F.col("label") == 1.0, F.lit(w_fault)).otherwise(F.lit(w_normal)))
    forest = RandomForestClassifier(featuresCol="fv", labelCol="label", weightCol="w", numTrees=trees,
                                    maxDepth=depth, seed=seed, probabilityCol="prob")
    model = Pipeline(stages=[forest]).fit(train)
    scored = model.transform(data)
    return scored.select("id", "rpi", "time", "split", "label", "prediction",
                         vector_to_array("prob")[1].alias("p_fault"))
