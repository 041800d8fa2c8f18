"""Forecasting faults: will a device show one within the next hour?

A message is described by what its device did before: how much it sent and how many
faults it had in the last hour and six hours, how long the current run has lasted, and
the faults of the message itself. Counts are kept per device and five minutes, and a
message looks at whole slots before its own, so nothing later can leak into its score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gensight.functions.ids import embedded_number
from gensight.operators.sequences import next_value

HORIZON_MS = 3_600_000
SLOT_MS = 300_000
# How many slots before a message's own are added up.
SPANS = {"hour": 12, "six_hours": 72}
FEATURES = ["faults", "run_minutes", *(f"{what}_{span}" for what in ("messages", "faults") for span in SPANS)]


def labelled(messages: DataFrame, horizon_ms: int, split_ms: int, newest_ms: int | None) -> DataFrame:
    """``messages`` with ``label`` and ``split``.

    ``label`` is 1 if the device has a fault after the message and at most ``horizon_ms``
    later, and null where that is not known yet. Messages whose horizon ends by
    ``split_ms`` are for training, those from then on for testing.
    """
    known = F.col("rpi").isNotNull() & F.col("time").isNotNull()
    placed = next_value(messages.where(known), ["rpi"], "time", F.when(F.col("faults") > 0, F.col("time")), 1)
    rows = placed.unionByName(messages.where(~known), allowMissingColumns=True)
    end = F.col("time") + horizon_ms
    return rows.select(
        *messages.columns,
        F.when(known & (end <= F.lit(newest_ms)), F.coalesce((F.col("_next") <= end).cast("int"), F.lit(0))).alias("label"),
        F.when(end <= split_ms, "train").when(F.col("time") >= split_ms, "test").when(F.col("time").isNotNull(), "gap")
        .alias("split"))


def described(messages: DataFrame) -> DataFrame:
    """``messages`` with ``FEATURES``: logarithms of counts and minutes, 0 where unknown."""
    slot = F.floor(F.col("time") / F.lit(SLOT_MS))
    rows = messages.withColumn("slot", slot)
    # one row per device and slot, so even the busiest device is a short sequence
    counts = rows.where(F.col("rpi").isNotNull() & F.col("slot").isNotNull()).groupBy("rpi", "slot").agg(
        F.count("*").alias("messages"), F.sum("faults").alias("faults"))
    by_device = Window.partitionBy("rpi").orderBy("slot")
    past = counts.select("rpi", "slot", *[
        F.sum(what).over(by_device.rangeBetween(-slots, -1)).alias(f"{what}_{span}")
        for what in ("messages", "faults") for span, slots in SPANS.items()])
    minutes = F.greatest(F.col("time") - embedded_number("sessionid"), F.lit(0)) / F.lit(60_000.0)
    joined = rows.join(past, ["rpi", "slot"], "left").withColumn("run_minutes", minutes)
    return joined.select(*[c for c in messages.columns if c not in FEATURES],
                         *[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in FEATURES])


def scored(rows: DataFrame, regularization: float = 0.01) -> DataFrame:
    """``rows`` with ``p_fault``, the probability of label 1, learned from the training rows.

    Without training rows of both labels, every row gets their share of label 1, drawn a
    little towards one half.
    """
    train = rows.where((F.col("split") == "train") & F.col("label").isNotNull())
    n, hits = train.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if hits in (0, n):
        return rows.withColumn("p_fault", F.lit((hits + 0.5) / (n + 1)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=regularization, maxIter=50).fit(vectors.transform(train))
    return model.transform(vectors.transform(rows)).withColumn("p_fault", vector_to_array("probability")[1])
