"""Per-run features, electrical feature vectors and phase imbalance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.functions.ids import embedded_number, stable_id
from gensight.functions.values import decimal_value, first_reading
from gensight.schemas import ELECTRICAL_SENSORS, FEATURE_ORDER, SHAFT, WATER_TEMPERATURE

FEATURE_COLUMNS = ["id", "sessionid", "durationstart", "maxtem", "mintem", "avrtem"]

# Shaft reading that counts as "up to speed": 95% of the nominal 1,480.
RAMP_THRESHOLD = 1406.0


def session_partials(messages: DataFrame) -> DataFrame:
    """Per message: its session, water-temperature partial aggregates and the time of
    a shaft reading at or above the ramp threshold (null if none).

    Mergeable per session by ``sum``/``min``/``max``; one row per message.
    """
    rows = messages.where(F.col("sessionid").isNotNull())
    tw = F.filter(F.transform(F.filter("data", lambda r: r["id"] == F.lit(WATER_TEMPERATURE)),
                              lambda r: decimal_value(r["v"])), lambda x: x.isNotNull())
    ramp = F.exists("data", lambda r: (r["id"] == F.lit(SHAFT)) & (decimal_value(r["v"]) >= F.lit(RAMP_THRESHOLD)))
    return rows.select(
        "msgid", "sessionid", tw.alias("_tw"),
        F.when(F.coalesce(ramp, F.lit(False)), F.col("time")).alias("ramp_time")
    ).select(
        "msgid", "sessionid",
        F.array_max("_tw").alias("tw_max"), F.array_min("_tw").alias("tw_min"),
        F.aggregate("_tw", F.lit(0.0), lambda acc, x: acc + x).alias("tw_sum"),
        F.size("_tw").cast("bigint").alias("tw_n"), "ramp_time")


def features_from_partials(partials: DataFrame) -> DataFrame:
    """Session features from per-message partials."""
    g = partials.groupBy("sessionid").agg(
        F.max("tw_max").alias("maxtem"), F.min("tw_min").alias("mintem"),
        F.sum(F.when(F.col("tw_n") > 0, F.col("tw_sum"))).alias("_s"),
        F.sum("tw_n").alias("_n"), F.min("ramp_time").alias("_ramp"))
    begin = embedded_number("sessionid")
    return g.select(
        stable_id("sessionid").alias("id"), "sessionid",
        ((F.col("_ramp") - begin) / F.lit(1000.0)).alias("durationstart"),
        "maxtem", "mintem",
        F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avrtem"))


def session_features(messages: DataFrame) -> DataFrame:
    """Per run: water temperature max/min/mean and seconds until the shaft ramps up."""
    return features_from_partials(session_partials(messages)).select(*FEATURE_COLUMNS)


def feature_vectors(pivot: DataFrame) -> DataFrame:
    """Electrical rows with all six values, plus ``features`` in prediction order."""
    full = pivot.where(F.greatest(*[F.col(c).isNull() for c in ELECTRICAL_SENSORS]) == F.lit(False))
    return full.select("id", *ELECTRICAL_SENSORS,
                       F.array(*[F.col(c) for c in FEATURE_ORDER]).alias("features"))


def phase_imbalance(messages: DataFrame) -> DataFrame:
    """Largest deviation of a phase current from the three-phase mean, over the mean."""
    cur = messages.select(
        F.col("msgid").alias("id"), "rpi", "time",
        *[decimal_value(first_reading("data", s)).alias(s) for s in ("g01eleia", "g01eleib", "g01eleic")])
    cur = cur.where(F.col("g01eleia").isNotNull() & F.col("g01eleib").isNotNull() & F.col("g01eleic").isNotNull())
    m = (F.col("g01eleia") + F.col("g01eleib") + F.col("g01eleic")) / F.lit(3.0)
    cur = cur.withColumn("mean_current", m).where(F.col("mean_current") > 0)
    dev = F.greatest(*[F.abs(F.col(s) - F.col("mean_current")) for s in ("g01eleia", "g01eleib", "g01eleic")])
    return cur.select("id", "rpi", "time", "mean_current", (dev / F.col("mean_current")).alias("imbalance"))


def ml_vectors(vectors: DataFrame, handle_invalid: str = "error", output: str = "fv") -> DataFrame:
    """The six electrical columns assembled into an MLlib vector (prediction order).

    ``handle_invalid`` is VectorAssembler's: ``error`` stops on a null input,
    ``skip`` drops the row, ``keep`` puts NaN in its place.
    """
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=FEATURE_ORDER, outputCol=output,
                           handleInvalid=handle_invalid).transform(vectors)


def ramp_up_by_device(features: DataFrame) -> DataFrame:
    """Engine-start health per device, from session features.

    Per device (the text before the last two ``-`` of the run id): runs,
    runs that reached the ramp threshold, and the mean and longest ramp-up in
    seconds over those.
    """
    from gensight.functions.ids import text_before_last_two

    f = features.withColumn("rpi", text_before_last_two("sessionid")).where(F.col("rpi").isNotNull())
    ramped = F.col("durationstart").isNotNull()
    return f.groupBy("rpi").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(ramped, F.lit(1))).alias("ramped"),
        F.avg("durationstart").alias("mean_ramp_seconds"), F.max("durationstart").alias("max_ramp_seconds"))
