"""Jobs over the landed message table: current content, readings, runs, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.operators import features as feat
from gensight.operators import quality, readings
from gensight.operators import runs as run_ops
from gensight.plans.common import (READING_COLUMNS, RUN_COLUMNS, RUN_SENSORS, job_dir, keyed_write,
                                   messages)
from gensight.schemas import ELECTRICAL_SENSORS, SHAFT, WATER_TEMPERATURE
from gensight.sources.keyed import compact, current_version
from gensight.sources.tables import read_table
from gensight.sources.topics import Topic, as_records

FEATURE_SENSORS = [WATER_TEMPERATURE, SHAFT]


def latest_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """The landed message table resolved to one current row per msgid."""
    return messages(spark, base)


def compact_telemetry(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rewrite the append-only message table as its current rows into a new version
    folder, switch readers to it, and return the new version as read back."""
    root = f"{job_dir(spark, 'compact_telemetry', out)}/telemetry"
    compact(spark, messages(spark, base), root)
    return spark.read.parquet(current_version(spark, root))


def explode_readings(spark: SparkSession, base: str) -> DataFrame:
    """One row per reading of each current message."""
    return readings.explode_readings(messages(spark, base, READING_COLUMNS))


def pivot_readings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Wide electrical row per message, upserted into the ``ml`` table keyed on id."""
    out = job_dir(spark, "pivot_readings", out)
    return keyed_write(spark, out, "ml", readings.pivot_readings(messages(spark, base, ["data"], sensors=ELECTRICAL_SENSORS)), ["id"])


def run_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Begin/end instants of every operation message (inspection output)."""
    return readings.run_pairs(messages(spark, base, RUN_COLUMNS, sensors=RUN_SENSORS))


def run_durations(spark: SparkSession, base: str, out: str | None = None,
                  as_of_ms: int | None = None, lookback_ms: int | None = None,
                  topic: str = "analyticoperation", topic_format: str = "parquet",
                  topic_options: dict | None = None, resolved: bool = False) -> DataFrame:
    """Hours per finished run: upserted into the run table and published to a topic.

    The rows are computed once: the run table batch is written first, and the
    topic is published from that written batch. ``lookback_ms=None`` (the
    default here) covers all history; the scheduled form passes ``as_of_ms`` and
    a look-back such as ``runs.DEFAULT_LOOKBACK_MS``. With ``resolved=True``
    ``base`` holds a compacted message table (one row per msgid): the plan is
    then one scan with the look-back pushed into it and no exchange.
    """
    out = job_dir(spark, "run_durations", out)
    rows = run_ops.run_durations(messages(spark, base, RUN_COLUMNS, resolved, RUN_SENSORS), as_of_ms, lookback_ms)
    # a look-back covers only the newer runs, so the others stay in the table
    covered = None if lookback_ms is None else F.col("time") > as_of_ms - lookback_ms
    written = keyed_write(spark, out, "analyticoperation", rows, ["id"], scope=covered)
    Topic(topic, out, topic_format, topic_options).publish(as_records(written, "id", run_ops.RUN_COLUMNS))
    return written.select(*run_ops.RUN_COLUMNS)


def run_durations_float32(spark: SparkSession, base: str) -> DataFrame:
    """Durations computed with the old 32-bit float arithmetic (all history)."""
    return run_ops.run_durations_float32(messages(spark, base, RUN_COLUMNS, sensors=RUN_SENSORS))


def open_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs without a stop message."""
    return quality.open_runs(messages(spark, base, ["sessionid", "time", "data"], sensors=RUN_SENSORS))


def session_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per run: message counts by kind, start/stop presence, time range, empty messages."""
    return quality.session_completeness(messages(spark, base, ["sessionid", "type", "time", "data"]))


def session_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per run features, upserted into the feature table keyed on id."""
    out = job_dir(spark, "session_features", out)
    rows = feat.session_features(messages(spark, base, ["sessionid", "time", "data"], sensors=FEATURE_SENSORS))
    return keyed_write(spark, out, "feature", rows, ["id"]).select(*feat.FEATURE_COLUMNS)


def ramp_up_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Per device: runs, runs reaching 95% of nominal shaft speed, mean and longest ramp-up."""
    return feat.ramp_up_by_device(feat.session_features(messages(spark, base, ["sessionid", "time", "data"], sensors=FEATURE_SENSORS)))


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Six-reading electrical feature vectors for prediction."""
    return feat.feature_vectors(readings.pivot_readings(messages(spark, base, ["data"], sensors=ELECTRICAL_SENSORS)))


def predict_from_features(spark: SparkSession, base: str, train_share: float = 0.8) -> DataFrame:
    """Fault condition predicted from the six-reading vectors by a random forest
    trained on the earlier messages; all messages are scored, those without a time as ``untimed``."""
    from gensight.operators import prediction

    cur = messages(spark, base, ["rpi", "time", "data"], sensors=ELECTRICAL_SENSORS)
    vectors = feat.feature_vectors(readings.pivot_readings(cur)).join(
        cur.select(F.col("msgid").alias("id"), "rpi", "time"), "id")
    labelled = prediction.fault_labels(vectors, read_table(spark, base, "sensor_limits"))
    return prediction.train_and_score(labelled, train_share)


def phase_imbalance(spark: SparkSession, base: str) -> DataFrame:
    """Phase-current imbalance of every electrical message."""
    return feat.phase_imbalance(messages(spark, base, ["rpi", "time", "data"], sensors=ELECTRICAL_SENSORS))
