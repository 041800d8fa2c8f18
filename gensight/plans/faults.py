"""Fault jobs: detection into the fault table, incremental export, counts, episodes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.operators import faults as flt
from gensight.operators import forecast
from gensight.operators.readings import explode_readings
from gensight.plans import common
from gensight.sources.marks import MarkLog, new_mark, rows_after
from gensight.sources.tables import read_table
from gensight.sources.topics import Topic, as_records

# The forecast learns from messages before 2025-03-21 00:00 UTC.
DEFAULT_SPLIT_MS = 1_742_515_200_000
# First export mark when none is given: 2025-03-26 14:40 UTC.
DEFAULT_MARK_MS = 1_743_000_000_000


def faults(spark: SparkSession, base: str) -> DataFrame:
    """Fault rows over the current messages."""
    found = flt.faulty("data", read_table(spark, base, "sensor_limits"))
    return flt.fault_rows(common.messages(spark, base, ["rpi", "time"], computed={"faults": found}),
                          common.devices(spark, base))


def detect_faults(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One row per reading outside its limits, upserted into the fault table on id."""
    out = common.job_dir(spark, "detect_faults", out)
    return common.keyed_write(spark, out, "detectfalse", faults(spark, base), ["id"]).select(*flt.FAULT_COLUMNS)


def export_new_faults(spark: SparkSession, base: str, out: str | None = None,
                      mark_ms: int | None = DEFAULT_MARK_MS, topic: str = "detectfalse",
                      topic_format: str = "parquet", topic_options: dict | None = None) -> DataFrame:
    """Publish fault rows newer than the mark (keyed on id) and store the new mark.

    ``mark_ms=None`` continues from the mark stored under ``out``.
    """
    return export_faults_since(spark, base, mark_ms, out, topic, topic_format, topic_options)[0]


def export_faults_since(spark: SparkSession, base: str, mark_ms: int | None, out: str | None = None,
                        topic: str = "detectfalse", topic_format: str = "parquet",
                        topic_options: dict | None = None) -> tuple[DataFrame, int | None]:
    """As ``export_new_faults``; gives the rows and the mark to go on from."""
    out = common.job_dir(spark, "export_new_faults", out)
    marks = MarkLog(spark, f"{out}/marks/{topic}")
    mark = marks.read() if mark_ms is None else mark_ms
    rows = rows_after(faults(spark, base), mark)
    staged = f"{out}/exports/{topic}-{uuid.uuid4().hex}"
    rows.write.mode("append").parquet(staged)
    exported = spark.read.parquet(staged)
    records = as_records(exported, "id", flt.FAULT_COLUMNS)
    Topic(topic, out, topic_format, topic_options).publish(records)
    reached = new_mark(exported, mark)
    marks.advance(reached)
    return exported.select("msgid", "pos", F.col("id").alias("key"),
                           F.to_json(F.struct(*[F.col(c) for c in flt.FAULT_COLUMNS])).alias("value"),
                           "time"), reached


def fault_counts_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Faults per city and sensor with affected devices and messages."""
    return flt.fault_counts_by_city(faults(spark, base), common.devices(spark, base))


def fault_episodes(spark: SparkSession, base: str, quiet_ms: int = 60_000) -> DataFrame:
    """Faults of one device and sensor merged into episodes split by quiet spells."""
    return flt.fault_episodes(common.materialize(faults(spark, base)), quiet_ms)


def fault_rate_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Faults per 1,000 judged readings by genset model class, size and sensor."""
    return flt.fault_rate_by_model(explode_readings(common.messages(spark, base, common.READING_COLUMNS)),
                                   read_table(spark, base, "sensor_limits"), common.devices(spark, base))


def forecast_faults(spark: SparkSession, base: str, horizon_ms: int = forecast.HORIZON_MS,
                    split_ms: int = DEFAULT_SPLIT_MS) -> DataFrame:
    """For every message, the probability that its device shows a fault within ``horizon_ms``.

    The model learns from messages whose horizon ended by ``split_ms``; later ones show how
    good it is.
    """
    found = F.coalesce(F.size(flt.faulty("data", read_table(spark, base, "sensor_limits"))), F.lit(0))
    messages = common.materialize(common.messages(spark, base, ["sessionid", "rpi", "time"], computed={"faults": found}))
    newest = messages.agg(F.max("time")).first()[0]
    rows = forecast.described(forecast.labelled(messages, horizon_ms, split_ms, newest))
    # read several times by the training
    return forecast.scored(common.materialize(rows)).select("msgid", "rpi", "time", "label", "split", "p_fault")
