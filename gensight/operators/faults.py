"""Out-of-range readings (faults), their counts and episodes.

A reading is a fault when its sensor has limits and its numeric value is below
``lo`` or above ``hi`` (inclusive limits; a null bound sets no limit). Values
that are not numbers are never faults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensight.functions.ids import stable_id
from gensight.functions.values import decimal_value
from gensight.operators.sequences import label_islands, with_neighbour

FAULTY = "array<struct<pos int, sensor string, v string, value double>>"
FAULT_COLUMNS = ["id", "msgid", "pos", "sensor", "value", "user_id", "generator_id",
                 "false_detail", "time"]


def faulty(data: str, limits: DataFrame) -> Column:
    """The faults among the readings of a message: an array of ``FAULTY``, worked out row by row.

    ``limits`` is the settings table of sensors; its rows become part of the expression, so
    readings within their limits are dropped before anything is shuffled.
    """
    bounds = limits.select("sensor", F.col("lo").cast("double"), F.col("hi").cast("double")).collect()
    if not bounds:
        return F.array().cast(FAULTY)
    of_sensor = F.create_map(*[part for sensor, lo, hi in bounds for part in (
        F.lit(sensor), F.struct(F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi")))])

    def bad(r: Column) -> Column:
        limit = F.try_element_at(of_sensor, r["sensor"])
        return F.coalesce((r["value"] < limit["lo"]) | (r["value"] > limit["hi"]), F.lit(False))

    readings = F.transform(data, lambda r, k: F.struct(
        (k + 1).cast("int").alias("pos"), r["id"].alias("sensor"), r["v"].alias("v")))
    judged = F.filter(readings, lambda r: r["sensor"].isin(*[sensor for sensor, _, _ in bounds]))
    return F.filter(F.transform(judged, lambda r: F.struct(
        r["pos"].alias("pos"), r["sensor"].alias("sensor"), r["v"].alias("v"), decimal_value(r["v"]).alias("value"))), bad)


def fault_rows(messages: DataFrame, owners_by_device: DataFrame) -> DataFrame:
    """One row per fault of ``messages`` ``(msgid, rpi, time, faults)``, with the device's owner."""
    faults = messages.select("msgid", "rpi", "time", F.inline("faults"))
    return with_owners(faults, owners_by_device)


def out_of_range(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings (from ``explode_readings``) outside their sensor's limits, with lo/hi."""
    lim = limits.select(F.col("sensor").alias("_ls"), "lo", "hi")
    j = readings.where(F.col("value").isNotNull()).join(lim, F.col("sensor") == F.col("_ls"))
    bad = (F.col("lo").isNotNull() & (F.col("value") < F.col("lo"))) | (
        F.col("hi").isNotNull() & (F.col("value") > F.col("hi")))
    return j.where(bad).drop("_ls")


def detect_faults(readings: DataFrame, limits: DataFrame, owners_by_device: DataFrame) -> DataFrame:
    """One row per faulty reading, with its device and the device's owner."""
    return with_owners(out_of_range(readings, limits), owners_by_device)


def with_owners(faults: DataFrame, owners_by_device: DataFrame) -> DataFrame:
    """Fault rows as they are stored: ``FAULT_COLUMNS``."""
    own = owners_by_device.select(F.col("rpi").alias("_orpi"), F.col("userid").alias("user_id"))
    j = faults.join(own, F.col("rpi") == F.col("_orpi"), "left")
    return j.select(
        stable_id("msgid", "pos").alias("id"), "msgid", "pos", "sensor", "value", "user_id",
        F.col("rpi").alias("generator_id"),
        F.concat(F.col("sensor"), F.lit("="), F.col("v")).alias("false_detail"), "time")


def fault_counts_by_city(faults: DataFrame, devices: DataFrame) -> DataFrame:
    """Faults per (city, sensor) with affected devices and messages; null city is a group."""
    city = devices.select(F.col("rpi").alias("_crpi"), "city")
    j = faults.join(city, F.col("generator_id") == F.col("_crpi"), "left")
    return j.groupBy("city", "sensor").agg(
        F.count(F.lit(1)).alias("faults"),
        F.countDistinct("generator_id").alias("devices"),
        F.countDistinct("msgid").alias("messages"))


def fault_episodes(faults: DataFrame, quiet_ms: int = 60_000) -> DataFrame:
    """Faults of one device and sensor merged into episodes split by quiet spells."""
    rows = faults.where(F.col("generator_id").isNotNull() & F.col("time").isNotNull()).select(
        "generator_id", "sensor", "time", "msgid", "pos", "value")
    key = ["generator_id", "sensor"]
    order = ["time", "msgid", "pos"]
    prev = with_neighbour(rows, key, order, "time", ["time"], direction="previous", name="_p",
                          keep_bucket=True)
    starts = F.col("_p").isNull() | ((F.col("time") - F.col("_p.time")) > F.lit(quiet_ms))
    labelled = label_islands(prev, key, order, "time", starts, name="_ep")
    return labelled.groupBy(*key, "_ep").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.count(F.lit(1)).alias("faults"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value")).drop("_ep")


def fault_rate_by_model(readings: DataFrame, limits: DataFrame, devices: DataFrame) -> DataFrame:
    """Faults per 1,000 judged readings by genset model class, size and sensor.

    Judged readings are numeric readings of sensors that have limits; the
    model class and rated size come from each device's current genset record
    (null when unknown, as their own group).
    """
    lim = limits.select(F.col("sensor").alias("_ls"), "lo", "hi")
    judged = readings.where(F.col("value").isNotNull()).join(lim, F.col("sensor") == F.col("_ls"))
    bad = (F.col("lo").isNotNull() & (F.col("value") < F.col("lo"))) | (
        F.col("hi").isNotNull() & (F.col("value") > F.col("hi")))
    cls = (devices.select(F.col("rpi").alias("_r"), F.col("type").alias("_gt"),
                          F.col("size").alias("_gs")))
    j = (judged.select("rpi", "sensor", bad.alias("_bad"))
         .join(cls, F.col("rpi") == F.col("_r"), "left")
         .select("rpi", "sensor", "_bad", F.col("_gt").alias("type"), F.col("_gs").alias("size")))
    g = j.groupBy("type", "size", "sensor").agg(
        F.count(F.lit(1)).alias("readings"), F.count(F.when(F.col("_bad"), F.lit(1))).alias("faults"),
        F.countDistinct("rpi").alias("devices"))
    return g.withColumn("per_1000", F.col("faults") * F.lit(1000.0) / F.col("readings"))
