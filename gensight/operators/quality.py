"""Data-quality and monitoring summaries over messages, readings, runs and the feed.

All are grouped aggregations with map-side partial aggregation, so a device
that sends a large share of all rows costs one partial row per task, not a
hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gensight.functions.ids import embedded_number, epoch_day, hour_floor_ts, text_before_last_two
from gensight.functions.jsontext import has_string_field, is_json_object
from gensight.operators.readings import end_reading_number
from gensight.operators.sequences import with_neighbour


def device_last_seen(messages: DataFrame, as_of_ms: int) -> DataFrame:
    rows = messages.where(F.col("rpi").isNotNull())
    g = rows.groupBy("rpi").agg(
        F.count(F.lit(1)).alias("messages"), F.max("time").alias("last_time"),
        F.max("landed_ms").alias("last_landed"))
    return g.withColumn("silent_ms", F.lit(as_of_ms).cast("bigint") - F.col("last_time"))


def late_arrivals(writes: DataFrame, late_ms: int = 300_000) -> DataFrame:
    rows = writes.where(F.col("rpi").isNotNull() & F.col("time").isNotNull())
    delay = F.col("landed_ms") - F.col("time")
    g = rows.groupBy("rpi").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > F.lit(late_ms), F.lit(1))).alias("late"),
        F.max(delay).alias("max_delay"))
    return g.withColumn("share_late", F.col("late") / F.col("rows"))


def duplicate_deliveries(writes: DataFrame) -> DataFrame:
    """Per device: writes, messages, repeated ids and ids rewritten with other content.

    Contents are compared through a SHA-256 digest of their JSON form (null
    fields omitted, reading order kept), so the distinct count shuffles 32 bytes
    per write rather than the readings themselves.
    """
    content = F.sha2(F.to_json(F.struct("sessionid", "time", "type", "data")), 256)
    per_msg = writes.groupBy("rpi", "msgid").agg(
        F.count(F.lit(1)).alias("_w"), F.countDistinct(content).alias("_v"))
    return per_msg.groupBy("rpi").agg(
        F.sum("_w").cast("bigint").alias("writes"), F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_w") > 1, F.lit(1))).alias("repeated"),
        F.count(F.when(F.col("_v") > 1, F.lit(1))).alias("changed"))


def feed_quality(feed_text: DataFrame) -> DataFrame:
    """Per topic: records, unreadable payloads, objects without msgid, null keys, redeliveries."""
    obj = F.is_valid_utf8("value") & is_json_object("value_text")
    f = feed_text.withColumn("_obj", obj)
    per_topic = f.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("_obj"), F.lit(1))).alias("bad_json"),
        F.count(F.when(F.col("_obj") & ~has_string_field("value_text", "msgid"), F.lit(1))).alias("no_msgid"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("null_key"))
    # copies of one (key, value) pair: compared through a 256-bit digest plus length,
    # so the shuffle moves 40 bytes per pair instead of the payload
    pairs = feed_text.groupBy("topic", "key", F.sha2(F.col("value"), 256).alias("_h"),
                              F.length("value").alias("_l")).agg(F.count(F.lit(1)).alias("_n"))
    red = pairs.groupBy("topic").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("redelivered"))
    return per_topic.join(red, "topic", "left").select(
        "topic", "records", "bad_json", "no_msgid", "null_key",
        F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered"))


def feed_topic_volume(feed: DataFrame) -> DataFrame:
    return feed.groupBy("topic", hour_floor_ts("broker_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.countDistinct("key").alias("keys"))


def sensor_catalog(readings: DataFrame) -> DataFrame:
    g = readings.groupBy("sensor", "type").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("msgid").alias("messages"),
        F.countDistinct("rpi").alias("devices"), F.min("time").alias("first_time"),
        F.max("time").alias("last_time"), F.count("value").alias("_num"))
    return g.withColumn("numeric_share", F.col("_num") / F.col("readings")).drop("_num")


def hourly_sensor_means(readings: DataFrame) -> DataFrame:
    r = readings.where(F.col("rpi").isNotNull() & F.col("time").isNotNull() & F.col("value").isNotNull())
    hour = (F.col("time") - F.pmod(F.col("time"), F.lit(3_600_000))).alias("hour_ms")
    return r.groupBy("rpi", "sensor", hour).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def sensor_daily_stats(readings: DataFrame) -> DataFrame:
    r = readings.where(F.col("time").isNotNull())
    return r.groupBy("sensor", epoch_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("bad"),
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.stddev_samp("value").alias("stddev"))


def sensor_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 per sensor (rank error about 1/accuracy of n), exact n."""
    r = readings.where(F.col("value").isNotNull() & F.col("sensor").isNotNull())
    g = r.groupBy("sensor").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_p"))
    return g.select("sensor", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                    F.col("_p")[2].alias("p99"))


def approx_active_devices(writes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: a HyperLogLog estimate of distinct devices and the exact number of
    distinct messages.

    The two are separate aggregations joined on the day: in one ``agg`` Spark
    would first group by ``(day, msgid)`` for the exact count and keep one sketch
    buffer per message.
    """
    r = writes.where(F.col("rpi").isNotNull() & F.col("time").isNotNull()).withColumn("day", epoch_day("time"))
    devices = r.groupBy("day").agg(F.approx_count_distinct("rpi", rsd).cast("double").alias("devices"))
    messages = r.groupBy("day").agg(F.countDistinct("msgid").alias("messages"))
    return devices.join(messages, "day").select("day", "devices", "messages")


def message_gaps(messages: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    rows = messages.where(F.col("rpi").isNotNull() & F.col("time").isNotNull()).select("rpi", "msgid", "time")
    prev = with_neighbour(rows, ["rpi"], ["time", "msgid"], "time", ["msgid", "time"], direction="previous")
    gap = F.col("time") - F.col("_nb.time")
    return prev.where(gap > F.lit(gap_ms)).select(
        "rpi", F.col("_nb.msgid").alias("from_msgid"), F.col("msgid").alias("to_msgid"),
        F.col("_nb.time").alias("from_time"), F.col("time").alias("to_time"), gap.alias("gap"))


def run_summary_by_device(runs: DataFrame) -> DataFrame:
    r = runs.where(F.col("rpi").isNotNull())
    good = F.when(F.col("duration") >= 0, F.col("duration"))
    return r.groupBy("rpi").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("duration").isNull() | (F.col("duration") < 0), F.lit(1))).alias("bad_runs"),
        F.coalesce(F.sum(good), F.lit(0.0)).alias("total_hours"),
        F.avg(good).alias("mean_hours"), F.max(good).alias("max_hours"))


def top_devices_by_hours(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most run hours (ties by rpi); planned as a top-k."""
    top = summary.orderBy(F.col("total_hours").desc(), F.col("rpi").asc()).limit(k)
    w = Window.orderBy(F.col("total_hours").desc(), F.col("rpi").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "rpi", "total_hours", "runs")


def session_completeness(messages: DataFrame) -> DataFrame:
    rows = messages.where(F.col("sessionid").isNotNull()).withColumn("_te", end_reading_number())
    t = F.col("type")
    return rows.groupBy("sessionid").agg(
        F.count(F.when(t == "electrical", F.lit(1))).alias("electrical"),
        F.count(F.when(t == "environmental", F.lit(1))).alias("environmental"),
        F.count(F.when(t.isNull() | ~t.isin("electrical", "environmental", "operation"), F.lit(1))).alias("other_type"),
        F.max(F.coalesce(F.col("_te") == 0, F.lit(False))).alias("has_start"),
        F.max(F.coalesce(F.col("_te") != 0, F.lit(False))).alias("has_stop"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count(F.when(F.col("data").isNull() | (F.size("data") == 0), F.lit(1))).alias("empty"))


def open_runs(messages: DataFrame) -> DataFrame:
    rows = messages.where(F.col("sessionid").isNotNull()).withColumn("_te", end_reading_number())
    g = rows.groupBy("sessionid").agg(
        F.max(F.coalesce(F.col("_te") != 0, F.lit(False))).alias("_stop"),
        F.max(F.coalesce(F.col("_te") == 0, F.lit(False))).alias("has_start"),
        F.max("time").alias("last_time"), F.countDistinct("msgid").alias("messages"))
    return g.where(~F.col("_stop")).select(
        "sessionid", text_before_last_two("sessionid").alias("rpi"),
        embedded_number("sessionid").alias("begin_ms"), "has_start", "last_time", "messages")
