"""Alerts on generator sets whose connection went down while their engine was running.

An offline status after a stop message is how a day ends; one in the middle of a run is worth a
call. Messages and statuses come by different ways and in any order, so each status waits until
nothing that could change its verdict can still land.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gensight.functions.ids import embedded_number
from gensight.functions.jsontext import row_json
from gensight.operators.readings import end_reading_number
from gensight.operators.status import status_code
from gensight.plans.common import devices, job_dir
from gensight.schemas import STATUS_MESSAGE, TELEMETRY_MESSAGE
from gensight.sources.feed import decode, with_text
from gensight.sources.topics import Topic
from gensight.streaming.feed_streams import feed_stream
from gensight.streaming.runner import checkpoint_path, run_available
from gensight.streaming.telemetry_streams import telemetry_stream

LATE_MS = 600_000
LOST = "msgid string, rpi string, time bigint, last_time bigint"
ALERT = f"{LOST}, user_id string"
STATE = ("messages array<struct<time: bigint, stop: boolean>>, statuses array<struct<time: bigint, msgid: string, "
         "at: bigint, partition_id: int, msg_offset: bigint, down: boolean>>")


def events(writes: DataFrame, feed: DataFrame) -> DataFrame:
    """Messages and statuses of both streams in one: every row of either gives one event.

    ``status_id`` is set for statuses only. Rows of other kinds have no ``rpi``; they still tell
    how far landing has come. ``landed`` is rounded up to milliseconds, so that it is after a
    whole millisecond exactly if the row is.
    """
    def stop(data: str) -> F.Column:
        return F.coalesce(end_reading_number(data) != 0, F.lit(False))

    records = with_text(feed).select(
        F.when(F.col("topic") == "messenger", decode("value_text", TELEMETRY_MESSAGE)).alias("m"),
        F.when(F.col("topic") == "status", decode("value_text", STATUS_MESSAGE)).alias("s"),
        F.unix_micros("broker_ts").alias("at"), "partition_id", "msg_offset")
    status_id = F.when(F.length("s.msgid") > 0, F.col("s.msgid"))
    of_feed = records.select(
        F.timestamp_millis(F.ceil(F.col("at") / F.lit(1000))).alias("landed"),
        F.coalesce("m.rpi", F.when(status_id.isNotNull(), F.col("s.rpi"))).alias("rpi"),
        F.coalesce("m.time", embedded_number(status_id)).alias("time"), stop("m.data").alias("stop"),
        status_id.alias("status_id"), F.coalesce(status_code(F.col("s.status")) == 0, F.lit(False)).alias("down"),
        "at", "partition_id", "msg_offset")
    of_table = writes.select(
        F.timestamp_millis("landed_ms").alias("landed"), "rpi", "time", stop("data").alias("stop"),
        F.lit(None).cast("string").alias("status_id"), F.lit(False).alias("down"), F.lit(0).cast("long").alias("at"),
        F.lit(0).alias("partition_id"), F.lit(0).cast("long").alias("msg_offset"))
    return of_table.unionByName(of_feed)


def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState,
           late_ms: int = LATE_MS) -> Iterator[pd.DataFrame]:
    """Add one device's new events to its state and give the lost connections that are certain."""
    messages: dict[int, bool] = {}
    statuses: dict[str, tuple] = {}
    if state.exists:
        messages = dict(map(tuple, state.get[0]))
        statuses = {s[1]: tuple(s) for s in state.get[1]}
    if not state.hasTimedOut:
        for frame in frames:
            for time, stop, name, at, part, offset, down in zip(*(frame[c].tolist() for c in (
                    "time", "stop", "status_id", "at", "partition_id", "msg_offset", "down"))):
                if name is None:
                    messages[time] = stop or messages.get(time, False)
                else:
                    status = (time, name, at, part, offset, down)
                    # of several records of one status the first counts
                    statuses[name] = min(status, statuses.get(name, status), key=lambda s: s[2:5])
    # rows up to the watermark have landed, and at least one after it
    landed = state.getCurrentWatermarkMs()
    times = sorted(messages)
    lost, waiting = [], []
    for status in statuses.values():
        time, name, down = status[0], status[1], status[5]
        if time + late_ms - 1 >= landed:
            waiting.append(status)
            continue
        known = bisect_right(times, time)
        if down and known and not messages[times[known - 1]]:
            lost.append((name, key[0], time, times[known - 1]))
    # what can still land or waits is newer than this; of older messages only the last one matters
    settled = bisect_right(times, landed - late_ms)
    state.update(([(t, messages[t]) for t in times[max(settled - 1, 0):]], waiting))
    if waiting:
        state.setTimeoutTimestamp(min(s[0] for s in waiting) + late_ms - 1)
    if lost:
        yield pd.DataFrame(lost, columns=["msgid", "rpi", "time", "last_time"])


def lost_connections(writes: DataFrame, feed: DataFrame, late_ms: int = LATE_MS) -> DataFrame:
    """Stream of offline statuses whose device's last message before them was not a stop.

    ``writes`` and ``feed`` are streams with the columns of the message table and of the broker
    feed, read in landing order. Events without a device or time, and those that land more than
    ``late_ms`` after their time, are left out. Records that share a status id are taken to name
    the same device. State holds, per device, the last ``late_ms`` of message times and the
    statuses that wait; times that a wrong clock puts into the future stay until then.
    """
    # Every row counts for the watermark: the condition reads its column, so Spark keeps it behind.
    seen = events(writes, feed).withWatermark("landed", "1 millisecond")
    in_time = F.col("rpi").isNotNull() & (F.unix_millis("landed") <= F.col("time") + late_ms)

    def run(key, frames, state):
        return follow(key, frames, state, late_ms)

    return seen.where(F.coalesce(in_time, F.lit(False))).groupBy("rpi").applyInPandasWithState(
        run, LOST, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def connection_lost_alerts_writer(spark: SparkSession, base: str, out: str, topic: str = "connectionLost",
                                  topic_format: str = "parquet", topic_options: dict | None = None,
                                  writes: DataFrame | None = None, feed: DataFrame | None = None,
                                  late_ms: int = LATE_MS):
    """Unstarted writer that publishes each lost connection once, keyed on its status message.

    ``writes`` and ``feed`` are any streams with the columns of the landed tables; those under
    ``base`` if not given.
    """
    lost = lost_connections(telemetry_stream(spark, base) if writes is None else writes,
                            feed_stream(spark, base) if feed is None else feed, late_ms)
    owners = devices(spark, base).select("rpi", F.col("userid").alias("user_id"))
    alerts = lost.join(owners, "rpi", "left").select("msgid", "rpi", "time", "last_time", "user_id")
    return Topic(topic, out, topic_format, topic_options).stream_writer(
        alerts.select(F.col("msgid").alias("key"), row_json(alerts).alias("value")),
        checkpoint_path(out, "connection_lost_alerts"))


def connection_lost_alerts(spark: SparkSession, base: str, out: str | None = None,
                           topic: str = "connectionLost") -> DataFrame:
    """Publish the connections that were lost during a run and return all alerts of the topic.

    A second run with the same ``out`` goes on from the checkpoint: statuses that waited are
    decided by rows that land later, and none is published twice.
    """
    out = job_dir(spark, "connection_lost_alerts", out)
    run_available(connection_lost_alerts_writer(spark, base, out, topic))
    return Topic(topic, out).read(spark).select(F.from_json("value", ALERT).alias("alert")).select("alert.*")
