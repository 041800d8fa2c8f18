"""Alerts on whole fault episodes: one when a spell of faults is over, not one per reading.

An episode is over when nothing that could still belong to it can arrive. That follows
from when rows land, not from the devices' clocks: the stream's watermark runs on landing
time, so a device whose clock is years ahead closes no other device's episodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gensight.functions.jsontext import row_json
from gensight.operators.faults import faulty
from gensight.plans.common import devices, job_dir
from gensight.sources.tables import read_table
from gensight.sources.topics import Topic
from gensight.streaming.runner import checkpoint_path, run_available

QUIET_MS = 60_000
LATE_MS = 600_000
EPISODE = ("generator_id string, sensor string, start_time bigint, end_time bigint, faults bigint, "
           "min_value double, max_value double")
ALERT = f"{EPISODE}, user_id string"
# Faults of an open episode. Those too old to get new neighbours are kept as one part without a name.
PARTS = "parts array<struct<start: bigint, end: bigint, faults: bigint, low: double, high: double, fault: string>>"


def episodes(parts: list[tuple], quiet_ms: int) -> list[list[tuple]]:
    """``parts`` in order of time, split where more than ``quiet_ms`` lie between them."""
    found: list[list[tuple]] = []
    reached = None
    for part in sorted(parts, key=lambda p: p[:2]):
        if reached is None or part[0] - reached > quiet_ms:
            found.append([])
            reached = part[1]
        found[-1].append(part)
        reached = max(reached, part[1])
    return found


def joined(parts: list[tuple]) -> tuple:
    """Several parts of an episode as one. Writes of one fault count once."""
    named = {p[5] for p in parts if p[5] is not None}
    return (min(p[0] for p in parts), max(p[1] for p in parts),
            len(named) + sum(p[2] for p in parts if p[5] is None),
            min(p[3] for p in parts), max(p[4] for p in parts), None)


def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState,
           quiet_ms: int = QUIET_MS, late_ms: int = LATE_MS) -> Iterator[pd.DataFrame]:
    """Add new faults of one device and sensor to its open episodes and give those that are over."""
    parts = [tuple(part) for part in state.get[0]] if state.exists else []
    if not state.hasTimedOut:
        for frame in frames:
            parts += [(t, t, 1, v, v, f"{pos} {msgid}") for t, v, pos, msgid in
                      zip(frame["time"].tolist(), frame["value"].tolist(), frame["pos"].tolist(), frame["msgid"])]
    # rows up to the watermark have landed, and at least one after it
    landed = state.getCurrentWatermarkMs()
    closed, still_open, next_close = [], [], []
    for episode in episodes(parts, quiet_ms):
        closes = max(p[1] for p in episode) + quiet_ms + late_ms - 1
        if closes < landed:
            closed.append((*key, *joined(episode)[:5]))
            continue
        settled = [p for p in episode if p[1] < landed - late_ms]
        still_open += ([joined(settled)] if settled else []) + [p for p in episode if p[1] >= landed - late_ms]
        next_close.append(closes)
    if still_open:
        state.update((still_open,))
        state.setTimeoutTimestamp(min(next_close))
    elif state.exists:
        state.remove()
    if closed:
        yield pd.DataFrame(closed, columns=["generator_id", "sensor", "start_time", "end_time", "faults",
                                            "min_value", "max_value"])


def closed_episodes(writes: DataFrame, limits: DataFrame, quiet_ms: int = QUIET_MS,
                    late_ms: int = LATE_MS) -> DataFrame:
    """Stream of fault episodes that are over, from a stream of message writes in landing order.

    Faults of one device and sensor belong together if at most ``quiet_ms`` lie between
    them. Those without a device or time, and those that land more than ``late_ms`` after
    their time, are left out. State holds open episodes only.
    """
    # Every row counts for the watermark. Spark moves a condition in front of it unless the
    # condition reads the watermark's column, so this one does, and as a whole.
    seen = writes.withColumn("landed", F.timestamp_millis("landed_ms")).withWatermark("landed", "1 millisecond")
    faults = seen.select("msgid", "rpi", "time", "landed", F.explode_outer(faulty("data", limits)).alias("fault"))
    in_time = F.col("fault").isNotNull() & F.col("rpi").isNotNull() & (F.unix_millis("landed") <= F.col("time") + late_ms)
    faults = faults.where(F.coalesce(in_time, F.lit(False))).select(
        "msgid", "rpi", "time", "landed", "fault.pos", "fault.sensor", "fault.value")

    def run(key, frames, state):
        return follow(key, frames, state, quiet_ms, late_ms)

    return faults.groupBy("rpi", "sensor").applyInPandasWithState(
        run, EPISODE, PARTS, "append", GroupStateTimeout.EventTimeTimeout)


def fault_episode_alerts_writer(spark: SparkSession, base: str, out: str, topic: str = "faultEpisodes",
                                topic_format: str = "parquet", topic_options: dict | None = None,
                                max_files_per_trigger: int | None = None, source: DataFrame | None = None,
                                quiet_ms: int = QUIET_MS, late_ms: int = LATE_MS):
    """Unstarted writer that publishes each closed episode, keyed on device, sensor and start.

    ``source`` is any stream with the columns of the message table, such as decoded broker
    records; the landed table under ``base`` if not given.
    """
    from gensight.streaming.telemetry_streams import telemetry_stream

    writes = telemetry_stream(spark, base, max_files_per_trigger) if source is None else source
    over = closed_episodes(writes, read_table(spark, base, "sensor_limits"), quiet_ms, late_ms)
    owners = devices(spark, base).select(F.col("rpi").alias("generator_id"), F.col("userid").alias("user_id"))
    alerts = over.join(owners, "generator_id", "left")
    key = F.to_json(F.array("generator_id", "sensor", F.col("start_time").cast("string")))
    return Topic(topic, out, topic_format, topic_options).stream_writer(
        alerts.select(key.alias("key"), row_json(alerts).alias("value")), checkpoint_path(out, "fault_episode_alerts"))


def fault_episode_alerts(spark: SparkSession, base: str, out: str | None = None, topic: str = "faultEpisodes",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish the fault episodes that are over and return all alerts of the topic.

    A second run with the same ``out`` goes on from the checkpoint: an episode that was
    open is closed by rows that land later, and none is published twice.
    """
    out = job_dir(spark, "fault_episode_alerts", out)
    run_available(fault_episode_alerts_writer(spark, base, out, topic, max_files_per_trigger=max_files_per_trigger))
    return Topic(topic, out).read(spark).select(F.from_json("value", ALERT).alias("alert")).select("alert.*")
