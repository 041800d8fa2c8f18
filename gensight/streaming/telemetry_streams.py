"""Streams over the landed message table: incremental run table, windowed counts,
sliding load, fault alerts and live session features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.functions.jsontext import row_json
from gensight.functions.values import decimal_value
from gensight.operators import faults as flt
from gensight.operators import features as feat
from gensight.operators import masters
from gensight.operators.latest import latest_telemetry
from gensight.operators.runs import RUN_COLUMNS, finished_runs
from gensight.plans.common import job_dir
from gensight.schemas import TELEMETRY
from gensight.sources.keyed import KeyedTable
from gensight.sources.tables import read_stream_table, read_table
from gensight.sources.topics import Topic
from gensight.streaming.runner import checkpoint_path, file_sink, read_sink, run_available

# Rows landing later than this after their window closes are too late to count.
LATE_ALLOWANCE_MS = 600_000


def telemetry_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream_table(spark, base, "telemetry", TELEMETRY, max_files_per_trigger)


# ---------------------------------------------------------------- run table

def run_increment(batch: DataFrame, existing_ids: DataFrame) -> DataFrame:
    """Run-table changes for one increment of message writes.

    Per msgid the latest write of the increment decides: a finished run gives its
    row; a write that no longer qualifies gives a tombstone, but only for ids
    already in the run table (other messages never had a row).
    """
    latest = latest_telemetry(batch)
    runs = finished_runs(latest).select(*RUN_COLUMNS).join(
        latest.select(F.col("msgid").alias("id"), "landed_ms"), "id")
    gone = (latest.select(F.col("msgid").alias("id"), "landed_ms")
            .join(runs.select("id"), "id", "left_anti")
            .join(existing_ids, "id", "left_semi"))
    tomb = gone.select("id", *[F.lit(None).cast(t).alias(c) for c, t in
                               (("duration", "double"), ("sessionid", "string"),
                                ("rpi", "string"), ("time", "bigint"))], "landed_ms")
    return (runs.select(*RUN_COLUMNS, "landed_ms").withColumn("_gone", F.lit(False))
            .unionByName(tomb.select(*RUN_COLUMNS, "landed_ms").withColumn("_gone", F.lit(True))))


def _run_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/tables/analyticoperation", ["id"], ["landed_ms"])


def refresh_durations_writer(spark: SparkSession, base: str, out: str,
                             max_files_per_trigger: int | None = None):
    """Unstarted writer that upserts each increment's run rows into the run table."""
    table = _run_table(spark, out)

    def upsert(batch: DataFrame, epoch: int) -> None:
        ids = (table.raw().select("id").distinct()
               if table.next_seq() > 0 else spark.createDataFrame([], "id string"))
        changes = run_increment(batch, ids)
        table.upsert_increment(changes, epoch, deleted="_gone")

    stream = telemetry_stream(spark, base, max_files_per_trigger)
    return stream.writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_path(out, "refresh_durations"))


def refresh_durations(spark: SparkSession, base: str, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the run table current as message writes land.

    Each increment upserts its run rows keyed on id, ordered by landed_ms, so a
    later write replaces an earlier one; progress is checkpointed, a replayed
    increment adds identical rows only, and an increment with no rows writes
    nothing. The final table equals run durations over all history.
    """
    out = job_dir(spark, "refresh_durations", out)
    run_available(refresh_durations_writer(spark, base, out, max_files_per_trigger))
    table = _run_table(spark, out)
    if table.next_seq() == 0:
        return spark.createDataFrame([], "id string, duration double, sessionid string, rpi string, time bigint")
    return table.read().select(*RUN_COLUMNS)


# ---------------------------------------------------------- windowed counts

def counted_minutes(rows: DataFrame, allowance_ms: int = LATE_ALLOWANCE_MS) -> DataFrame:
    """Writes assigned to one-minute windows, without those that landed too late."""
    r = rows.where(F.col("rpi").isNotNull() & F.col("time").isNotNull())
    ws = F.col("time") - F.pmod(F.col("time"), F.lit(60_000))
    r = r.withColumn("window_start", ws).withColumn("_deadline", ws + F.lit(60_000 + allowance_ms))
    return r.where(F.col("landed_ms") <= F.col("_deadline"))


def minute_counts(counted: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows and distinct messages per (device, window), as two aggregations: per
    message first, then per window, so no group's message ids are gathered in one
    place (in a stream, both keep only counters in their state)."""
    per_msg = counted.groupBy("rpi", "window_start", *extra_keys, "msgid").agg(F.count(F.lit(1)).alias("_n"))
    return per_msg.groupBy("rpi", "window_start", *extra_keys).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("messages"))


def _drain(final_rows: DataFrame, emitted: DataFrame, key: list[str]) -> DataFrame:
    """Windows still open when a bounded input ends: the batch form of the same
    aggregation, for the keys the stream has not emitted (the end of a bounded
    input closes every window)."""
    return emitted.unionByName(final_rows.join(emitted.select(*key), key, "left_anti"))


def reading_counts_writer(spark: SparkSession, base: str, out: str,
                          allowance_ms: int = LATE_ALLOWANCE_MS, clock_skew_ms: int = 0,
                          max_files_per_trigger: int | None = None):
    """Unstarted writer appending each closed one-minute window once.

    The watermark runs on the window deadline with a delay of the allowance plus
    ``clock_skew_ms`` (how far device clocks may run ahead of landing), so it
    never drops a write that the lateness rule counts, and a window is emitted
    and evicted once no countable write can still arrive. This holds when
    increments arrive in landing order (a file stream takes files by
    modification time); ``clock_skew_ms`` also absorbs landing out of order by
    up to that much.
    """
    delay = 60_000 + allowance_ms + clock_skew_ms + 1
    counted = counted_minutes(telemetry_stream(spark, base, max_files_per_trigger), allowance_ms).withColumn(
        "_deadline_ts", F.timestamp_millis("_deadline"))
    agg = minute_counts(counted.withWatermark("_deadline_ts", f"{delay} milliseconds"), ("_deadline_ts",))
    return file_sink(agg.drop("_deadline_ts"), f"{out}/tables/reading_counts",
                     checkpoint_path(out, "stream_reading_counts"))


def stream_reading_counts(spark: SparkSession, base: str, out: str | None = None,
                          allowance_ms: int = LATE_ALLOWANCE_MS, clock_skew_ms: int = 0,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming one-minute write counts per device, each window appended once.

    A write is too late when it lands more than ``allowance_ms`` after its window
    ends. After the stream has taken all available input, the windows it still
    holds open are closed by the batch form of the same aggregation.
    """
    out = job_dir(spark, "stream_reading_counts", out)
    run_available(reading_counts_writer(spark, base, out, allowance_ms, clock_skew_ms, max_files_per_trigger))
    emitted = read_sink(spark, f"{out}/tables/reading_counts")
    final = minute_counts(counted_minutes(read_table(spark, base, "telemetry"), allowance_ms))
    return _drain(final, emitted, ["rpi", "window_start"]).select("rpi", "window_start", "rows", "messages")


# ------------------------------------------------------------- sliding load

SLIDE_MS = 300_000
WIDTH_MS = 900_000
LOAD_SENSORS = ("g01eles", "g01elevab")


def load_windows(rows: DataFrame, allowance_ms: int = LATE_ALLOWANCE_MS) -> DataFrame:
    base = rows.where(F.col("rpi").isNotNull() & F.col("time").isNotNull())
    rd = base.select("rpi", "time", "landed_ms", F.explode("data").alias("_r"))
    rd = rd.where(F.col("_r.id").isin(*LOAD_SENSORS)).select(
        "rpi", "time", "landed_ms", F.col("_r.id").alias("sensor"),
        decimal_value(F.col("_r.v")).alias("value")).where(F.col("value").isNotNull())
    last_start = F.col("time") - F.pmod(F.col("time"), F.lit(SLIDE_MS))
    starts = F.array(*[last_start - F.lit(k * SLIDE_MS) for k in range(WIDTH_MS // SLIDE_MS)])
    w = rd.withColumn("window_start", F.explode(starts))
    w = w.withColumn("_deadline", F.col("window_start") + F.lit(WIDTH_MS + allowance_ms))
    return w.where(F.col("landed_ms") <= F.col("_deadline"))


def load_aggregate(windows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return windows.groupBy("rpi", "window_start", *extra_keys).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.when(F.col("sensor") == "g01eles", F.col("value"))).alias("mean_s"),
        F.max(F.when(F.col("sensor") == "g01elevab", F.col("value"))).alias("max_vab"))


def sliding_load_writer(spark: SparkSession, base: str, out: str,
                        allowance_ms: int = LATE_ALLOWANCE_MS, clock_skew_ms: int = 0,
                        max_files_per_trigger: int | None = None):
    """Unstarted writer appending each closed 15-minute sliding window once."""
    delay = WIDTH_MS + allowance_ms + clock_skew_ms + 1
    w = load_windows(telemetry_stream(spark, base, max_files_per_trigger), allowance_ms).withColumn(
        "_deadline_ts", F.timestamp_millis("_deadline"))
    agg = load_aggregate(w.withWatermark("_deadline_ts", f"{delay} milliseconds"), ("_deadline_ts",))
    return file_sink(agg.drop("_deadline_ts"), f"{out}/tables/sliding_load",
                     checkpoint_path(out, "stream_sliding_load"))


def stream_sliding_load(spark: SparkSession, base: str, out: str | None = None,
                        allowance_ms: int = LATE_ALLOWANCE_MS, clock_skew_ms: int = 0,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming 15-minute sliding load per device (mean g01eles, peak g01elevab),
    with the same lateness rule and watermark reasoning as the minute counts."""
    out = job_dir(spark, "stream_sliding_load", out)
    run_available(sliding_load_writer(spark, base, out, allowance_ms, clock_skew_ms, max_files_per_trigger))
    emitted = read_sink(spark, f"{out}/tables/sliding_load")
    final = load_aggregate(load_windows(read_table(spark, base, "telemetry"), allowance_ms))
    return _drain(final, emitted, ["rpi", "window_start"]).select(
        "rpi", "window_start", "readings", "mean_s", "max_vab")


# -------------------------------------------------------------- fault alerts

ALERT_COLUMNS = ["msgid", "pos", "landed_ms", "sensor", "value", "generator_id", "user_id", "time"]
ALERT_ROW = ("msgid string, pos int, landed_ms bigint, sensor string, value double, "
             "generator_id string, user_id string, time bigint")


def alerts(writes: DataFrame, limits: DataFrame, owners_by_device: DataFrame) -> DataFrame:
    """Faulty readings of every write (repeats included), with the device owner."""
    rd = writes.select("msgid", "rpi", "time", "landed_ms", F.posexplode("data").alias("_pos", "_r"))
    rd = rd.select("msgid", (F.col("_pos") + 1).cast("int").alias("pos"), "rpi", "time", "landed_ms",
                   F.col("_r.id").alias("sensor"), F.col("_r.v").alias("v"),
                   decimal_value(F.col("_r.v")).alias("value"))
    bad = flt.out_of_range(rd, limits)
    own = owners_by_device.select(F.col("rpi").alias("_orpi"), F.col("userid").alias("user_id"))
    j = bad.join(own, F.col("rpi") == F.col("_orpi"), "left")
    return j.select("msgid", "pos", "landed_ms", "sensor", "value",
                    F.col("rpi").alias("generator_id"), "user_id", "time")


def fault_alerts_writer(spark: SparkSession, base: str, out: str, topic: str = "faultAlerts",
                        topic_format: str = "parquet", topic_options: dict | None = None):
    """Unstarted writer publishing alerts keyed on msgid."""
    owners = masters.device_owners(read_table(spark, base, "gensets")).select("rpi", "userid")
    rows = alerts(telemetry_stream(spark, base), read_table(spark, base, "sensor_limits"), owners)
    t = Topic(topic, out, topic_format, topic_options)
    records = rows.select(F.col("msgid").alias("key"), row_json(rows).alias("value"))
    return t.stream_writer(records, checkpoint_path(out, "stream_fault_alerts"))


def stream_fault_alerts(spark: SparkSession, base: str, out: str | None = None,
                        topic: str = "faultAlerts", topic_format: str = "parquet",
                        topic_options: dict | None = None) -> DataFrame:
    """Out-of-range alerts on every landed write, published keyed on msgid.

    Owners come from the genset table as it is when the stream starts (a
    stream-static join against a size-checked broadcast side).
    """
    out = job_dir(spark, "stream_fault_alerts", out)
    run_available(fault_alerts_writer(spark, base, out, topic, topic_format, topic_options))
    return (Topic(topic, out, topic_format, topic_options).read(spark).select(F.from_json("value", ALERT_ROW).alias("_a"))
            .select("_a.*"))


# --------------------------------------------------------- session features

def _feature_tables(spark: SparkSession, out: str) -> tuple[KeyedTable, KeyedTable]:
    return (KeyedTable(spark, f"{out}/tables/session_partials", ["msgid"], ["landed_ms"]),
            KeyedTable(spark, f"{out}/tables/feature", ["sessionid"], []))


def session_features_writer(spark: SparkSession, base: str, out: str,
                            max_files_per_trigger: int | None = None):
    """Unstarted writer that keeps per-message partials and the feature table current."""
    parts, table = _feature_tables(spark, out)

    def upsert(batch: DataFrame, epoch: int) -> None:
        latest = latest_telemetry(batch)
        new_parts = feat.session_partials(latest).join(latest.select("msgid", "landed_ms"), "msgid")
        # the partial row of a message whose latest write lost its session id
        orphaned = latest.where(F.col("sessionid").isNull()).select("msgid", "landed_ms")
        touched = new_parts.select("sessionid")
        if parts.next_seq() > 0:
            # sessions that this increment's rewritten messages belonged to before
            moved = parts.read_keys(latest.select("msgid")).select("sessionid")
            touched = touched.unionByName(moved)
        touched = touched.where(F.col("sessionid").isNotNull()).distinct()
        tomb = orphaned.select("msgid", *[F.lit(None).cast(t).alias(c) for c, t in
                                          (("sessionid", "string"), ("tw_max", "double"), ("tw_min", "double"),
                                           ("tw_sum", "double"), ("tw_n", "bigint"), ("ramp_time", "bigint"))],
                               "landed_ms")
        changes = (new_parts.select("msgid", "sessionid", "tw_max", "tw_min", "tw_sum", "tw_n", "ramp_time",
                                    "landed_ms").withColumn("_gone", F.lit(False))
                   .unionByName(tomb.withColumn("_gone", F.lit(True))))
        parts.upsert_increment(changes, epoch, deleted="_gone")
        # current partials of the touched sessions: the messages with any write in
        # them, resolved, then kept when their latest write is still in them
        ids = parts.raw().join(touched, "sessionid", "left_semi").select("msgid")
        current = parts.read_keys(ids).join(touched, "sessionid", "left_semi")
        rows = feat.features_from_partials(current).select(*feat.FEATURE_COLUMNS)
        # sessions left with no message lose their feature row
        empty = touched.join(current.select("sessionid"), "sessionid", "left_anti").select(
            F.lit(None).cast("string").alias("id"), "sessionid",
            *[F.lit(None).cast("double").alias(c) for c in feat.FEATURE_COLUMNS[2:]])
        changes = rows.withColumn("_gone", F.lit(False)).unionByName(empty.withColumn("_gone", F.lit(True)))
        table.upsert_increment(changes, epoch, deleted="_gone")

    return telemetry_stream(spark, base, max_files_per_trigger).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_path(out, "stream_session_features"))


def stream_session_features(spark: SparkSession, base: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-run features current as message writes land.

    Each increment upserts per-message partial aggregates (latest landed write
    wins), then recomputes the sessions it touched, including a session a
    rewritten message left, and upserts their feature rows.
    """
    out = job_dir(spark, "stream_session_features", out)
    run_available(session_features_writer(spark, base, out, max_files_per_trigger))
    _, table = _feature_tables(spark, out)
    if table.next_seq() == 0:
        return spark.createDataFrame([], "id string, sessionid string, durationstart double, maxtem double, "
                                         "mintem double, avrtem double")
    return table.read().select(*feat.FEATURE_COLUMNS)
