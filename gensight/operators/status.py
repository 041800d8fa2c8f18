"""Device status: keyed status log, current state, online intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.functions.ids import embedded_number
from gensight.operators.latest import latest_by_key, latest_by_rank
from gensight.operators.sequences import with_neighbour
from gensight.schemas import STATUS_MESSAGE
from gensight.sources.feed import decode, record_order

STATUS_COLUMNS = ["msgid", "rpi", "userid", "time", "status", "messenger"]


def parse_status(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status payloads parsed leniently: a non-object payload is a row of nulls."""
    parsed = records.select(*keep, decode("value_text", STATUS_MESSAGE).alias("_m"))
    return parsed.select(*keep, *[F.col(f"_m.{f.name}").alias(f.name) for f in STATUS_MESSAGE.fields])


def status_code(text: F.Column) -> F.Column:
    """1 for exactly 'online', 0 for exactly 'offline', else null (case and spaces matter)."""
    return (F.when(text == F.lit("online"), F.lit(1))
            .when(text == F.lit("offline"), F.lit(0))).cast("smallint")


def status_rows(status_records: DataFrame, owners_by_device: DataFrame) -> DataFrame:
    """Keyed status rows from feed records of topic 'status' (with key/value text).

    The last record per msgid by broker order wins. Event time comes from the
    message id (status messages carry none). ``owners_by_device`` is
    ``(rpi, userid)``, one row per device.
    """
    parsed = parse_status(status_records, keep=("broker_ts", "partition_id", "msg_offset"))
    parsed = parsed.where(F.col("msgid").isNotNull() & (F.length("msgid") > 0))
    last = latest_by_rank(parsed, ["msgid"], record_order())
    rows = last.select(
        "msgid", "rpi", embedded_number("msgid").alias("time"),
        status_code(F.col("status")).alias("status"), F.col("status").alias("messenger"),
        *[F.col(c) for c in ("broker_ts", "partition_id", "msg_offset")])
    joined = rows.join(owners_by_device, on="rpi", how="left")
    return joined.select(*STATUS_COLUMNS, "broker_ts", "partition_id", "msg_offset")


def current_status(status_log: DataFrame) -> DataFrame:
    """Latest known state per device: greatest time, ties to the smallest msgid."""
    rows = status_log.where(F.col("rpi").isNotNull() & F.col("time").isNotNull())
    last = latest_by_key(rows, ["rpi"], [F.col("time").desc(), F.col("msgid").asc()])
    return last.select("rpi", "msgid", "time", "status", "messenger", "userid")


def online_intervals(status_log: DataFrame) -> DataFrame:
    """Each online status with the following status of its device, when offline."""
    rows = status_log.where(F.col("rpi").isNotNull() & F.col("time").isNotNull()
                            & F.col("status").isin(0, 1))
    rows = rows.select("rpi", "msgid", "time", "status")
    nb = with_neighbour(rows, ["rpi"], ["time", "msgid"], "time", ["time", "status"],
                        direction="next")
    on = nb.where(F.col("status") == 1)
    off = F.when(F.col("_nb.status") == 0, F.col("_nb.time"))
    return on.select(
        "rpi", F.col("msgid").alias("online_msgid"), F.col("time").alias("online_time"),
        off.alias("offline_time"),
        ((off - F.col("time")) / F.lit(1000.0)).alias("seconds"))


MS_PER_DAY = 86_400_000


def daily_uptime(intervals: DataFrame) -> DataFrame:
    """Online seconds per device and UTC day from closed online periods.

    A period that crosses midnight is split at the day boundaries, so each day
    gets its own share; ``periods`` counts the periods touching that day. A
    period's days are generated with ``sequence`` (bounded by its length).
    """
    closed = intervals.where(F.col("offline_time").isNotNull() & (F.col("offline_time") > F.col("online_time")))
    first = F.floor(F.col("online_time") / F.lit(MS_PER_DAY))
    last = F.floor((F.col("offline_time") - F.lit(1)) / F.lit(MS_PER_DAY))
    days = closed.select("rpi", "online_time", "offline_time",
                         F.explode(F.sequence(first, last)).alias("_d"))
    lo = F.greatest(F.col("online_time"), F.col("_d") * F.lit(MS_PER_DAY))
    hi = F.least(F.col("offline_time"), (F.col("_d") + F.lit(1)) * F.lit(MS_PER_DAY))
    share = days.select("rpi", F.date_from_unix_date(F.col("_d").cast("int")).alias("day"), (hi - lo).alias("_ms"))
    return share.groupBy("rpi", "day").agg(
        (F.sum("_ms") / F.lit(1000.0)).alias("online_seconds"), F.count(F.lit(1)).alias("periods"))


def daily_status_changes(status_log: DataFrame) -> DataFrame:
    """Per device and UTC day: coded statuses, disconnects and state changes.

    A change is a status (0 or 1) that differs from the device's previous coded
    status in (time, msgid) order, counted on the day of the later one; many
    changes in a day point at a flapping connection.
    """
    from gensight.functions.ids import epoch_day

    rows = status_log.where(F.col("rpi").isNotNull() & F.col("time").isNotNull()
                            & F.col("status").isin(0, 1)).select("rpi", "msgid", "time", "status")
    prev = with_neighbour(rows, ["rpi"], ["time", "msgid"], "time", ["status"], direction="previous", name="_p")
    changed = F.col("_p").isNotNull() & (F.col("_p.status") != F.col("status"))
    return prev.groupBy("rpi", epoch_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("statuses"),
        F.count(F.when(F.col("status") == 0, F.lit(1))).alias("disconnects"),
        F.count(F.when(changed, F.lit(1))).alias("changes"))
