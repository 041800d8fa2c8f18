"""Temperature drift, rolling device counts and lost connections on rows made up for the tests."""

import datetime as dt
import json
import os
import random
import time

from pyspark.sql import functions as F

from gensight.operators import activity, drift
from gensight.plans import monitoring
from gensight.streaming import connection_alerts
from tests.rows import T0, feed, feed_row, msg, telemetry

DAY = 86_400_000
MINUTE = 60_000


def _loop(rows, allowance=1.0):
    """Drift by a plain loop over each device's readings."""
    usual, ends = {}, {}
    for device, run, at, _, _, value in rows:
        usual.setdefault((device, (at - int(run.split("-")[-2])) // MINUTE), []).append(value)
    level = {}
    for device, run, at, _, _, value in sorted(rows, key=lambda r: (r[0], r[2], r[3], r[4])):
        same = usual[device, (at - int(run.split("-")[-2])) // MINUTE]
        level[device] = max(0.0, level.get(device, 0.0) + value - sum(same) / len(same) - allowance)
        n, _, _, peak = ends.get((device, run), (0, 0, 0, 0.0))
        ends[device, run] = (n + 1, at, level[device], max(peak, level[device]))
    return {key: (n, at, round(last, 6), round(peak, 6)) for key, (n, at, last, peak) in ends.items()}


def test_drift_equals_a_plain_loop_over_hours_and_runs(spark):
    rng = random.Random(5)
    rows = []
    for device in ("a", "hub-b"):
        for run in range(6):
            begin = T0 + run * 5 * drift.BUCKET_MS
            # the last runs get warmer; runs go on over several hours, two readings share an instant
            for k in range(150):
                at = begin + k * 90_000
                for pos in (1, 2):
                    rows.append((device, f"{device}-{begin}-r", at, f"m{k % 7}-{run}-{k}", pos, 60 + rng.gauss(run * k / 80, 2)))
    schema = "rpi string, sessionid string, time long, msgid string, pos int, value double"

    def found(shift):
        frame = spark.createDataFrame([(*r[:5], r[5] + shift) for r in rows], schema)
        return {(r["rpi"], r["sessionid"]): (r["readings"], r["last_time"], round(r["drift"], 6), round(r["peak"], 6))
                for r in drift.temperature_drift(drift.run_temperatures(frame)).collect()}

    want = _loop(rows)
    assert found(0.0) == want == found(25.0)
    assert max(v[3] for v in want.values()) > 50 and min(v[2] for v in want.values()) == 0


def test_drift_leaves_out_unusable_readings(spark, out):
    telemetry(spark, [
        msg("ok", [("g01envtw", "70"), ("g01envtw", "err"), ("g01envpo", "1")]),
        msg("early", [("g01envtw", "70")], time=T0 - 1), msg("timeless", [("g01envtw", "70")], time=None),
        msg("nobody", [("g01envtw", "70")], rpi=None), msg("loose", [("g01envtw", "70")], sessionid="none"),
        msg("empty", []), msg("null", None)]).write.parquet(os.path.join(out, "telemetry.parquet"))
    assert [tuple(r) for r in monitoring.temperature_drift(spark, out).collect()] == [
        ("g1", f"g1-{T0}-r", 1, T0, 0.0, 0.0)]


def test_later_runs_read_only_what_landed_since(spark, out):
    job = os.path.join(out, "job")
    first_day = dt.date(2020, 4, 1)

    def run(name, *rows):
        telemetry(spark, list(rows)).write.parquet(os.path.join(out, name, "telemetry.parquet"))
        got = monitoring.rolling_active_devices(spark, os.path.join(out, name), job)
        return {(r["day"] - first_day).days: (r["devices_7d"], r["devices_30d"]) for r in got.collect()}

    assert run("1", msg("a", [], rpi="a"), msg("a", [], rpi="a"), msg("b", [], time=T0 + 7 * DAY, rpi=""),
               msg("c", [], rpi=None), msg("d", [], time=None)) == {0: (1, 1), 7: (1, 2)}
    # the first messages are no longer there: their days come from the stored summaries;
    # the last one is from before the first run and only lands now
    assert run("2", msg("e", [], time=T0 + 30 * DAY, rpi="a"), msg("f", [], time=T0 + 6 * DAY, landed=T0 + 31 * DAY, rpi="c"),
               msg("old", [], time=T0, landed=T0, rpi="read before")) == {
        0: (1, 1), 6: (2, 2), 7: (2, 3), 30: (1, 3)}
    # the same input again changes nothing
    assert monitoring.rolling_active_devices(spark, os.path.join(out, "2"), job).count() == 4


def test_counts_of_many_devices_are_within_two_percent(spark):
    # day d has the 20,000 devices from 5,000 d on
    writes = spark.range(45 * 20_000).select(
        ((F.col("id") % 45) * 5_000 + F.floor(F.col("id") / 45)).cast("string").alias("rpi"),
        (F.lit(T0) + (F.col("id") % 45) * DAY).alias("time"), F.lit(T0).alias("landed_ms"))
    days = activity.rolling_devices(activity.daily_devices(writes)).orderBy("day").collect()
    assert len(days) == 45
    for k, row in enumerate(days):
        for got, width in ((row["devices_7d"], 7), (row["devices_30d"], 30)):
            exact = 20_000 + 5_000 * min(k, width - 1)
            assert abs(got - exact) <= 0.02 * exact


def test_lost_connections_over_restarts_and_orders_of_landing(spark, out):
    late = connection_alerts.LATE_MS
    spark.createDataFrame([("a", "owner")], "msgid string, userid string").selectExpr(
        "msgid", "userid", "0L insatll", "1S city", "1S size", "1S type", "5L time").write.parquet(
        os.path.join(out, "gensets.parquet"))
    offset = iter(range(1000))

    def status(device, at, landed=None, text="offline"):
        name = f"{device}-{at}-status"
        return feed_row("status", 0, next(offset), name, {"rpi": device, "msgid": name, "status": text}, landed or at)

    def message(device, at, stop=None, landed=None):
        return msg(f"{device}-{at}", [("g01opete", stop), ("g01opete", "5")], time=at, landed=landed or at, rpi=device)

    def sent(device, at, landed=None):
        return feed_row("messenger", 0, next(offset), "m", {"rpi": device, "time": at, "data": [{"id": "t", "v": 4}]}, landed or at)

    def land(writes, records):
        telemetry(spark, writes).coalesce(1).write.mode("append").parquet(os.path.join(out, "telemetry.parquet"))
        feed(spark, records).coalesce(1).write.mode("append").parquet(os.path.join(out, "device_feed.parquet"))
        time.sleep(1.1)
        got = connection_alerts.connection_lost_alerts(spark, out, os.path.join(out, "job")).collect()
        return sorted((r["rpi"], r["time"] - T0, r["last_time"] - T0, r["user_id"]) for r in got)

    assert land([message("a", T0), message("b", T0, "0.5"), message("c", T0, str(T0)), message("e", T0)],
                [status("a", T0 + 10), status("a", T0 + 10, T0 + 20, "online"), status("b", T0), status("c", T0 + 5),
                 status("d", T0 + 5), status("e", T0 + 10, text="online"), status("e", T0 + 10, T0 + 11),
                 feed_row("status", 0, 999, None, "[broken", T0)]) == []
    # a stop of b that lands after its offline status; a newer message of a; a device years ahead
    assert land([message("b", T0, str(T0), T0 + 50), message("clock", T0 + 4000 * DAY, landed=T0 + 60)],
                [sent("a", T0 + 9, T0 + 70), sent("a", T0 + 11, T0 + 70)]) == []
    # exactly at the limit nothing is decided
    assert land([message("z", T0 + 10 + late)], []) == []
    alert = ("a", 10, 9, "owner")
    # any record counts as having landed, here a field note; one status is too late to count
    note = feed_row("mongodb", 0, next(offset), None, json.dumps({"note": "x"}), T0 + 11 + late)
    assert land([], [note, status("e", T0 + 10, T0 + 11 + late)]) == [alert]
    # the last message is still known when its device is heard of much later
    assert land([], [status("a", T0 + 3 * late)]) == [alert]
    assert land([message("z", T0 + 5 * late)], []) == [alert, ("a", 3 * late, 11, "owner")]
