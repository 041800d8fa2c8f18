"""Run ledger, hours since service, weekly trend and episode alerts on rows made up for the tests."""

import datetime as dt
import json
import os
import time

from gensight.operators import ledger, reports
from gensight.plans import fleet
from gensight.streaming import fault_episodes
from tests.rows import T0, feed, feed_row, msg, telemetry

HOUR = 3_600_000


def _run(device, begin, last, stop=None, landed=None):
    """A run's last message, with a stop reading if it has one."""
    data = [("g01opete", str(stop))] if stop is not None else [("g01envtw", "20")]
    return msg(f"{device}-{begin}-{last}-x", data, time=last, landed=landed, rpi=device, sessionid=f"{device}-{begin}-r")


def _status(k, device, at, status):
    msgid = f"{device}-{at}-status"
    return feed_row("status", 0, k, msgid, {"rpi": device, "type": "status", "msgid": msgid, "status": status}, at)


def _folder(spark, out, messages, records, gensets=()):
    telemetry(spark, messages).write.parquet(os.path.join(out, "telemetry.parquet"))
    feed(spark, records).write.parquet(os.path.join(out, "device_feed.parquet"))
    spark.createDataFrame(list(gensets), "msgid string, userid string, insatll long, city short, size short, "
                          "type short, time long").write.parquet(os.path.join(out, "gensets.parquet"))
    return out


def test_every_way_a_run_can_end(spark, out):
    a, b = "hub-1", "g2"
    later = {"msgid": f"{b}-{T0 + 8 * HOUR}-{T0 + 9 * HOUR}-x", "sessionid": f"{b}-{T0 + 8 * HOUR}-r", "rpi": b, "type": "operation",
             "time": T0 + 9 * HOUR, "data": [{"id": "g01opete", "v": str(T0 + 9 * HOUR)}]}
    base = _folder(spark, out, [
        _run(a, T0, T0 + HOUR, T0 + 2 * HOUR),                      # stopped, after its last message
        _run(a, T0 + 3 * HOUR, T0 + 4 * HOUR),                      # offline at the instant of its last message
        _run(a, T0 + 5 * HOUR, T0 + 6 * HOUR, 0),                   # never heard of again: the next run follows
        _run(a, T0 + 7 * HOUR, T0 + 6 * HOUR),                      # clock went back; offline only before its begin
        _run(b, T0, T0 + HOUR, T0 - 1),                             # a stop before the begin is none
        _run(b, T0 + 8 * HOUR, T0 + 9 * HOUR),                      # replaced by the feed's stop message
        msg("odd", [], sessionid="nothing"), msg("none", [], sessionid=None),
    ], [_status(1, a, T0 + 4 * HOUR, "offline"), _status(2, a, T0 + 4 * HOUR + 1, "offline"),
        _status(3, a, T0 + 7 * HOUR - 1, "offline"), _status(4, b, T0 + 2 * HOUR, "online"),
        feed_row("messenger", 0, 9, later["msgid"], later, T0 + 9 * HOUR)])
    want = {(f"{a}-{T0}-r", "stop", 2.0), (f"{a}-{T0 + 3 * HOUR}-r", "offline", 1.0),
            (f"{a}-{T0 + 5 * HOUR}-r", "offline", 1.0), (f"{a}-{T0 + 7 * HOUR}-r", "open", 0.0),
            (f"{b}-{T0}-r", "lost", 1.0), (f"{b}-{T0 + 8 * HOUR}-r", "stop", 1.0)}
    job = os.path.join(out, "job")
    for _ in range(2):
        got = fleet.run_ledger(spark, base, job)
        assert {(r["sessionid"], r["ended_by"], r["hours"]) for r in got.collect()} == want and got.count() == 6
    assert ledger.run_ledger(telemetry(spark, []).selectExpr("sessionid", "time", "landed_ms as stop"),
                             spark.createDataFrame([], "rpi string, time long, status short")).count() == 0


def test_service_hours_count_a_run_only_from_the_service_on(spark):
    runs = spark.createDataFrame([("a", 0, HOUR), ("a", 2 * HOUR, 4 * HOUR), ("b", 0, HOUR), ("c", HOUR, HOUR)],
                                 "rpi string, begin_ms long, end_ms long")
    notes = [{"rpi": "a", "at": 3 * HOUR, "tags": ["oil", 5]}, {"rpi": "a", "at": 9 * HOUR, "tags": ["Oil"]},
             {"rpi": "a", "at": 9.5, "tags": ["oil"]}, {"rpi": "b", "at": 7 * HOUR, "tags": "oil"},
             {"rpi": 7, "at": 1, "tags": ["oil"]}, {"rpi": "d", "at": 5, "tags": [None, "oil"]}]
    texts = [json.dumps(note) for note in notes] + ["[1", "", json.dumps(notes[0])]
    services = ledger.oil_services(spark.createDataFrame([(t,) for t in texts], "value_text string"))
    got = ledger.service_hours(runs, services)
    assert {tuple(r) for r in got.collect()} == {("a", 3 * HOUR, 1, 1.0), ("b", None, 1, 1.0), ("c", None, 1, 0.0),
                                                 ("d", 5, 0, 0.0)}


def test_weekly_trend_has_idle_weeks_and_compares_whole_weeks_only(spark):
    monday = 1_740_960_000_000  # 2025-03-03
    week = 7 * 24 * HOUR
    runs = spark.createDataFrame([("d", monday + 5, HOUR), ("d", monday + week, 3 * HOUR), ("d", monday - 1, HOUR),
                                  ("d", monday + 3 * week, HOUR), ("x", monday, HOUR), ("d", monday, None)],
                                 "rpi string, time long, active_ms long")
    log = spark.createDataFrame([("d", monday + week + 1, 0), ("d", monday + week + 2, 1)],
                                "rpi string, time long, status short")
    devices = spark.createDataFrame([("d", "busy"), ("x", None)], "rpi string, userid string")
    owners = spark.createDataFrame([("busy",), ("busy",), ("idle",)], "msgid string")
    got = reports.owner_activity_trend(runs, log, devices, owners, monday - HOUR, monday + 2 * week)
    days = [dt.date(2025, 2, 24), dt.date(2025, 3, 3), dt.date(2025, 3, 10)]
    assert sorted(map(tuple, got.collect())) == [
        ("busy", days[0], 1.0, 0, None), ("busy", days[1], 1.0, 0, None), ("busy", days[2], 3.0, 1, 2.0),
        *(("idle", day, 0.0, 0, 0.0 if day == days[2] else None) for day in days)]


def test_episode_alerts_over_restarts_and_wrong_clocks(spark, out):
    quiet, late = fault_episodes.QUIET_MS, fault_episodes.LATE_MS
    spark.createDataFrame([("t", None, 90.0)], "sensor string, lo double, hi double").write.parquet(
        os.path.join(out, "sensor_limits.parquet"))
    spark.createDataFrame([("a", "owner")], "msgid string, userid string").selectExpr(
        "msgid", "userid", "0L insatll", "1S city", "1S size", "1S type", "5L time").write.parquet(
        os.path.join(out, "gensets.parquet"))

    def hot(device, at, landed, value="95", name=None):
        return msg(name or f"{device}-{at}", [("t", value), ("t", "20")], time=at, landed=landed, rpi=device)

    def land(*rows):
        telemetry(spark, sorted(rows, key=lambda r: r[-1])).coalesce(1).write.mode("append").parquet(
            os.path.join(out, "telemetry.parquet"))
        time.sleep(1.1)
        got = fault_episodes.fault_episode_alerts(spark, out, os.path.join(out, "job"), max_files_per_trigger=1)
        return sorted((r["generator_id"], r["start_time"] - T0, r["end_time"] - T0, r["faults"], r["min_value"],
                       r["max_value"], r["user_id"]) for r in got.collect())

    # one device's clock is ten years ahead: no other episode may close for it
    ahead = T0 + 10 * 365 * 24 * HOUR
    assert land(hot("a", T0, T0 + 1), hot("clock", ahead, T0 + 2), hot("a", T0 + 2 * quiet, T0 + 2 * quiet)) == []
    # a late fault joins both; a second write of the first counts once and widens the range
    assert land(hot("a", T0 + quiet, T0 + 3 * quiet), hot("a", T0, T0 + 3 * quiet, "99"),
                hot("a", T0 - late, T0 + 4 * quiet)) == []
    close = T0 + 3 * quiet + late
    # a message without faults lands exactly at the limit, which closes nothing yet
    assert land(msg("calm", [], landed=close, rpi="b")) == []
    episode = ("a", 0, 2 * quiet, 3, 95.0, 99.0, "owner")
    assert land(hot("b", close, close)) == []
    assert land(msg("calm2", None, landed=close + 1, rpi=None)) == [episode]
    assert land(hot("b", close + quiet + 1, close + 2 * late)) == [episode, ("b", close - T0, close - T0, 1, 95.0, 95.0, None)]


def test_parts_of_an_episode_add_up():
    parts = [(0, 50, 7, 1.0, 2.0, None), (60, 60, 1, 3.0, 3.0, "x"), (60, 60, 1, 0.5, 0.5, "x"), (200, 200, 1, 9.0, 9.0, "y")]
    first, second = fault_episodes.episodes(parts[::-1], 10)
    assert fault_episodes.joined(first) == (0, 60, 8, 0.5, 3.0, None) and second == parts[3:]
