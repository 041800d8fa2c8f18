"""Small hand-built inputs for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from gensight.schemas import FEED, TELEMETRY

T0 = 1585699200000  # 2020-04-01 00:00 UTC


def msg(msgid, data, time=T0, landed=None, sessionid="g1-1585699200000-r", rpi="g1", type_="operation"):
    rows = None if data is None else [{"id": i, "v": v} for i, v in data]
    if landed is None:
        landed = (time if time is not None else T0) + 100
    return (msgid, sessionid, rpi, time, type_, rows, landed)


def telemetry(spark, rows):
    return spark.createDataFrame(rows, TELEMETRY)


def feed_row(topic, partition, offset, key, value, ts_ms):
    ts = dt.datetime.fromtimestamp(ts_ms / 1000, tz=dt.timezone.utc)
    k = None if key is None else key.encode("utf-8")
    if isinstance(value, (dict, list)):
        value = json.dumps(value)
    v = value.encode("utf-8") if isinstance(value, str) else value
    return (topic, partition, offset, k, v, ts)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED)
