"""Approximate queries against exact brute-force answers computed in pandas."""

import math

import pandas as pd

from gensight.plans import messages, monitoring
from tests.conftest import data_dir


def test_sensor_percentiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    got = {r["sensor"]: r for r in monitoring.sensor_percentiles(spark, base).collect()}
    values = messages.explode_readings(spark, base).where("value is not null and sensor is not null") \
        .select("sensor", "value").toPandas()
    assert set(got) == set(values["sensor"])
    for sensor, grp in values.groupby("sensor"):
        vals = sorted(grp["value"])
        n = len(vals)
        assert got[sensor]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[sensor][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (sensor, q)


def test_active_devices_within_five_percent(spark):
    base = data_dir("sf0.01")
    got = {r["day"]: (r["devices"], r["messages"]) for r in monitoring.approx_active_devices(spark, base).collect()}
    t = spark.read.parquet(f"{base}/telemetry.parquet").where("rpi is not null and time is not null") \
        .select("rpi", "msgid", "time").toPandas()
    t["day"] = pd.to_datetime(t["time"] // 86_400_000, unit="D").dt.date
    exact = t.groupby("day").agg(devices=("rpi", "nunique"), messages=("msgid", "nunique"))
    assert set(got) == set(exact.index)
    for day, row in exact.iterrows():
        est, msgs = got[day]
        assert abs(est - row["devices"]) <= 0.05 * row["devices"]
        assert msgs == row["messages"]
