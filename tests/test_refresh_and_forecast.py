"""All analytic tables from one state of the input; forecasts that learn nothing from later messages."""

import os

import numpy as np
from pyspark.sql import functions as F

from gensight.operators import forecast
from gensight.plans import common, faults, messages, refresh
from gensight.sources.keyed import KeyedTable
from tests.conftest import data_dir
from tests.rows import T0, msg, telemetry

HOUR = 3_600_000


def _content(spark, out, name):
    return sorted(map(str, KeyedTable(spark, f"{out}/tables/{name}", ["id"], []).read().collect()))


def test_rows_that_land_during_a_refresh_are_left_for_the_next(spark, out, monkeypatch):
    base, job = os.path.join(out, "in"), os.path.join(out, "job")
    for name in refresh.SOURCES[1:]:
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).write.parquet(f"{base}/{name}.parquet")

    def run(msgid, stop, landed=None):
        return msg(msgid, [("g01opetb", str(T0)), ("g01opete", str(stop)), ("g01eleia", "5000")], landed=landed)

    telemetry(spark, [run("r1", T0 + HOUR, T0), run("r2", T0 + HOUR)]).write.parquet(f"{base}/telemetry.parquet")
    write = common.keyed_write

    def landing(spark_, out_, table, *args, **kwargs):
        if table == "detectfalse":  # after the run table has been written
            telemetry(spark, [run("r3", T0 + HOUR), run("r1", 0, T0 + 9)]).write.mode("append").parquet(
                f"{base}/telemetry.parquet")
        return write(spark_, out_, table, *args, **kwargs)

    with monkeypatch.context() as during:
        during.setattr(common, "keyed_write", landing)
        first = {r["table_name"]: r["rows"] for r in refresh.refresh_analytics(spark, base, job).collect()}
    assert (first["analyticoperation"], first["detectfalse"], first["ml"], first["feature"]) == (2, 2, 2, 1)

    second = {r["table_name"]: r["rows"] for r in refresh.refresh_analytics(spark, base, job).collect()}
    assert (second["analyticoperation"], second["detectfalse"], second["ml"]) == (2, 3, 3)
    tables = {name: _content(spark, job, name) for name in second}
    assert len(tables["analyticoperation"]) == 2 and not any("'r1'" in row for row in tables["analyticoperation"])
    topic = f"{job}/topics/analyticoperation"
    assert sorted(r["key"] for r in spark.read.parquet(topic).collect()) == ["r1", "r2", "r3"]

    refresh.refresh_analytics(spark, base, job)
    assert {name: _content(spark, job, name) for name in second} == tables
    assert spark.read.parquet(topic).count() == 3


def test_a_withdrawn_run_leaves_the_table_also_with_a_look_back(spark, out):
    base, job = os.path.join(out, "in"), os.path.join(out, "job")
    stop = [("g01opetb", str(T0)), ("g01opete", str(T0 + HOUR))]
    old, new = msg("old", stop, time=T0 - HOUR), msg("new", stop, time=T0)
    telemetry(spark, [old, new]).write.parquet(f"{base}/telemetry.parquet")
    messages.run_durations(spark, base, job)
    telemetry(spark, [msg("new", [*stop[:1], ("g01opete", "0")], time=T0, landed=T0 + HOUR)]).write.mode(
        "append").parquet(f"{base}/telemetry.parquet")
    assert messages.run_durations(spark, base, job, as_of_ms=T0 + 1, lookback_ms=1000).count() == 0
    left = KeyedTable(spark, f"{job}/tables/analyticoperation", ["id"], []).read()
    assert [r["id"] for r in left.collect()] == ["old"]


def test_labels_and_features_of_a_forecast(spark):
    rows = [("a", 0, 0), ("a", 10, 1), ("a", HOUR, 0), ("a", HOUR + 10, 2), ("a", 3 * HOUR, 0), ("b", 0, 0),
            (None, 5, 1), ("a", None, 1)]
    frame = spark.createDataFrame([(str(k), "x-0-r", *r) for k, r in enumerate(rows)],
                                  "msgid string, sessionid string, rpi string, time long, faults int")
    got = forecast.labelled(frame, HOUR, 2 * HOUR, 3 * HOUR)
    assert {int(r["msgid"]): (r["label"], r["split"]) for r in got.collect()} == {
        0: (1, "train"), 1: (1, "train"), 2: (1, "train"), 3: (0, "gap"), 4: (None, "test"), 5: (0, "train"),
        6: (None, "train"), 7: (None, None)}
    # what comes later leaves the features as they are
    all_rows, early = (forecast.described(part).where("time <= 3600000").orderBy("msgid").select(
        "msgid", *forecast.FEATURES).collect() for part in (frame, frame.where("time <= 3600000")))
    assert all_rows == early
    assert forecast.scored(forecast.described(got).limit(0)).count() == 0


def test_forecast_beats_both_simple_rules(spark):
    found = faults.forecast_faults(spark, data_dir("sf0.1"))
    own = faults.faults(spark, data_dir("sf0.1")).select("msgid").distinct().withColumn("own", F.lit(1))
    rows = found.join(own, "msgid", "left").toPandas()
    assert len(rows) == common.messages(spark, data_dir("sf0.1"), []).count() and rows["p_fault"].between(0, 1).all()
    rows["own"] = rows["own"].notna()
    train, test = (rows[(rows["split"] == part) & rows["label"].notna()] for part in ("train", "test"))
    rates = train.groupby("own")["label"].mean()

    def error(guess):
        return np.mean((guess - test["label"]) ** 2)

    assert len(test) > 1000
    assert error(test["p_fault"]) < 0.95 * min(error(train["label"].mean()), error(test["own"].map(rates)))
