"""Streams equal their batch form, across increments and restarts."""

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from gensight.operators import runs
from gensight.operators.features import session_features
from gensight.operators.latest import latest_telemetry
from gensight.streaming import telemetry_streams
from tests.compare import spark_rows
from tests.conftest import data_dir
from tests.rows import T0, msg, telemetry


def stage(df, folder, name, parts, order):
    """Land ``df`` as ``parts`` increments in ``order``: one append per increment,
    so the file stream sees them in arrival order (by file modification time)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    path = os.path.join(folder, f"{name}.parquet")
    for i in range(1, parts + 1):
        piece = ranked.where(F.col("_part") == i).drop("_part").coalesce(1).sortWithinPartitions(*order)
        piece.write.mode("append").parquet(path)
        time.sleep(1.1)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_durations_increments_and_restart(spark, out):
    base = data_dir("sf0.01")
    src = spark.read.parquet(os.path.join(base, "telemetry.parquet"))
    staged = os.path.join(out, "in")
    stage(src, staged, "telemetry", 4, ["landed_ms"])
    target = os.path.join(out, "job")
    first = telemetry_streams.refresh_durations(spark, staged, target, max_files_per_trigger=1)
    want = runs.run_durations(latest_telemetry(src), lookback_ms=None)
    assert rows_of(first) == rows_of(want)
    again = telemetry_streams.refresh_durations(spark, staged, target, max_files_per_trigger=1)
    assert rows_of(again) == rows_of(want)


def test_refresh_durations_drops_a_run_whose_latest_write_no_longer_qualifies(spark, out):
    staged = os.path.join(out, "in")
    a = telemetry(spark, [msg("r1", [("g01opetb", str(T0)), ("g01opete", str(T0 + 3_600_000))], landed=T0 + 1),
                          msg("r2", [("g01opetb", str(T0)), ("g01opete", str(T0 + 7_200_000))], landed=T0 + 1)])
    b = telemetry(spark, [msg("r1", [("g01opetb", str(T0)), ("g01opete", "0")], landed=T0 + 5)])
    a.coalesce(1).write.parquet(os.path.join(staged, "telemetry.parquet"))
    target = os.path.join(out, "job")
    assert {r["id"] for r in telemetry_streams.refresh_durations(spark, staged, target).collect()} == {"r1", "r2"}
    b.coalesce(1).write.mode("append").parquet(os.path.join(staged, "telemetry.parquet"))
    assert {r["id"] for r in telemetry_streams.refresh_durations(spark, staged, target).collect()} == {"r2"}


def test_session_features_stream_follows_rewrites(spark, out):
    staged = os.path.join(out, "in")
    s1, s2 = "g1-1585699200000-r", "g1-1585699300000-r"
    a = telemetry(spark, [msg("e1", [("g01envtw", "20")], sessionid=s1, landed=T0 + 1, type_="environmental"),
                          msg("e2", [("g01envtw", "30"), ("g01elef", "1500")], sessionid=s1, time=T0 + 5000,
                              landed=T0 + 2)])
    b = telemetry(spark, [msg("e2", [("g01envtw", "40")], sessionid=s2, time=T0 + 5000, landed=T0 + 9)])
    a.coalesce(1).write.parquet(os.path.join(staged, "telemetry.parquet"))
    target = os.path.join(out, "job")
    telemetry_streams.stream_session_features(spark, staged, target)
    b.coalesce(1).write.mode("append").parquet(os.path.join(staged, "telemetry.parquet"))
    got = telemetry_streams.stream_session_features(spark, staged, target)
    want = session_features(latest_telemetry(a.unionByName(b)))
    assert rows_of(got) == rows_of(want)


def test_reading_counts_stream_equals_rule(spark, out):
    base = data_dir("sf0.01")
    src = spark.read.parquet(os.path.join(base, "telemetry.parquet"))
    staged = os.path.join(out, "in")
    stage(src, staged, "telemetry", 3, ["landed_ms"])
    got = telemetry_streams.stream_reading_counts(spark, staged, os.path.join(out, "job"), max_files_per_trigger=1)
    emitted = spark.read.parquet(os.path.join(out, "job", "tables", "reading_counts"))
    assert emitted.count() > 0.9 * got.count()
    want = telemetry_streams.minute_counts(telemetry_streams.counted_minutes(src))
    assert got.count() == got.select("rpi", "window_start").distinct().count()
    assert rows_of(got) == rows_of(want.select("rpi", "window_start", "rows", "messages"))


def test_sliding_load_stream_equals_rule(spark, out):
    base = data_dir("sf0.01")
    src = spark.read.parquet(os.path.join(base, "telemetry.parquet"))
    staged = os.path.join(out, "in")
    stage(src, staged, "telemetry", 3, ["landed_ms"])
    got = telemetry_streams.stream_sliding_load(spark, staged, os.path.join(out, "job"), max_files_per_trigger=1)
    want = telemetry_streams.load_aggregate(telemetry_streams.load_windows(src))
    assert got.count() == got.select("rpi", "window_start").distinct().count()
    assert spark_rows(got) == spark_rows(want.select("rpi", "window_start", "readings", "mean_s", "max_vab"))


def test_cli_runs_a_job(spark, out, capsys):
    from gensight.__main__ import main

    main(["plans.monitoring:late_arrivals", "--base", data_dir("sf0.001"), "--param", "late_ms=300000"])
    assert int(capsys.readouterr().out.strip()) > 0
