"""Jobs that keep tables give the right rows when they run again in the same folder."""

import json
import os

import numpy as np
from pyspark.sql import functions as F

from gensight.functions.jsontext import is_json_object, is_json_value
from gensight.functions.values import decimal_value
from gensight.operators import faults as fault_ops
from gensight.plans import faults, messages, reports
from gensight.sources.keyed import KeyedTable
from tests.conftest import data_dir

DAY = 86_400_000


def rows_of(df):
    return sorted(map(str, df.collect()))


def _land(spark, out, name, changed):
    """The small tables with the telemetry rows that ``changed`` makes of them."""
    base = os.path.join(out, name)
    source = data_dir("sf0.001")
    for table in ("gensets", "owners", "sensor_limits", "device_feed"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{base}/{table}.parquet")
    changed(spark.read.parquet(f"{source}/telemetry.parquet")).write.parquet(f"{base}/telemetry.parquet")
    return base


def test_tables_follow_corrected_messages(spark, out):
    first = _land(spark, out, "first", lambda t: t)
    # made-up correction: later writes of half of the messages have no readings
    emptied = lambda t: t.unionByName(t.where(F.abs(F.xxhash64("msgid")) % 2 == 0).withColumn(
        "data", F.filter("data", lambda r: F.lit(False))).withColumn("landed_ms", F.col("landed_ms") + DAY * 365))
    second = _land(spark, out, "second", emptied)
    for job, table in ((messages.run_durations, "analyticoperation"), (faults.detect_faults, "detectfalse"),
                       (messages.pivot_readings, "ml"), (messages.session_features, "feature")):
        kept = os.path.join(out, table)
        before = job(spark, first, kept).count()
        again = job(spark, second, kept)
        fresh = rows_of(job(spark, second, os.path.join(out, "fresh-" + table)))
        assert rows_of(again) == fresh and len(fresh) <= before
        stored = KeyedTable(spark, f"{kept}/tables/{table}", ["id"], []).read()
        assert rows_of(stored.select(*again.columns)) == fresh


def test_reports_return_their_period_only(spark, out):
    base = data_dir("sf0.001")
    start, middle, stop = (reports.DEFAULT_START_MS + k * 14 * DAY for k in range(3))
    for job in (reports.user_report, reports.city_report, reports.fleet_report):
        kept = os.path.join(out, job.__name__)
        job(spark, base, kept, start, middle)
        assert rows_of(job(spark, base, kept, middle, stop)) == rows_of(
            job(spark, base, os.path.join(out, "fresh-" + job.__name__), middle, stop))


def test_json_and_number_rules(spark):
    texts = {'{"a": 1}': True, ' {"a": 1, "a": 2} ': True, "{} {}": False, "{}}": False, "{},{}": False,
             "[1]": False, "7": False, "": False, '{"a": ': False}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", is_json_object("t").alias("o"), is_json_value("t").alias("v")).collect()
    assert {r["t"]: r["o"] for r in got} == texts
    assert {r["t"] for r in got if r["v"] and not r["o"]} == {"[1]", "7"}
    numbers = spark.createDataFrame([("1e999",), ("-1e999",), ("1e3",)], "t string")
    assert [r[0] for r in numbers.select(decimal_value("t")).collect()] == [None, None, 1000.0]


def test_fault_episodes_of_a_very_busy_hour(spark):
    # made-up faults: over four million of one device and sensor within an hour
    quiet, n = 2, 4_200_000
    rows = spark.range(n).select(
        F.lit("d").alias("generator_id"), F.lit("s").alias("sensor"), F.lit("u").alias("user_id"),
        F.format_string("m%08d", "id").alias("msgid"), F.lit(0).alias("pos"), F.lit(1.0).alias("value"),
        (F.abs(F.xxhash64("id")) % 3_600_000).alias("time"))
    times = np.sort(rows.select("time").distinct().toPandas()["time"].to_numpy())
    assert fault_ops.fault_episodes(rows, quiet).count() == 1 + (np.diff(times) > quiet).sum()
