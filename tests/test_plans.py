"""Physical plan shapes: scans, exchanges, joins and pushed filters."""

import os

from gensight.operators import runs
from gensight.operators.features import feature_vectors, ml_vectors
from gensight.operators.readings import pivot_readings
from gensight.plans import monitoring
from gensight.plans.common import messages as current_messages
from gensight.sources.keyed import KeyedTable
from tests.conftest import data_dir
from tests.rows import msg, telemetry


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_durations_one_scan_one_exchange_no_join(spark):
    df = runs.run_durations(current_messages(spark, data_dir("sf0.01")), lookback_ms=None)
    p = plan(df)
    assert p.count("FileScan parquet") == 1
    assert p.count("Exchange") == 1
    assert "Join" not in p


def test_lookback_reaches_the_scan_on_a_unique_table(spark, out):
    path = os.path.join(out, "msgs")
    current_messages(spark, data_dir("sf0.01")).write.parquet(path)
    df = runs.run_durations(spark.read.parquet(path), as_of_ms=1743206400000, lookback_ms=86_400_000)
    p = plan(df)
    assert "GreaterThan(time,1743120000000)" in p
    assert "Exchange" not in p


def test_scans_read_only_the_columns_they_use(spark):
    p = plan(monitoring.late_arrivals(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<rpi:string,time:bigint,landed_ms:bigint>" in p


def test_keyed_table_compaction_keeps_content(spark, out):
    kt = KeyedTable(spark, os.path.join(out, "k"), ["k"], ["t"])
    kt.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, t bigint"))
    kt.upsert(spark.createDataFrame([("a", 2)], "k string, t bigint"))
    new = kt.compact(os.path.join(out, "k2"))
    assert sorted(tuple(r) for r in new.read().collect()) == sorted(tuple(r) for r in kt.read().collect())


def test_ml_vectors_handle_invalid(spark):
    rows = [msg("a", [("g01eleia", "1"), ("g01eleib", "2"), ("g01eleic", "3"), ("g01elevab", "4"),
                      ("g01eles", "5"), ("g01elef", "6")]),
            msg("b", [("g01eleia", "1")])]
    piv = pivot_readings(telemetry(spark, rows))
    assert ml_vectors(piv, "skip").count() == 1
    assert ml_vectors(piv, "keep").count() == 2
    full = feature_vectors(piv).collect()
    assert full[0]["features"] == [1.0, 2.0, 3.0, 4.0, 6.0, 5.0]


def test_jobs_on_current_messages_prune_the_readings_column(spark):
    p = plan(current_messages(spark, data_dir("sf0.01"), ["rpi", "time"]))
    assert "ReadSchema: struct<msgid:string,rpi:string,time:bigint,landed_ms:bigint>" in p
    assert "data:array" not in p


def test_run_durations_over_a_compacted_table(spark, out):
    base = os.path.join(out, "compacted")
    current_messages(spark, data_dir("sf0.01")).write.parquet(os.path.join(base, "telemetry.parquet"))
    rows = runs.run_durations(current_messages(spark, base, ["sessionid", "rpi", "time", "data"], resolved=True),
                              as_of_ms=1743206400000, lookback_ms=86_400_000)
    p = plan(rows)
    assert p.count("FileScan parquet") == 1 and "Exchange" not in p
    assert "GreaterThan(time,1743120000000)" in p
    full = runs.run_durations(current_messages(spark, data_dir("sf0.01")), as_of_ms=1743206400000,
                              lookback_ms=86_400_000)
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, full.collect()))
