"""Stated job behaviours: idempotent compaction, non-repeating exports, stream restarts."""

import os

from gensight.operators.latest import latest_telemetry
from gensight.plans import messages, reports
from tests.conftest import data_dir


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_compacted_table_is_idempotent(spark, out):
    compacted = messages.compact_telemetry(spark, data_dir("sf0.01"), out)
    assert rows_of(latest_telemetry(compacted)) == rows_of(compacted)
    assert compacted.count() == compacted.select("msgid").distinct().count()


def test_report_exports_do_not_repeat(spark, out):
    base = data_dir("sf0.001")
    first = reports.export_new_reports(spark, base, out)
    again = reports.export_new_reports(spark, base, out, mark_ms=None)
    assert first.count() > 0 and again.count() == 0
    assert {r["report"] for r in first.collect()} == {"analyticuser", "analyticcity", "analyticadmin"}
