"""One scheduled run of the batch layer: all analytic tables from one state of the input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.operators import faults as flt
from gensight.operators import features, readings, runs
from gensight.operators import reports as rep
from gensight.plans import common
from gensight.plans.reports import DEFAULT_START_MS, DEFAULT_STOP_MS, of_period
from gensight.schemas import ELECTRICAL_SENSORS, WATER_TEMPERATURE
from gensight.sources.keyed import KeyedTable
from gensight.sources.tables import PinnedTables, read_table
from gensight.sources.topics import Topic, as_records

SOURCES = ("telemetry", "device_feed", "gensets", "owners", "sensor_limits")
SENSORS = [*common.RUN_SENSORS, *ELECTRICAL_SENSORS, WATER_TEMPERATURE]


def refresh_analytics(spark: SparkSession, base: str, out: str | None = None,
                      start_ms: int = DEFAULT_START_MS, stop_ms: int = DEFAULT_STOP_MS,
                      topic: str = "analyticoperation", topic_format: str = "parquet",
                      topic_options: dict | None = None) -> DataFrame:
    """Bring the run, fault, reading, feature and report tables up to date.

    Returns ``(table_name, rows, last_time)`` for what this run gives each table. The files
    to read are listed once and the current messages are worked out once, so all seven
    tables agree even when rows land meanwhile. Runs that are new or changed are published,
    keyed on id: a second run on the same input publishes and changes nothing.
    """
    out = common.job_dir(spark, "refresh_analytics", out)
    pinned = PinnedTables(spark, base, SOURCES)
    devices = common.materialize(common.devices(spark, pinned))
    log = common.materialize(common.status_log(spark, pinned))
    found = flt.faulty("data", read_table(spark, pinned, "sensor_limits"))
    current = common.materialize(common.messages(spark, pinned, common.READING_COLUMNS, sensors=SENSORS,
                                                 computed={"faults": found}))
    finished = runs.finished_runs(current)
    users = common.materialize(rep.user_report(finished, log, devices, read_table(spark, pinned, "owners"),
                                               start_ms, stop_ms))
    # rows, and the part of the table that they replace: all of it, or one period
    tables = {
        "analyticoperation": (finished.select(*runs.RUN_COLUMNS), None),
        "detectfalse": (flt.fault_rows(current, devices), None),
        "ml": (readings.pivot_readings(current), None),
        "feature": (features.session_features(current), None),
        "analyticuser": (users, of_period("user", "user_id", start_ms, stop_ms)),
        "analyticcity": (rep.city_report(finished, devices, start_ms, stop_ms),
                         of_period("city", "city_id", start_ms, stop_ms)),
        "analyticadmin": (rep.fleet_report(users, start_ms, stop_ms), of_period("fleet", None, start_ms, stop_ms)),
    }
    before = KeyedTable(spark, f"{out}/tables/analyticoperation", ["id"], [])
    published = before.read() if before.next_seq() else None
    totals = []
    for name, (rows, scope) in tables.items():
        written = common.keyed_write(spark, out, name, rows, ["id"], scope=scope)
        if name == "analyticoperation":
            new = written if published is None else written.exceptAll(published.select(*written.columns))
            Topic(topic, out, topic_format, topic_options).publish(as_records(new, "id", runs.RUN_COLUMNS))
        last = F.max("time") if "time" in written.columns else F.lit(None)
        totals.append(written.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"),
                                  last.cast("long").alias("last_time")))
    return reduce(DataFrame.union, totals)
