"""Report jobs: owner, city and fleet activity per period, exports, daily totals."""

from __future__ import annotations

import uuid

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.functions.ids import stable_id
from gensight.operators import reports as rep
from gensight.plans import common
from gensight.sources.marks import MarkLog, new_mark, rows_after
from gensight.sources.tables import read_table
from gensight.sources.topics import Topic

# Default reporting period: 2025-03-01 00:00 to 2025-03-29 00:00 UTC.
DEFAULT_START_MS = 1_740_787_200_000
DEFAULT_STOP_MS = 1_743_206_400_000
# First export mark when none is given: 2025-03-26 14:40 UTC.
DEFAULT_MARK_MS = 1_743_000_000_000


def _user_rows(spark, base, start_ms, stop_ms, ranked: bool = True) -> DataFrame:
    return rep.user_report(common.finished_runs(spark, base), common.status_log(spark, base),
                           common.devices(spark, base), read_table(spark, base, "owners"),
                           start_ms, stop_ms, ranked)


def of_period(kind: str, entity: str | None, start_ms: int, stop_ms: int) -> Column:
    """Whether a report row is of this period: its id is made from the period."""
    return F.col("id") == stable_id(F.lit(kind), *([entity] if entity else []), F.lit(start_ms), F.lit(stop_ms))


def user_report(spark: SparkSession, base: str, out: str | None = None,
                start_ms: int = DEFAULT_START_MS, stop_ms: int = DEFAULT_STOP_MS) -> DataFrame:
    """Per owner: active time, disconnects and rank; upserted into the owner report table."""
    out = common.job_dir(spark, "user_report", out)
    rows = _user_rows(spark, base, start_ms, stop_ms)
    return common.keyed_write(spark, out, "analyticuser", rows, ["id"],
                              scope=of_period("user", "user_id", start_ms, stop_ms)).select(*rep.USER_REPORT_COLUMNS)


def city_report(spark: SparkSession, base: str, out: str | None = None,
                start_ms: int = DEFAULT_START_MS, stop_ms: int = DEFAULT_STOP_MS) -> DataFrame:
    """Per city: owners, active time and most active owner; upserted into the city report table."""
    out = common.job_dir(spark, "city_report", out)
    rows = rep.city_report(common.finished_runs(spark, base), common.devices(spark, base), start_ms, stop_ms)
    return common.keyed_write(spark, out, "analyticcity", rows, ["id"],
                              scope=of_period("city", "city_id", start_ms, stop_ms)).select(*rep.CITY_REPORT_COLUMNS)


def fleet_report(spark: SparkSession, base: str, out: str | None = None,
                 start_ms: int = DEFAULT_START_MS, stop_ms: int = DEFAULT_STOP_MS) -> DataFrame:
    """One fleet-wide row per period; upserted into the fleet report table."""
    out = common.job_dir(spark, "fleet_report", out)
    rows = rep.fleet_report(_user_rows(spark, base, start_ms, stop_ms, ranked=False), start_ms, stop_ms)
    return common.keyed_write(spark, out, "analyticadmin", rows, ["id"], complete=False).select(*rep.FLEET_REPORT_COLUMNS)


def owner_activity_trend(spark: SparkSession, base: str, start_ms: int = DEFAULT_START_MS,
                         stop_ms: int = DEFAULT_STOP_MS) -> DataFrame:
    """Active hours and disconnects per owner and ISO week, to spot declining use."""
    return rep.owner_activity_trend(common.finished_runs(spark, base), common.status_log(spark, base),
                                    common.devices(spark, base), read_table(spark, base, "owners"), start_ms, stop_ms)


def export_new_reports(spark: SparkSession, base: str, out: str | None = None,
                       mark_ms: int | None = DEFAULT_MARK_MS,
                       start_ms: int = DEFAULT_START_MS, stop_ms: int = DEFAULT_STOP_MS,
                       topic_format: str = "parquet", topic_options: dict | None = None) -> DataFrame:
    """Publish owner, city and fleet report rows newer than the mark, one topic per
    report keyed on id, and store the new mark (``mark_ms=None``: the stored one)."""
    return export_reports_since(spark, base, mark_ms, out, start_ms, stop_ms, topic_format, topic_options)[0]


def export_reports_since(spark: SparkSession, base: str, mark_ms: int | None, out: str | None = None,
                         start_ms: int = DEFAULT_START_MS, stop_ms: int = DEFAULT_STOP_MS,
                         topic_format: str = "parquet",
                         topic_options: dict | None = None) -> tuple[DataFrame, int | None]:
    """As ``export_new_reports``; gives the rows and the mark to go on from."""
    out = common.job_dir(spark, "export_new_reports", out)
    marks = MarkLog(spark, f"{out}/marks/reports")
    mark = marks.read() if mark_ms is None else mark_ms
    # owner rows feed two reports; they are checkpointed inside the rank already
    users = _user_rows(spark, base, start_ms, stop_ms)
    sources = [
        ("analyticuser", users, "user_id", rep.USER_REPORT_COLUMNS),
        ("analyticcity", rep.city_report(common.finished_runs(spark, base), common.devices(spark, base),
                                         start_ms, stop_ms), "city_id", rep.CITY_REPORT_COLUMNS),
        ("analyticadmin", rep.fleet_report(users, start_ms, stop_ms), None, rep.FLEET_REPORT_COLUMNS),
    ]
    parts = []
    for name, rows, entity, cols in sources:
        new = rows_after(rows, mark)
        parts.append(new.select(
            F.lit(name).alias("report"),
            (F.col(entity) if entity else F.lit(None)).cast("string").alias("entity"),
            F.col("id").alias("key"), F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"),
            "time"))
    staged = f"{out}/exports/reports-{uuid.uuid4().hex}"
    reduce(DataFrame.unionByName, parts).write.mode("append").parquet(staged)
    exported = spark.read.parquet(staged)
    for name, _, _, _ in sources:
        Topic(name, out, topic_format, topic_options).publish(
            exported.where(F.col("report") == name).select("key", "value"))
    reached = new_mark(exported, mark)
    marks.advance(reached)
    return exported, reached


def daily_active_hours(spark: SparkSession, base: str) -> DataFrame:
    """Fleet run hours per UTC day with holiday, season and ISO week."""
    return rep.daily_active_hours(common.finished_runs(spark, base),
                                  read_table(spark, base, "holiday_days"),
                                  read_table(spark, base, "month_seasons"))


def city_daily_active(spark: SparkSession, base: str) -> DataFrame:
    """Run count, devices and active seconds per city and UTC day."""
    return rep.city_daily_active(common.finished_runs(spark, base), common.devices(spark, base))
