"""Monitoring jobs: device activity, delivery quality, sensor statistics, run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.operators import activity, drift, quality, readings
from gensight.operators import runs as run_ops
from gensight.plans.common import READING_COLUMNS, RUN_COLUMNS, job_dir, materialize, messages
from gensight.schemas import WATER_TEMPERATURE
from gensight.sources.keyed import KeyedTable
from gensight.sources.tables import read_table

# End of the reporting window of the bundled March 2025 data (2025-03-29 00:00 UTC).
DEFAULT_AS_OF_MS = 1_743_206_400_000


def device_last_seen(spark: SparkSession, base: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Per device: last message time, last landing and silence up to ``as_of_ms``."""
    return quality.device_last_seen(messages(spark, base, ["rpi", "time"]), as_of_ms)


def late_arrivals(spark: SparkSession, base: str, late_ms: int = 300_000) -> DataFrame:
    """Per device: writes landing more than ``late_ms`` after their event time."""
    return quality.late_arrivals(read_table(spark, base, "telemetry"), late_ms)


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Per device: repeated writes of one msgid and rewrites with other content."""
    return quality.duplicate_deliveries(read_table(spark, base, "telemetry"))


def sensor_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Sensor ids seen per message type with volume, devices, time range, numeric share."""
    return quality.sensor_catalog(readings.explode_readings(messages(spark, base, READING_COLUMNS)))


def message_gaps(spark: SparkSession, base: str, gap_ms: int = 60_000) -> DataFrame:
    """Silences longer than ``gap_ms`` between consecutive messages of a device."""
    # the sequence step reads its input more than once (bucket check, windows,
    # bucket summary): resolve the current messages once
    return quality.message_gaps(materialize(messages(spark, base, ["rpi", "time"])), gap_ms)


def hourly_sensor_means(spark: SparkSession, base: str) -> DataFrame:
    """Hourly count/mean/min/max per device and sensor."""
    return quality.hourly_sensor_means(readings.explode_readings(messages(spark, base, READING_COLUMNS)))


def sensor_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    """Fleet-wide daily statistics per sensor, with unreadable counts."""
    return quality.sensor_daily_stats(readings.explode_readings(messages(spark, base, READING_COLUMNS)))


def sensor_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50/p95/p99 of each sensor's numeric values."""
    return quality.sensor_percentiles(readings.explode_readings(messages(spark, base, READING_COLUMNS)))


def approx_active_devices(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct devices and exact distinct messages per UTC day."""
    return quality.approx_active_devices(read_table(spark, base, "telemetry"))


def run_summary_by_device(spark: SparkSession, base: str) -> DataFrame:
    """Per device: finished runs, total/mean/max hours and unusable runs."""
    return quality.run_summary_by_device(run_ops.run_durations(messages(spark, base, RUN_COLUMNS), lookback_ms=None))


def top_devices_by_hours(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the most run hours."""
    return quality.top_devices_by_hours(run_summary_by_device(spark, base), k)


def rolling_active_devices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Devices active in the past 7 and 30 days, for every day with a message.

    The table ``devicedays`` under ``out`` keeps one small summary per day. A later run with
    the same ``out`` reads only messages that landed since, and adds them to the days that
    they belong to, however late they are. Counts are within 2% of the exact ones.
    """
    out = job_dir(spark, "rolling_active_devices", out)
    table = KeyedTable(spark, f"{out}/tables/devicedays", ["day"], [])
    writes = read_table(spark, base, "telemetry").select("rpi", "time", "landed_ms")
    reached = table.raw().agg(F.max("landed_ms")).first()[0] if table.next_seq() else None
    if reached is not None:
        # more may have landed in the last millisecond that was read; a device counts once anyway
        writes = writes.where(F.col("landed_ms") >= reached)
    days = activity.daily_devices(writes)
    if reached is not None:
        days = materialize(days)
        days = activity.merged_days(days.unionByName(table.read_keys(days)))
    table.upsert(days)
    return activity.rolling_devices(table.read())


def temperature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per engine run: how far water temperature has crept above what is usual for the device."""
    current = messages(spark, base, READING_COLUMNS, sensors=[WATER_TEMPERATURE])
    return drift.temperature_drift(materialize(drift.run_temperatures(readings.explode_readings(current))))
