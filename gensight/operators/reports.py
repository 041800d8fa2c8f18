"""Owner, city and fleet activity reports per period, and daily run totals.

The report tables' layouts are fixed by their readers; their formulas are
defined here:

* a report covers ``[start_ms, stop_ms)``; a run counts wholly in the period
  of its stop message, with ``active ms = end - begin`` (null or negative
  values are not counted);
* active time is summed in ms per device first (pre-aggregated before any
  join), then floored to whole seconds per owner or city;
* a disconnect is an ``offline`` status whose event time is in the period;
* report rows carry ``time = stop_ms`` and a deterministic id from the entity
  and the period, so re-running a period upserts the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gensight.functions.ids import epoch_day, stable_id
from gensight.operators.ranking import rank_desc
from gensight.settings import checkpoint_dir

USER_REPORT_COLUMNS = ["id", "user_id", "rank", "total_time_active", "disconnects_count", "time"]
CITY_REPORT_COLUMNS = ["id", "city_id", "total_user", "total_time_active", "top_user", "time"]
FLEET_REPORT_COLUMNS = ["id", "total_user", "start", "stop", "disconnect", "top_user", "time"]


MS_PER_HOUR = 3_600_000.0
MS_PER_WEEK = 604_800_000
# 1970-01-05, the first Monday of epoch time.
MONDAY_MS = 345_600_000


def _week(time: F.Column | str) -> F.Column:
    """Number of the UTC week, Monday to Sunday, that an instant lies in."""
    return F.floor(((F.col(time) if isinstance(time, str) else time) - MONDAY_MS) / F.lit(MS_PER_WEEK))


def _in_period(c: str, start_ms: int, stop_ms: int) -> F.Column:
    return (F.col(c) >= F.lit(start_ms)) & (F.col(c) < F.lit(stop_ms))


def device_active_ms(runs: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """``(rpi, active_ms)``: summed non-negative run time per device in the period."""
    r = runs.where(_in_period("time", start_ms, stop_ms) & F.col("active_ms").isNotNull()
                   & (F.col("active_ms") >= 0))
    return r.groupBy("rpi").agg(F.sum("active_ms").alias("active_ms"))


def device_disconnects(status_log: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """``(rpi, disconnects)``: offline statuses per device in the period."""
    s = status_log.where((F.col("status") == 0) & _in_period("time", start_ms, stop_ms))
    return s.groupBy("rpi").agg(F.count(F.lit(1)).alias("disconnects"))


def user_report(runs: DataFrame, status_log: DataFrame, devices: DataFrame, owners: DataFrame,
                start_ms: int, stop_ms: int, ranked: bool = True) -> DataFrame:
    """Per owner: active seconds, disconnects and rank by active time; idle owners get zeros.

    ``devices`` is ``(rpi, userid, city)`` per current device; ``owners`` the
    current owner rows.
    """
    act = device_active_ms(runs, start_ms, stop_ms)
    disc = device_disconnects(status_log, start_ms, stop_ms)
    per_dev = (devices.select("rpi", "userid").where(F.col("userid").isNotNull())
               .join(act, "rpi", "left").join(disc, "rpi", "left"))
    per_owner = per_dev.groupBy("userid").agg(
        F.sum("active_ms").alias("active_ms"), F.sum("disconnects").alias("disconnects"))
    own = owners.select(F.col("msgid").alias("userid")).distinct()
    rows = own.join(per_owner, "userid", "left").select(
        F.col("userid").alias("user_id"),
        F.floor(F.coalesce(F.col("active_ms"), F.lit(0)) / F.lit(1000)).cast("bigint").alias("total_time_active"),
        F.coalesce(F.col("disconnects"), F.lit(0)).cast("bigint").alias("disconnects_count"))
    if ranked:
        # one row per owner: cut the lineage so the rank's quantile pass and the
        # final query do not both recompute runs, statuses and devices
        checkpoint_dir(rows.sparkSession)
        rows = rank_desc(rows.checkpoint(eager=True), "total_time_active", "rank")
    else:
        rows = rows.withColumn("rank", F.lit(None).cast("bigint"))
    return rows.select(
        stable_id(F.lit("user"), "user_id", F.lit(start_ms), F.lit(stop_ms)).alias("id"),
        "user_id", "rank", "total_time_active", "disconnects_count",
        F.lit(stop_ms).cast("bigint").alias("time"))


def owner_activity_trend(runs: DataFrame, status_log: DataFrame, devices: DataFrame, owners: DataFrame,
                         start_ms: int, stop_ms: int) -> DataFrame:
    """Per owner and ISO week of the period: active hours, disconnects and the change in hours.

    Every owner has a row for every week that the period touches, with zeros for idle
    ones. ``change_hours`` compares with the week before; it is null unless both weeks lie
    wholly in the period, as a part of a week would look like a decline.
    """
    runs = runs.where(_in_period("time", start_ms, stop_ms) & (F.col("active_ms") >= 0))
    off = status_log.where((F.col("status") == 0) & _in_period("time", start_ms, stop_ms))
    zero = F.lit(0).cast("long")
    events = runs.select("rpi", "time", "active_ms", zero.alias("disconnects")).union(
        off.select("rpi", "time", zero, F.lit(1).cast("long")))
    # added up per device before owners are looked up, so a busy device is one row per week
    active = events.groupBy("rpi", _week("time").alias("week")).agg(
        F.sum("active_ms").alias("active_ms"), F.sum("disconnects").alias("disconnects"))
    active = active.join(devices.where("userid is not null").select("rpi", F.col("userid").alias("user_id")), "rpi")
    active = active.groupBy("user_id", "week").agg(
        F.sum("active_ms").alias("active_ms"), F.sum("disconnects").alias("disconnects"))

    weeks = F.sequence(_week(F.lit(start_ms)), _week(F.lit(stop_ms - 1)))
    rows = owners.select(F.col("msgid").alias("user_id")).distinct().withColumn("week", F.explode(weeks)).join(
        active, ["user_id", "week"], "left").fillna(0, ["active_ms", "disconnects"])
    # an owner has as many rows as the period has weeks
    before = F.lag("active_ms").over(Window.partitionBy("user_id").orderBy("week"))
    begin = F.col("week") * MS_PER_WEEK + MONDAY_MS
    whole = (begin - MS_PER_WEEK >= start_ms) & (begin + MS_PER_WEEK <= stop_ms)
    return rows.select(
        "user_id", epoch_day(begin).alias("week_start"), (F.col("active_ms") / MS_PER_HOUR).alias("active_hours"),
        "disconnects", F.when(whole, (F.col("active_ms") - before) / MS_PER_HOUR).alias("change_hours"))


def city_report(runs: DataFrame, devices: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Per city: owners, active seconds and the most active owner (ties: smallest id)."""
    act = device_active_ms(runs, start_ms, stop_ms)
    per_dev = devices.where(F.col("city").isNotNull()).join(act, "rpi", "left")
    per_owner = per_dev.groupBy("city", "userid").agg(
        F.coalesce(F.sum("active_ms"), F.lit(0)).alias("active_ms"))
    eligible = F.when(F.col("userid").isNotNull() & (F.col("active_ms") > 0),
                      F.struct((-F.col("active_ms")).alias("a"), F.col("userid").alias("u")))
    per_city = per_owner.groupBy("city").agg(
        F.count(F.col("userid")).alias("total_user"),
        F.sum("active_ms").alias("active_ms"),
        F.min_by("userid", eligible).alias("top_user"))
    city_id = F.col("city").cast("string")
    return per_city.select(
        stable_id(F.lit("city"), city_id, F.lit(start_ms), F.lit(stop_ms)).alias("id"),
        city_id.alias("city_id"), F.col("total_user").cast("bigint").alias("total_user"),
        F.floor(F.col("active_ms") / F.lit(1000)).cast("bigint").alias("total_time_active"),
        "top_user", F.lit(stop_ms).cast("bigint").alias("time"))


def fleet_report(user_rows: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """One fleet-wide row per period, from the owner report rows."""
    eligible = F.when(F.col("total_time_active") > 0,
                      F.struct((-F.col("total_time_active")).alias("a"), F.col("user_id").alias("u")))
    agg = user_rows.agg(
        F.count(F.lit(1)).alias("total_user"),
        F.coalesce(F.sum("disconnects_count"), F.lit(0)).cast("bigint").alias("disconnect"),
        F.min_by("user_id", eligible).alias("top_user"))
    return agg.select(
        stable_id(F.lit("fleet"), F.lit(start_ms), F.lit(stop_ms)).alias("id"),
        F.col("total_user").cast("bigint").alias("total_user"),
        F.lit(start_ms).cast("bigint").alias("start"), F.lit(stop_ms).cast("bigint").alias("stop"),
        "disconnect", "top_user", F.lit(stop_ms).cast("bigint").alias("time"))


def holidays_by_day(holiday_days: DataFrame) -> DataFrame:
    """``(day, holiday)``: distinct names per day sorted by code point, joined with ', '."""
    return holiday_days.groupBy("day").agg(
        F.array_join(F.array_sort(F.collect_set("holiday")), ", ").alias("holiday"))


def usable_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("time").isNotNull() & F.col("duration").isNotNull()
                      & (F.col("duration") >= 0))


def daily_active_hours(runs: DataFrame, holiday_days: DataFrame, month_seasons: DataFrame) -> DataFrame:
    """Fleet run hours per UTC day with holiday names, season and ISO week."""
    r = usable_runs(runs).withColumn("day", epoch_day("time"))
    per_day = r.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"), F.countDistinct("rpi").alias("devices"),
        F.sum("duration").alias("hours"))
    hol = holidays_by_day(holiday_days)
    sea = month_seasons.select(F.col("month").cast("int").alias("_m"), "season")
    out = (per_day.join(hol, "day", "left")
           .join(sea, F.month("day") == F.col("_m"), "left"))
    return out.select("day", "runs", "devices", "hours", "holiday", "season",
                      F.weekofyear("day").cast("int").alias("week"))


def city_daily_active(runs: DataFrame, devices: DataFrame) -> DataFrame:
    """Run count, devices and active seconds per (city, UTC day)."""
    r = usable_runs(runs).withColumn("day", epoch_day("time"))
    city = devices.where(F.col("city").isNotNull()).select(F.col("rpi").alias("_r"), "city")
    j = r.join(city, F.col("rpi") == F.col("_r"))
    return j.groupBy("city", "day").agg(
        F.count(F.lit(1)).alias("runs"), F.countDistinct("rpi").alias("devices"),
        F.floor(F.sum("active_ms") / F.lit(1000)).cast("bigint").alias("active_seconds"))
