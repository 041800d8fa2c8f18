"""Engine runs from all their messages: how each ended, and hours since a service.

A run is named by its first instant, and most end with a stop message. Others end when
the connection is lost, or just stop reporting; the ledger keeps these apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensight.functions.ids import embedded_number, text_before_last_two
from gensight.functions.jsontext import is_json_object
from gensight.operators.readings import end_reading_number
from gensight.operators.sequences import next_value, totals_before

LEDGER_COLUMNS = ["sessionid", "rpi", "begin_ms", "last_time", "end_ms", "ended_by", "hours"]
MS_PER_HOUR = 3_600_000.0
# Runs and status changes are rare: a device's sequence is split by days.
BUCKET_MS = 86_400_000


def run_message() -> dict[str, Column]:
    """Columns of a message that ``run_ledger`` reads."""
    return {"sessionid": F.col("sessionid"), "time": F.col("time"), "stop": end_reading_number("data")}


def run_ledger(messages: DataFrame, status_log: DataFrame) -> DataFrame:
    """One row per run: ``LEDGER_COLUMNS``.

    ``messages`` has the columns of ``run_message``. ``ended_by`` is ``stop`` for a run with a
    stop message; else ``offline`` if its device went offline between the run's last message
    and the device's next run; else ``lost`` if there is a next run; else ``open``. A run
    without a stop message counts up to its last message.
    """
    begin, device = embedded_number("sessionid"), text_before_last_two("sessionid")
    stop = F.when((F.col("stop") != 0) & (F.col("stop") >= begin), F.col("stop"))
    runs = messages.where(begin.isNotNull()).groupBy("sessionid").agg(F.max("time").alias("last_time"),
                                                                      F.max(stop).alias("stop"))
    runs = runs.select("sessionid", device.alias("rpi"), begin.alias("begin_ms"),
                       F.greatest("last_time", begin).alias("last_time"), "stop")
    runs = next_value(runs, ["rpi"], "begin_ms", F.col("begin_ms"), 1, BUCKET_MS, "next_run")

    # offline statuses stand among the runs, which are placed at their last messages
    offline = status_log.where((F.col("status") == 0) & F.col("rpi").isNotNull() & F.col("time").isNotNull())
    events = runs.withColumn("off", F.lit(None).cast("long")).unionByName(
        offline.select("rpi", F.col("time").alias("last_time"), F.col("time").alias("off")), allowMissingColumns=True)
    runs = next_value(events, ["rpi"], "last_time", F.col("off"), 0, BUCKET_MS, "next_off").where("off is null")

    went_off = F.col("next_off").isNotNull() & (F.col("next_run").isNull() | (F.col("next_off") < F.col("next_run")))
    end = F.coalesce("stop", "last_time")
    return runs.select(
        "sessionid", "rpi", "begin_ms", "last_time", end.alias("end_ms"),
        F.when(F.col("stop").isNotNull(), "stop").when(went_off, "offline")
        .when(F.col("next_run").isNotNull(), "lost").otherwise("open").alias("ended_by"),
        ((end - F.col("begin_ms")) / F.lit(MS_PER_HOUR)).alias("hours"))


def service_notes(notes: DataFrame) -> DataFrame:
    """``(rpi, at, tags)`` of field notes, ``tags`` with the texts among a note's tags.

    ``notes`` has JSON texts in ``value_text``. Only objects count that have text in ``rpi`` and
    a whole number in ``at``; without a list of tags, ``tags`` is null.
    """
    note = F.try_parse_json("value_text")

    def field(path: str, kind: str) -> Column:
        part = F.try_variant_get(note, f"$.{path}", "variant")
        fits = F.schema_of_variant(part).startswith(kind)
        return F.when(fits, part)

    rows = notes.where(is_json_object("value_text")).select(
        F.try_variant_get(field("rpi", "STRING"), "$", "string").alias("rpi"),
        F.try_variant_get(field("at", "BIGINT"), "$", "long").alias("at"),
        F.try_variant_get(field("tags", "ARRAY"), "$", "array<variant>").alias("tags"))
    texts = F.filter("tags", lambda tag: F.coalesce(F.schema_of_variant(tag) == "STRING", F.lit(False)))
    return rows.where(F.col("rpi").isNotNull() & F.col("at").isNotNull()).select(
        "rpi", "at", F.transform(texts, lambda tag: F.try_variant_get(tag, "$", "string")).alias("tags"))


def oil_services(notes: DataFrame) -> DataFrame:
    """``(rpi, last_service)``: each device's latest field note (see ``service_notes``) tagged ``oil``."""
    return service_notes(notes).where(F.array_contains("tags", "oil")).groupBy("rpi").agg(
        F.max("at").alias("last_service"))


def service_effect(visits: DataFrame, ledger: DataFrame, faults: DataFrame, window_ms: int, as_of_ms: int) -> DataFrame:
    """Per visit: run hours and faults in the ``window_ms`` before it and from it on.

    ``visits`` are service notes; those of one device and instant are one visit. ``faults`` has
    ``(rpi, time, faults)``. What comes after is null if the time after the visit was not over
    at ``as_of_ms``. A window's figures are the difference of running totals at its two ends,
    so visits are not joined to runs or messages.
    """
    visits = visits.select("rpi", F.col("at").alias("visit"), F.explode_outer("tags").alias("tag")).groupBy(
        "rpi", "visit").agg(F.array_join(F.sort_array(F.collect_set("tag")), ",").alias("tags"))

    # runs under way change by one at each begin and end; added up with their instants, these give run time
    none = F.lit(0).cast("long")
    edges = ledger.select("rpi", F.inline(F.array(*[
        F.struct(F.col(instant).alias("at"), F.lit(change).alias("under_way"))
        for instant, change in (("begin_ms", 1), ("end_ms", -1))])), none.alias("faults"))
    found = faults.where("faults > 0 and rpi is not null and time is not null").select(
        "rpi", F.col("time").alias("at"), F.lit(0).alias("under_way"), F.col("faults").cast("long"))
    events = edges.union(found).withColumn("instants", (F.col("under_way") * F.col("at")).cast("decimal(20,0)"))
    points = visits.select("rpi", "visit", "tags", F.posexplode(F.array(*[
        F.col("visit") + shift for shift in (-window_ms, 0, window_ms)])).alias("point", "at"))
    rows = totals_before(events.unionByName(points, allowMissingColumns=True), ["rpi"], "at",
                         ["under_way", "instants", "faults"], BUCKET_MS).where("point is not null")

    ran = F.col("at") * F.col("under_way") - F.col("instants")
    at = [F.max(F.when(F.col("point") == k, F.struct(ran.alias("ms"), "faults"))).alias(f"p{k}") for k in range(3)]
    ended = F.col("visit") + window_ms <= as_of_ms

    def between(what: str, a: str, b: str) -> Column:
        return F.col(f"{b}.{what}") - F.col(f"{a}.{what}")

    return rows.groupBy("rpi", "visit", "tags").agg(*at).select(
        "rpi", F.col("visit").alias("at"), "tags",
        (between("ms", "p0", "p1").cast("double") / F.lit(MS_PER_HOUR)).alias("hours_before"),
        F.when(ended, between("ms", "p1", "p2").cast("double") / F.lit(MS_PER_HOUR)).alias("hours_after"),
        between("faults", "p0", "p1").alias("faults_before"), F.when(ended, between("faults", "p1", "p2")).alias("faults_after"))


def service_hours(ledger: DataFrame, services: DataFrame) -> DataFrame:
    """``(rpi, last_service, runs, hours)`` per device with a run or a service.

    Only running time after the last service counts, so a run that was under way then is
    counted from that instant on. All runs count for a device without a service.
    """
    since = F.coalesce("last_service", F.lit(-2 ** 63))
    counts = F.col("end_ms") > since
    ms = F.col("end_ms") - F.greatest("begin_ms", since)
    # a service is joined to a device's runs before they are added up: it decides what counts
    runs = ledger.join(services, "rpi", "left").groupBy("rpi").agg(
        F.count_if(counts).alias("runs"), F.sum(F.when(counts, ms)).alias("ms"))
    return runs.join(services, "rpi", "full").select(
        "rpi", "last_service", F.coalesce("runs", F.lit(0).cast("long")).alias("runs"),
        (F.coalesce("ms", F.lit(0)) / F.lit(MS_PER_HOUR)).alias("hours"))


def fleet_board(gensets: DataFrame, status: DataFrame, ledger: DataFrame, last_seen: DataFrame) -> DataFrame:
    """One row per genset: owner, connection, current run, run totals and recent faults.

    ``status`` is the current status per device, ``last_seen`` has ``(rpi, last_time, faults_24h)``.
    Devices that never sent anything keep their row.
    """
    runs = ledger.groupBy("rpi").agg(
        F.count("*").alias("runs"), F.sum("hours").alias("hours"),
        F.max(F.when(F.col("ended_by") == "open", F.col("begin_ms"))).alias("running_since"))
    board = (gensets.select(F.col("msgid").alias("rpi"), "userid").join(status.select("rpi", "status"), "rpi", "left")
             .join(last_seen, "rpi", "left").join(runs, "rpi", "left"))
    return board.select(
        "rpi", "userid", "status", "last_time", "running_since", F.coalesce("runs", F.lit(0).cast("long")).alias("runs"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"), F.coalesce("faults_24h", F.lit(0).cast("long")).alias("faults_24h"))
