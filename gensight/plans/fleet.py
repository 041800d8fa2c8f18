"""Jobs on the state of the fleet: the run ledger, hours since service, the monitoring board.

They take the message table and the feed records that are newer than it together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight.operators import faults as flt
from gensight.operators import ledger, load, masters, status
from gensight.plans import common
from gensight.schemas import GENSET
from gensight.sources.tables import read_table

DAY_MS = 86_400_000
# 2025-03-29 00:00 UTC.
DEFAULT_AS_OF_MS = 1_743_206_400_000


def ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    """All runs to date."""
    return ledger.run_ledger(common.messages_to_date(spark, base, **ledger.run_message()),
                             common.status_log(spark, base))


def run_ledger(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every run with how it ended and how long it ran, upserted into the run ledger table."""
    out = common.job_dir(spark, "run_ledger", out)
    return common.keyed_write(spark, out, "runledger", ledger_rows(spark, base), ["sessionid"]).select(
        *ledger.LEDGER_COLUMNS)


def service_hours(spark: SparkSession, base: str) -> DataFrame:
    """Run hours of each device since its last oil service, to plan maintenance by use."""
    return ledger.service_hours(ledger_rows(spark, base),
                                ledger.oil_services(common.feed_text(spark, base, "mongodb")))


def service_effect(spark: SparkSession, base: str, window_ms: int = 7 * DAY_MS,
                   as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Faults and run hours in the week before and after each service visit, to see which helped."""
    found = flt.faulty("data", read_table(spark, base, "sensor_limits"))
    # resolved once for the runs and for the faults
    messages = common.materialize(common.messages_to_date(
        spark, base, rpi=F.col("rpi"), faults=F.coalesce(F.size(found), F.lit(0)), **ledger.run_message()))
    visits = ledger.service_notes(common.feed_text(spark, base, "mongodb"))
    runs = ledger.run_ledger(messages, common.status_log(spark, base))
    return ledger.service_effect(visits, runs, messages, window_ms, as_of_ms)


def load_profile(spark: SparkSession, base: str) -> DataFrame:
    """Hours and energy of each genset at each share of its rated power, to find wrong sizes."""
    rows = common.messages(spark, base, ["sessionid", "rpi", "time"], computed={"power": load.apparent_power("data")})
    return load.load_profile(common.materialize(rows.where(load.USABLE)), read_table(spark, base, "gensets"))


def fleet_board(spark: SparkSession, base: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Per genset: owner, connection, current run, lifetime hours, faults of the day before ``as_of_ms``."""
    found = flt.faulty("data", read_table(spark, base, "sensor_limits"))
    # resolved once for the runs and for the faults
    messages = common.materialize(common.messages_to_date(
        spark, base, rpi=F.col("rpi"), faults=F.coalesce(F.size(found), F.lit(0)), **ledger.run_message()))
    recent = (F.col("time") > as_of_ms - DAY_MS) & (F.col("time") <= as_of_ms)
    last_seen = messages.groupBy("rpi").agg(F.max("time").alias("last_time"),
                                            F.sum(F.when(recent, F.col("faults"))).alias("faults_24h"))
    log = common.materialize(common.status_log(spark, base))
    gensets = masters.merge_masters(
        read_table(spark, base, "gensets"),
        masters.feed_master_records(common.feed_text(spark, base, "generator"), "generator", GENSET),
        GENSET.fieldNames())
    return ledger.fleet_board(gensets, status.current_status(log), ledger.run_ledger(messages, log), last_seen)
