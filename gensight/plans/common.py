"""Inputs shared by several jobs, and the write-then-read-back step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight import settings
from gensight.operators import masters, runs, status
from gensight.operators.latest import content_hash, latest_by_rank, latest_telemetry
from gensight.schemas import RUN_BEGIN, RUN_END
from gensight.sources.feed import parse_messenger, with_text
from gensight.sources.keyed import KeyedTable
from gensight.sources.tables import read_feed, read_table


# Column sets that jobs resolve the current message table over.
RUN_COLUMNS = ["sessionid", "rpi", "time", "data"]
RUN_SENSORS = [RUN_BEGIN, RUN_END]
READING_COLUMNS = ["sessionid", "rpi", "type", "time", "data"]


def messages(spark: SparkSession, base: str, columns: list[str] | None = None,
             resolved: bool = False, sensors: list[str] | None = None,
             computed: dict[str, Column] | None = None) -> DataFrame:
    """Current message table: one row per msgid, the latest landed write.

    ``columns`` limits the table to what the job uses, so the scan reads only
    those columns (``data`` is most of the bytes). Writes of one msgid tied on
    landed_ms are told apart by a hash of the same columns: tied writes that
    differ only in other columns give the job the same answer either way.
    ``resolved=True`` reads a compacted table as it is. ``sensors`` keeps only their
    readings in ``data``, before any row is sent anywhere; ``computed`` adds columns that
    are worked out from a message on its own.
    """
    table = read_table(spark, base, "telemetry")
    if columns is not None:
        table = table.select(*dict.fromkeys(["msgid", *columns, "landed_ms"]),
                             *[c.alias(name) for name, c in (computed or {}).items()])
    if sensors is not None:
        table = table.withColumn("data", F.filter("data", lambda r: r["id"].isin(*sensors)))
    # a compacted table (see compact_telemetry) already holds one row per msgid
    return table if resolved else latest_telemetry(table)


def messages_to_date(spark: SparkSession, base: str, **columns: Column) -> DataFrame:
    """Current messages of the message table and of the newer feed records together.

    One row per msgid with ``columns``, each worked out from a message on its own, so
    readings never leave the task that reads them. A message in both is taken from the
    feed, and there from its last record.
    """
    order = ["feed", "at", "partition_id", "msg_offset"]
    table = read_table(spark, base, "telemetry").select(
        "msgid", F.lit(0).alias("feed"), F.col("landed_ms").alias("at"), F.lit(None).cast("int").alias("partition_id"),
        F.lit(None).cast("long").alias("msg_offset"), *[c.alias(name) for name, c in columns.items()])
    feed = parse_messenger(feed_text(spark, base, "messenger")).select(
        "msgid", F.lit(1).alias("feed"), F.unix_micros("broker_ts").alias("at"), "partition_id", "msg_offset",
        *[c.alias(name) for name, c in columns.items()])
    rows = table.union(feed)
    return latest_by_rank(rows, ["msgid"], [*map(F.col, order), content_hash(rows)]).drop(*order)


def devices(spark: SparkSession, base: str) -> DataFrame:
    """``(rpi, userid, city)`` per device, from the current genset records."""
    return masters.device_owners(read_table(spark, base, "gensets"))


def finished_runs(spark: SparkSession, base: str) -> DataFrame:
    """All finished runs with ``active_ms`` (all history)."""
    return runs.finished_runs(messages(spark, base, RUN_COLUMNS, sensors=RUN_SENSORS))


def feed_text(spark: SparkSession, base: str, *topics: str) -> DataFrame:
    feed = read_feed(spark, base)
    if topics:
        feed = feed.where(F.col("topic").isin(*topics))
    return with_text(feed)


def status_log(spark: SparkSession, base: str) -> DataFrame:
    """Keyed status rows (with broker order columns) from the feed."""
    owners = devices(spark, base).select("rpi", "userid")
    return status.status_rows(feed_text(spark, base, "status"), owners)


def keyed_write(spark: SparkSession, out: str, table: str, rows: DataFrame, key: list[str],
                scope: Column | None = None, complete: bool = True) -> DataFrame:
    """Upsert ``rows`` into the keyed table ``out/tables/<table>`` and return them.

    ``rows`` is everything that belongs into the table, or into the part of it that
    ``scope`` selects, such as one period: keys of that part which are not in ``rows``
    are deleted from the table. With ``complete=False`` nothing is deleted.
    """
    kt = KeyedTable(spark, f"{out}/tables/{table}", key, [])
    seq = kt.upsert(rows)
    written = kt.batch(seq)
    if complete and seq:
        earlier = kt.read() if scope is None else kt.read().where(scope)
        gone = earlier.join(written.select(*key), key, "left_anti")
        kt.upsert(gone.withColumn("gone", F.lit(True)), deleted="gone")
    return written


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's checkpoint folder and cut its lineage.

    For an intermediate that several branches of one plan read (the sequence
    operators read their input two or three times), so the work behind it is
    not repeated per branch; a lost executor re-reads the checkpoint files.
    """
    settings.checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, job: str, out: str | None) -> str:
    return settings.output_dir(spark, job, out)
