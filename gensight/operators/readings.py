"""Reshaping nested sensor readings.

A message carries ``data``, a list of ``{id, v}`` readings with text values.
These operators stay row-local (no shuffle): explode to a long table, pick the
first reading of given sensors into columns, or pair the run begin and end
readings of one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.functions.values import decimal_value, first_reading, whole_number
from gensight.schemas import ELECTRICAL_SENSORS, RUN_BEGIN, RUN_END


def explode_readings(messages: DataFrame) -> DataFrame:
    """One row per reading: pos (1-based), sensor, v as written, value as a number.

    Null or empty ``data`` gives no rows; repeated sensors give separate rows.
    """
    exploded = messages.select(
        "msgid", "sessionid", "rpi", "type", "time",
        F.posexplode("data").alias("_pos", "_r"))
    return exploded.select(
        "msgid", (F.col("_pos") + 1).cast("int").alias("pos"), "sessionid", "rpi", "type", "time",
        F.col("_r.id").alias("sensor"), F.col("_r.v").alias("v"),
        decimal_value(F.col("_r.v")).alias("value"))


def any_sensor(data: str, sensors: list[str]) -> F.Column:
    return F.coalesce(F.exists(F.col(data), lambda r: r["id"].isin(*sensors)), F.lit(False))


def pivot_readings(messages: DataFrame, sensors: list[str] = ELECTRICAL_SENSORS) -> DataFrame:
    """Wide row per message holding any of ``sensors``: the first reading of each, as a number."""
    rows = messages.where(any_sensor("data", sensors))
    return rows.select(F.col("msgid").alias("id"),
                       *[decimal_value(first_reading("data", s)).alias(s) for s in sensors])


def both_sensors(data: str, a: str, b: str) -> F.Column:
    has_a = F.exists(F.col(data), lambda r: r["id"] == F.lit(a))
    has_b = F.exists(F.col(data), lambda r: r["id"] == F.lit(b))
    return F.coalesce(has_a & has_b, F.lit(False))


def run_pairs(messages: DataFrame) -> DataFrame:
    """Begin and end instants of every message holding both operation readings.

    Each is the first reading of its sensor, read as a number and rounded toward
    zero to whole ms. Start messages (end 0) and unreadable ends are kept. This is
    the row-local form of pairing the two readings of one message: one scan, no
    self-join and no exchange.
    """
    rows = messages.where(both_sensors("data", RUN_BEGIN, RUN_END))
    return rows.select(
        F.col("msgid").alias("id"), "sessionid", "rpi",
        whole_number(decimal_value(first_reading("data", RUN_BEGIN))).alias(RUN_BEGIN),
        whole_number(decimal_value(first_reading("data", RUN_END))).alias(RUN_END),
        "time")


def end_reading_number(data: str = "data") -> F.Column:
    """The first end reading of a message as a whole number (null if absent or unreadable)."""
    return whole_number(decimal_value(first_reading(data, RUN_END)))
