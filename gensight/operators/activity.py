"""Active devices over days and weeks from daily summaries that can be merged.

A distinct count cannot be added up over days, but sketches of the days can be merged: the
devices of 30 days follow from 30 small summaries, without the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gensight.functions.ids import epoch_day

# 2^16 registers: a standard error of 0.4%, in at most 64 KB a day.
LOG_REGISTERS = 16


def daily_devices(writes: DataFrame) -> DataFrame:
    """``(day, devices, landed_ms)``: a sketch of the devices with a message on each UTC day.

    ``landed_ms`` is the newest write in it. Writes without a device or time are left out.
    """
    rows = writes.where(F.col("rpi").isNotNull() & F.col("time").isNotNull())
    # a sketch passes over empty text, which is a device id like any other
    device = F.concat(F.lit("="), "rpi")
    return rows.groupBy(epoch_day("time").alias("day")).agg(
        F.hll_sketch_agg(device, LOG_REGISTERS).alias("devices"), F.max("landed_ms").alias("landed_ms"))


def merged_days(days: DataFrame) -> DataFrame:
    """One summary per day from several; devices in more than one of them count once."""
    return days.groupBy("day").agg(F.hll_union_agg("devices").alias("devices"), F.max("landed_ms").alias("landed_ms"))


def rolling_devices(days: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Per day with a summary: devices active in the ``short`` and ``long`` days up to it.

    Days stand in blocks of ``long`` days, and each block also gets the one before it, so a
    task merges two blocks at most, however many years are stored.
    """
    number = F.unix_date("day")
    block = F.floor(number / F.lit(long))
    rows = days.select("day", "devices", number.alias("number"), block.alias("home"),
                       F.explode(F.array(block, block + 1)).alias("block"))
    by_day = Window.partitionBy("block").orderBy("number")

    def active(width: int) -> F.Column:
        merged = F.hll_union_agg("devices").over(by_day.rangeBetween(1 - width, Window.currentRow))
        return F.hll_sketch_estimate(merged).cast("double")

    counted = rows.select("day", "home", "block", active(short).alias(f"devices_{short}d"),
                          active(long).alias(f"devices_{long}d"))
    return counted.where(F.col("home") == F.col("block")).drop("home", "block")
