"""Slow rises of water temperature, found before a limit trips.

A warm engine is not a fault, and a set that always runs warm is not one either. What tells is
a run that stays above what the same set usually shows as long after its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.functions.ids import embedded_number
from gensight.operators.sequences import running_excess

MINUTE_MS = 60_000
# A device's readings are split by hours, so that none is followed in one task from end to end.
BUCKET_MS = 3_600_000
# Degrees above the usual value that count as noise.
ALLOWANCE = 1.0


def run_temperatures(readings: DataFrame) -> DataFrame:
    """Usable temperature readings with ``minute``, the minutes since their run began.

    Left out are readings without a number, device, time or readable run id, and those from
    before their run.
    """
    begin = embedded_number("sessionid")
    usable = F.col("value").isNotNull() & F.col("rpi").isNotNull() & (begin <= F.col("time"))
    return readings.where(usable).select("rpi", "sessionid", "time", "msgid", "pos", "value",
                                         F.floor((F.col("time") - begin) / F.lit(MINUTE_MS)).alias("minute"))


def temperature_drift(temperatures: DataFrame, allowance: float = ALLOWANCE) -> DataFrame:
    """Per run: ``readings``, ``last_time``, ``drift`` after its last reading and its ``peak``.

    The usual value of a reading is the mean over all runs of the device in the same minute of
    a run. Drift adds up what readings lie above it, less ``allowance`` each, never falls below
    0, and goes on from run to run. ``temperatures`` (see ``run_temperatures``) is read twice.
    """
    usual = temperatures.groupBy("rpi", "minute").agg(F.avg("value").alias("usual"))
    rows = temperatures.join(usual, ["rpi", "minute"])
    order = ["time", "msgid", "pos"]
    rows = running_excess(rows, ["rpi"], order, "time", F.col("value") - F.col("usual") - F.lit(allowance),
                          BUCKET_MS, "drift")
    return rows.groupBy("rpi", "sessionid").agg(
        F.count("*").alias("readings"), F.max("time").alias("last_time"),
        F.max_by("drift", F.struct(*order)).alias("drift"), F.max("drift").alias("peak"))
