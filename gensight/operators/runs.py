"""Run durations: hours per finished engine run, from stop messages.

A stop message carries both the begin (``g01opetb``) and the end (``g01opete``)
instant; a start message has end ``0``. Instants are epoch milliseconds and are
computed as whole numbers: the old arithmetic through 32-bit floats had a step of
131,072 ms at current dates, and is kept only as ``float32=True``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.functions.values import decimal_value, first_reading
from gensight.operators.readings import both_sensors, run_pairs
from gensight.schemas import RUN_BEGIN, RUN_END

# The scheduled job looks back 2,000 s from its clock (it runs every 1,800 s).
DEFAULT_LOOKBACK_MS = 2_000_000
MS_PER_HOUR = 3_600_000.0

RUN_COLUMNS = ["id", "duration", "sessionid", "rpi", "time"]


def recent(messages: DataFrame, as_of_ms: int | None, lookback_ms: int | None) -> DataFrame:
    """Messages with ``time > as_of_ms - lookback_ms`` (strict, no upper bound).

    ``lookback_ms=None`` keeps all history, null times included. The bound is a
    literal on the bare column, so it reaches the Parquet scan as a pushed filter.
    """
    if lookback_ms is None:
        return messages
    if as_of_ms is None:
        raise ValueError("as_of_ms is required with a look-back")
    return messages.where(F.col("time") > F.lit(int(as_of_ms) - int(lookback_ms)))


def finished_runs(messages: DataFrame) -> DataFrame:
    """Stop messages with begin/end in ms and ``active_ms = te - tb``."""
    pairs = run_pairs(messages)
    closed = pairs.where(F.col(RUN_END).isNotNull() & (F.col(RUN_END) != 0))
    return closed.withColumn("active_ms", F.col(RUN_END) - F.col(RUN_BEGIN)).withColumn(
        "duration", F.col("active_ms") / F.lit(MS_PER_HOUR))


def run_durations(messages: DataFrame, as_of_ms: int | None = None,
                  lookback_ms: int | None = DEFAULT_LOOKBACK_MS) -> DataFrame:
    """One row per finished run: ``(id, duration, sessionid, rpi, time)``, hours.

    ``messages`` is the current message table (latest row per msgid). A null
    begin gives a null duration; an end before the begin a negative one.
    """
    return finished_runs(recent(messages, as_of_ms, lookback_ms)).select(*RUN_COLUMNS)


def run_durations_float32(messages: DataFrame, as_of_ms: int | None = None,
                          lookback_ms: int | None = None) -> DataFrame:
    """Durations as the old 32-bit float arithmetic computed them.

    Begin and end are rounded to the nearest float, their difference is rounded
    to a float again, then divided by 1000 and 3600 in double.
    """
    rows = recent(messages, as_of_ms, lookback_ms).where(both_sensors("data", RUN_BEGIN, RUN_END))
    tb = decimal_value(first_reading("data", RUN_BEGIN)).cast("float")
    te = decimal_value(first_reading("data", RUN_END)).cast("float")
    rows = rows.select(F.col("msgid").alias("id"), "sessionid", "rpi", "time",
                       tb.alias("_tb"), te.alias("_te"))
    rows = rows.where(F.col("_te").isNotNull() & (F.col("_te") != F.lit(0.0).cast("float")))
    diff = (F.col("_te") - F.col("_tb")).cast("float").cast("double")
    return rows.select(F.col("id"), (diff / F.lit(1000.0) / F.lit(3600.0)).alias("duration"),
                       "sessionid", "rpi", "time")

