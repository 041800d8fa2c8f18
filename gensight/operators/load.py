"""How hard generator sets work: time and energy by share of the rated power.

A set that idles at a tenth of its rating wears out and wastes fuel; one that runs above it
fails. Either is the wrong size for its site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensight.functions.values import decimal_value, first_reading
from gensight.operators.sequences import with_neighbour

VOLTAGE, *CURRENTS = "g01elevab", "g01eleia", "g01eleib", "g01eleic"
USABLE = "power is not null and rpi is not null and sessionid is not null and time is not null"
# A message stands for the time up to the next one of its run, but for no more than this.
LONGEST_MS = 60_000
BUCKET_MS = 3_600_000
BAND = 10
TOP_BAND = 200


def apparent_power(data: str) -> Column:
    """Three-phase power (kVA) from a message's first readings of line voltage and phase currents.

    Null if one of the four is missing, not a number or negative.
    """
    volts, *amps = [decimal_value(first_reading(data, sensor)) for sensor in (VOLTAGE, *CURRENTS)]
    usable = (volts >= 0) & (amps[0] >= 0) & (amps[1] >= 0) & (amps[2] >= 0)
    return F.when(usable, F.sqrt(F.lit(3.0)) * volts * ((amps[0] + amps[1] + amps[2]) / 3) / 1000)


def load_profile(messages: DataFrame, gensets: DataFrame) -> DataFrame:
    """``(rpi, band, rated_kva, hours, energy_kvah)`` per device and band of load with running time.

    ``messages`` has ``(msgid, rpi, sessionid, time, power)`` without nulls. ``band`` is the load
    in percent of the rated power, rounded down to tens, at most 200; null without a rating.
    """
    rows = with_neighbour(messages, ["rpi", "sessionid"], ["time", "msgid"], "time", ["time"], "next", BUCKET_MS, "next")
    # the last message of a run stands for no time
    hours = F.when(F.col("next").isNotNull(), F.least(F.col("next.time") - F.col("time"), F.lit(LONGEST_MS)) / F.lit(3_600_000.0))
    rated = gensets.groupBy(F.col("msgid").alias("rpi")).agg(F.max(F.struct("time", "size"))["size"].alias("rated_kva"))
    share = F.when(F.col("rated_kva") > 0, 100 * F.col("power") / F.col("rated_kva"))
    band = F.least(F.floor(share / BAND) * BAND, F.lit(TOP_BAND)).cast("int")
    return (rows.select("rpi", "power", hours.alias("hours")).where("hours > 0").join(rated, "rpi", "left")
            .groupBy("rpi", F.when(F.col("rated_kva") > 0, band).alias("band"), "rated_kva")
            .agg(F.sum("hours").alias("hours"), F.sum(F.col("power") * F.col("hours")).alias("energy_kvah"))
            .select("rpi", "band", "rated_kva", "hours", "energy_kvah"))
