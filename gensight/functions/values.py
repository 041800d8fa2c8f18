"""Reading values: sensor values travel as text and are read as numbers here."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. Anything else (NaN, Infinity, "1,5", "1.5d",
# hex) is not a reading value, although Spark's own cast accepts some of them.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_value(text: Column | str) -> Column:
    """``text`` trimmed of spaces and read as a double; null when not a number, or too
    large for a double."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_number(value: Column) -> Column:
    """A double rounded toward zero to a bigint; null when out of range."""
    return value.try_cast("bigint")


def first_reading(data: Column | str, sensor: str) -> Column:
    """Text of the first reading with id ``sensor`` in ``data``; null if absent."""
    arr = F.col(data) if isinstance(data, str) else data
    return F.get(F.filter(arr, lambda r: r["id"] == F.lit(sensor)), 0)["v"]
