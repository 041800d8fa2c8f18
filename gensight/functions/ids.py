"""Identifiers: parsing message and run ids, deterministic row ids, UTC buckets.

Message ids are ``<rpi>-<ms>-<type>`` and run ids ``<rpi>-<begin ms>-r``. Device
ids may themselves contain ``-``, so ids are parsed from the right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def embedded_number(ident: Column | str) -> Column:
    """The text between the last two ``-`` read as a whole number.

    Null when that text is not all digits (or when there are fewer than two ``-``).
    """
    part = F.regexp_extract(_c(ident), r"-([^-]*)-[^-]*$", 1)
    return F.when(part.rlike(r"^[0-9]+$"), part.try_cast("bigint"))


def text_before_last_two(ident: Column | str) -> Column:
    """The text before the last two ``-`` (the device id inside a run id)."""
    c = _c(ident)
    return F.when(c.rlike(r"-[^-]*-[^-]*$"), F.regexp_extract(c, r"^(.*)-[^-]*-[^-]*$", 1))


def stable_id(*parts: Column | str) -> Column:
    """Deterministic text id from its parts, so a retried write upserts the same row.

    The parts are rendered as a JSON array of strings (nulls kept apart from the
    text "null"), then hashed.
    """
    arr = F.array(*[_c(p).cast("string") for p in parts])
    return F.sha2(F.to_json(arr), 256)


def epoch_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant, independent of session time zone."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(MS_PER_DAY)).cast("int"))


def hour_floor_ts(ts: Column | str) -> Column:
    """A timestamp truncated to the UTC hour, independent of session time zone."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(3_600_000_000)))
