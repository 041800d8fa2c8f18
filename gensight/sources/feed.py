"""Decoding broker records: payload text, JSON parsing, good/bad records.

Devices publish JSON; the broker keeps it as bytes. Decoding is lenient where
the consumer streams forward everything (a bad payload becomes a row of nulls)
and strict where records are keyed (a bad payload is quarantined or fails the
job, as ``on_error`` says).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gensight.functions.jsontext import has_string_field, is_json_object
from gensight.schemas import READING, TELEMETRY_MESSAGE

# Broker order of records.
RECORD_ORDER = ["broker_ts", "partition_id", "msg_offset"]
ON_ERROR = ("keep", "quarantine", "fail")


def with_text(feed: DataFrame) -> DataFrame:
    """Adds ``key_text`` and ``value_text``: the UTF-8 key and payload."""
    return feed.withColumn("key_text", F.col("key").cast("string")).withColumn(
        "value_text", F.col("value").cast("string"))


def decode(text_col: str, schema: T.StructType) -> F.Column:
    """Parse JSON text against ``schema``: unknown fields are ignored, names are
    case-sensitive, a number or boolean read as text keeps its literal text, and a
    field of the wrong type is null while the others stay.

    Text that is not exactly one JSON object (broken, truncated, an array, a
    scalar, trailing text) gives null, so it flattens to a row of nulls: Spark's
    parser alone would keep the fields it read before a truncation.
    """
    return F.when(is_json_object(text_col), F.from_json(F.col(text_col), schema, {"mode": "PERMISSIVE"}))


def flatten(df: DataFrame, struct_col: str, schema: T.StructType) -> DataFrame:
    """Expand a parsed struct into its columns; a null struct gives nulls."""
    return df.select(*[F.col(f"{struct_col}.{f.name}").alias(f.name) for f in schema.fields])


def good_record(text_col: str, id_field: str = "msgid") -> F.Column:
    """A JSON object whose ``id_field`` is a non-empty string."""
    return is_json_object(text_col) & has_string_field(text_col, id_field)


def split_good_bad(records: DataFrame, text_col: str = "value_text",
                   id_field: str = "msgid") -> tuple[DataFrame, DataFrame]:
    """Good and bad records (the check is evaluated once per record)."""
    flagged = records.withColumn("_good", good_record(text_col, id_field))
    return (flagged.where("_good").drop("_good"), flagged.where(~F.col("_good")).drop("_good"))


def fail_on_bad(bad: DataFrame, what: str) -> None:
    """Stop the job at the first bad record (``on_error='fail'``)."""
    first = bad.select("topic", "partition_id", "msg_offset").limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(
            f"bad {what} record at topic={r['topic']} partition={r['partition_id']} "
            f"offset={r['msg_offset']}")


def record_order(prefix: str = "") -> list[F.Column]:
    """Broker order of records: arrival time, then partition and offset."""
    return [F.col(f"{prefix}broker_ts"), F.col(f"{prefix}partition_id"), F.col(f"{prefix}msg_offset")]


def parse_messenger(recs: DataFrame) -> DataFrame:
    """Telemetry payloads as keyed rows, readings reduced to ``{id, v}`` in order."""
    p = recs.select(*RECORD_ORDER, decode("value_text", TELEMETRY_MESSAGE).alias("_m"))
    data = F.transform(F.col("_m.data"), lambda m: F.struct(m["id"].alias("id"), m["v"].alias("v")))
    return p.select(F.col("_m.msgid").alias("msgid"), F.col("_m.sessionid").alias("sessionid"),
                    F.col("_m.rpi").alias("rpi"), F.col("_m.time").alias("time"),
                    F.col("_m.type").alias("type"), data.cast(f"array<{READING.simpleString()}>").alias("data"),
                    *RECORD_ORDER).where(F.col("msgid").isNotNull())
