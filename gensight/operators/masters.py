"""Master records (generator sets and owners): current rows, merges, history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensight.operators.latest import content_hash, latest_by_key, latest_by_time, smallest
from gensight.operators.sequences import with_neighbour
from gensight.sources.feed import decode, record_order, split_good_bad
from gensight.schemas import GENSET, OWNER

VERSIONED = ["userid", "city", "size", "type", "insatll"]
# Genset records of one time are told apart by their owner, so all jobs name the same one.
OWNED = ("userid",)


def latest_gensets(gensets: DataFrame) -> DataFrame:
    return latest_by_time(gensets, "msgid", OWNED).select(*GENSET.fieldNames())


def latest_owners(owners: DataFrame) -> DataFrame:
    return latest_by_time(owners, "msgid").select(*OWNER.fieldNames())


def device_owners(gensets: DataFrame) -> DataFrame:
    """``(rpi, userid, city, type, size)`` per device from its current genset record."""
    cur = latest_gensets(gensets)
    return cur.select(F.col("msgid").alias("rpi"), "userid", "city", "type", "size")


def feed_master_records(feed_text: DataFrame, topic: str, schema) -> DataFrame:
    """Good master records of one feed topic, parsed against ``schema``.

    A field missing or of the wrong type (or an integer out of range) is null.
    Broker order columns are kept for the merge.
    """
    recs, _ = split_good_bad(feed_text.where(F.col("topic") == topic))
    parsed = recs.select("broker_ts", "partition_id", "msg_offset",
                         decode("value_text", schema).alias("_m"))
    return parsed.select(*[F.col(f"_m.{f.name}").alias(f.name) for f in schema.fields],
                         "broker_ts", "partition_id", "msg_offset")


def merge_masters(table: DataFrame, feed_records: DataFrame, columns: list[str]) -> DataFrame:
    """Union of table and feed records; per msgid the greatest time wins (null lowest),
    a feed record beats a table record on equal time, and among feed records the
    later broker record wins."""
    t = (table.select(*columns)
         .withColumn("_src", F.lit(0))
         .withColumn("broker_ts", F.lit(None).cast("timestamp"))
         .withColumn("partition_id", F.lit(None).cast("int"))
         .withColumn("msg_offset", F.lit(None).cast("bigint")))
    f = feed_records.select(*columns, "broker_ts", "partition_id", "msg_offset").withColumn("_src", F.lit(1))
    both = t.unionByName(f)
    rank = [c.desc_nulls_last() for c in (F.col("time"), F.col("_src"), *record_order())]
    rank += smallest(tuple(c for c in OWNED if c in columns))
    rank.append(content_hash(both, exclude=("_src", "broker_ts", "partition_id", "msg_offset")).desc())
    return latest_by_key(both, ["msgid"], rank).select(*columns)


def owner_history(gensets: DataFrame) -> DataFrame:
    """Validity intervals of each device's owner, city and specification."""
    rows = gensets.where(F.col("time").isNotNull()).select(*GENSET.fieldNames()).distinct()
    order = ["time"] + VERSIONED
    prev = with_neighbour(rows, ["msgid"], order, "time", VERSIONED, direction="previous", name="_p")
    same = None
    for c in VERSIONED:
        e = F.col(c).eqNullSafe(F.col(f"_p.{c}"))
        same = e if same is None else same & e
    versions = prev.where(F.col("_p").isNull() | ~same).drop("_p")
    nxt = with_neighbour(versions, ["msgid"], order, "time", ["time"], direction="next", name="_n")
    return nxt.select("msgid", F.col("time").alias("valid_from"), F.col("_n.time").alias("valid_to"),
                      *VERSIONED)


def clean_name(c: F.Column) -> F.Column:
    """Trimmed, with inner runs of white space reduced to one space; case and accents kept."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def owner_directory(gensets: DataFrame, owners: DataFrame, cities: DataFrame) -> DataFrame:
    """Current devices with their owner's contact details and city name."""
    dev = latest_gensets(gensets)
    own = latest_owners(owners).select(
        F.col("msgid").alias("userid"), clean_name(F.col("name")).alias("owner_name"),
        F.lower(F.regexp_replace(F.col("mail"), r"^\s+|\s+$", "")).alias("owner_mail"),
        F.col("phone").alias("owner_phone"))
    city = cities.select(F.col("id").alias("_cid"), F.col("name").alias("city_name"))
    out = (dev.join(own, on="userid", how="left")
           .join(city, on=F.col("city") == F.col("_cid"), how="left"))
    return out.select(F.col("msgid").alias("rpi"), "userid", "city", "city_name",
                      "owner_name", "owner_mail", "owner_phone")
