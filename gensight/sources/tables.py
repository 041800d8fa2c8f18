"""Reading the landed tables.

A dataset folder holds one Parquet table per name (``<base>/<name>.parquet``),
either a single file or a folder of part files. Readers only declare the scan;
Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gensight import settings

TABLES = (
    "telemetry", "device_feed", "gensets", "owners", "legacy_feed", "city_features",
    "sensor_limits", "holiday_days", "month_seasons",
)


class PinnedTables:
    """The tables of a dataset folder as they are now.

    Each is listed once, so every job that is given this in place of the folder reads the
    same files, also while new ones land.
    """

    def __init__(self, spark: SparkSession, base: str, names: tuple[str, ...]):
        self.tables = {name: read_table(spark, base, name) for name in names}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str | PinnedTables, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Scan one table of a dataset folder (any Spark source via ``fmt``)."""
    if isinstance(base, PinnedTables):
        return base.tables[name]
    reader = spark.read.format(fmt)
    if options:
        reader = reader.options(**options)
    return reader.load(table_path(base, name))


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    """The raw broker feed, with ``broker_ts`` as a session timestamp."""
    df = read_table(spark, base, "device_feed")
    if isinstance(df.schema["broker_ts"].dataType, T.TimestampNTZType):
        df = df.withColumn("broker_ts", F.col("broker_ts").cast("timestamp"))
    return df


def read_stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a file stream.

    A table folder streams its part files as they land. A single-file table is
    streamed from its parent folder with a file-name filter.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if settings.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base.rstrip("/"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Line-delimited JSON (one record per line), e.g. exported region features.

    Give ``schema`` in production: inference reads the whole input once more.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_topic(spark: SparkSession, brokers: str, topic: str, fail_on_data_loss: bool = True,
               starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """A broker topic as a stream of ``(key, value, topic, partition, offset, timestamp)``.

    Needs Spark's Kafka connector on the classpath. ``fail_on_data_loss=False``
    tolerates offsets that were aged out of the topic (the status stream's
    setting). The columns are renamed to the landed feed's, so the same
    operators apply to both.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if options:
        reader = reader.options(**options)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("partition_id"), F.col("offset").alias("msg_offset"),
                      "key", "value", F.col("timestamp").alias("broker_ts"))
