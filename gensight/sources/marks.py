"""Export marks: the greatest exported value, kept as an append-only log.

An incremental export publishes rows with ``time > mark`` and then records the
greatest exported time as the new mark. Consecutive exports therefore never
repeat a row. Note the limit of a time mark: a row that lands later with a
time at or below the mark is not exported; use a write-order column as the
mark where one exists.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensight import settings


class MarkLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> int | None:
        if not settings.path_exists(self.spark, self.path):
            return None
        row = self.spark.read.parquet(self.path).agg(F.max_by("mark", "seq").alias("m")).collect()
        return row[0]["m"] if row else None

    def advance(self, mark: int | None) -> None:
        if mark is None:
            return
        seq = int(time.time() * 1_000_000)
        (self.spark.createDataFrame([(seq, int(mark))], "seq bigint, mark bigint")
         .coalesce(1).write.mode("append").parquet(self.path))


def rows_after(rows: DataFrame, mark: int | None, time_col: str = "time") -> DataFrame:
    """Rows newer than the mark (all rows when there is no mark yet)."""
    if mark is None:
        return rows.where(F.col(time_col).isNotNull())
    return rows.where(F.col(time_col) > F.lit(mark))


def new_mark(exported: DataFrame, old: int | None, time_col: str = "time") -> int | None:
    """Greatest exported time; unchanged when nothing was exported."""
    m = exported.agg(F.max(time_col).alias("m")).collect()[0]["m"]
    return old if m is None else int(m)
