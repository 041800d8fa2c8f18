"""Latest row per key: the keyed-table rule "the last write of a key wins".

Both helpers plan as ``row_number() = 1`` over a window per key, which Spark
turns into a ``WindowGroupLimit`` before the shuffle as well as after it: each
task keeps only its best row per key before exchanging. A message redelivered
many times (a group of copies that may hold a large share of all rows) is
therefore reduced to one row per task before it reaches a reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order`` (give descending columns for "latest")."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_by_rank(df: DataFrame, key: list[str], rank: list[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``rank`` (compared left to
    right, nulls lowest). Give a content hash as the last rank column to make
    the choice among differing tied rows the same on every run."""
    return latest_by_key(df, key, [c.desc_nulls_last() for c in rank])


def content_hash(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    """A deterministic tie-breaker over a row's content, so equal-rank rows resolve
    the same way on every run and every task retry."""
    return F.xxhash64(*[F.col(c) for c in df.columns if c not in exclude])


def latest_telemetry(telemetry: DataFrame) -> DataFrame:
    """Current content of the landed message table: per msgid, greatest landed_ms
    (ties between differing writes resolved by a content hash, the same on every run)."""
    return latest_by_rank(telemetry, ["msgid"], [F.col("landed_ms"), content_hash(telemetry)])


def latest_by_time(records: DataFrame, key: str = "msgid", first: tuple[str, ...] = ()) -> DataFrame:
    """Current master record per key: greatest ``time`` wins (null time lowest); exact
    repeats collapse. Of differing records with one time, the smallest non-null values in
    ``first`` decide."""
    return latest_by_key(records, [key], [F.col("time").desc_nulls_last(), *smallest(first),
                                          content_hash(records).desc()])


def smallest(columns: tuple[str, ...]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]
