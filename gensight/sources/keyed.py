"""Keyed tables on plain files: upsert by appending, resolve on read.

Every insert into a keyed table is an upsert: the last write of a key wins. On
Parquet without a table format this is merge-on-read: each upsert appends one
batch folder ``seq=<n>``; readers keep, per key, the row that is latest by the
table's order columns, then by batch. Appending never rewrites earlier batches,
a retried batch only adds identical rows, and a tombstone row (``_deleted``)
removes a key. ``compact_in_place`` appends the resolved content as a new
*base* batch and records it in the ``_bases`` log once written; readers then
prune to the batches from the latest base on, so read cost stays bounded for
tables that a stream upserts every few seconds. Nothing is deleted. The
module-level ``compact`` rewrites rows into a new version folder and switches
readers by appending to a pointer log, only after the write completed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gensight import settings
from gensight.operators.latest import content_hash, latest_by_rank

SEQ = "seq"
DELETED = "_deleted"
# Stream increments between in-place compactions of a keyed table.
COMPACT_EVERY = 50


class KeyedTable:
    """A table with a primary key, stored as appended batches under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str],
                 schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.schema = schema

    def _batches(self) -> list[int]:
        out = []
        for name in settings.list_names(self.spark, self.path):
            if name.startswith(f"{SEQ}="):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def next_seq(self) -> int:
        batches = self._batches()
        return (batches[-1] + 1) if batches else 0

    def upsert(self, rows: DataFrame, seq: int | None = None, deleted: str | None = None) -> int:
        """Append ``rows`` as one batch; the boolean column ``deleted`` marks tombstones."""
        n = self.next_seq() if seq is None else seq
        if deleted:
            rows = rows.withColumnRenamed(deleted, DELETED)
        else:
            rows = rows.withColumn(DELETED, F.lit(False))
        rows.write.mode("append").parquet(f"{self.path}/{SEQ}={n:012d}")
        return n

    def batch(self, seq: int) -> DataFrame:
        """The rows that batch ``seq`` wrote."""
        return self.spark.read.parquet(f"{self.path}/{SEQ}={seq:012d}").where(~F.col(DELETED)).drop(DELETED)

    def upsert_increment(self, rows: DataFrame, epoch: int, deleted: str | None = None,
                         compact_every: int | None = COMPACT_EVERY) -> None:
        """Upsert one stream increment and compact every ``compact_every`` epochs.

        Epoch ``e`` is batch ``2e`` and its compaction base batch ``2e + 1``, so a
        base never shares a batch with an increment, and a replayed epoch only
        adds identical rows to the same two batches.
        """
        self.upsert(rows, seq=2 * epoch, deleted=deleted)
        if compact_every and epoch > 0 and epoch % compact_every == 0:
            self.compact_in_place(seq=2 * epoch + 1)

    def _bases_path(self) -> str:
        return f"{self.path}/_bases"

    def latest_base(self) -> int | None:
        """Batch number of the latest compacted base (None before the first)."""
        if not settings.path_exists(self.spark, self._bases_path()):
            return None
        row = self.spark.read.parquet(self._bases_path()).agg(F.max("seq").alias("m")).collect()[0]
        return row["m"]

    def compact_in_place(self, seq: int | None = None) -> int:
        """Append the current content as a base batch and point readers at it."""
        current = self.read()
        n = self.upsert(current, seq=seq)
        (self.spark.createDataFrame([(n,)], "seq bigint").coalesce(1)
         .write.mode("append").parquet(self._bases_path()))
        return n

    def compact(self, target: str) -> "KeyedTable":
        """Write the current content (tombstones applied) as batch 0 of a new table at
        ``target`` and return it; the table being read is left as it is."""
        out = KeyedTable(self.spark, target, self.key, self.order, self.schema)
        if settings.path_exists(self.spark, out.path):
            raise ValueError(f"{target} exists; compaction always writes a new folder")
        out.upsert(self.read(), seq=0)
        return out

    def raw(self) -> DataFrame:
        """Unresolved rows of the batches from the latest base on (with ``seq``)."""
        raw = self.spark.read.parquet(self.path)
        base = self.latest_base()
        return raw if base is None else raw.where(F.col(SEQ) >= F.lit(base))

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Current rows of the given keys only: the raw batches are semi-joined to
        ``keys`` before resolving, which is exact because resolution is per key."""
        if not self._batches():
            return self.read()
        raw = self.raw().join(keys.select(*self.key).distinct(), self.key, "left_semi")
        rank = [F.col(c) for c in self.order] + [F.col(SEQ), content_hash(raw)]
        current = latest_by_rank(raw, self.key, rank)
        return current.where(~F.col(DELETED)).drop(DELETED, SEQ)

    def read(self) -> DataFrame:
        """The current content: one row per key, tombstoned keys removed."""
        if not self._batches():
            if self.schema is None:
                raise ValueError(f"keyed table {self.path} is empty and has no schema")
            return self.spark.createDataFrame([], self.schema)
        raw = self.raw()
        rank = [F.col(c) for c in self.order] + [F.col(SEQ), content_hash(raw)]
        current = latest_by_rank(raw, self.key, rank)
        return current.where(~F.col(DELETED)).drop(DELETED, SEQ)


def compact(spark: SparkSession, rows: DataFrame, root: str) -> str:
    """Write ``rows`` as a new version folder under ``root``, then point readers at it.

    The source being read is never written over: each compaction goes to a
    fresh ``v-<time>-<id>`` folder, and the pointer log is appended only after
    the write has committed.
    """
    root = root.rstrip("/")
    version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    target = f"{root}/{version}"
    rows.write.mode("errorifexists").parquet(target)
    pointer = spark.createDataFrame([(version, target, int(time.time() * 1000))],
                                    "version string, path string, written_ms bigint")
    pointer.coalesce(1).write.mode("append").parquet(f"{root}/pointers")
    return target


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder that the latest pointer names (None before the first compaction)."""
    root = root.rstrip("/")
    if not settings.path_exists(spark, f"{root}/pointers"):
        return None
    last = (spark.read.parquet(f"{root}/pointers")
            .orderBy(F.col("version").desc()).select("path").limit(1).collect())
    return last[0]["path"] if last else None
