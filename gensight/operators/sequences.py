"""Ordered-sequence operators that survive a hot key.

"Previous row of the same device", "next status of the same device" and
"islands of readings separated by quiet spells" are window problems over a
per-key order. A plain ``Window.partitionBy(key)`` sends all rows of a key to
one task; one device may send a third of all rows. These operators split each
key's sequence into time buckets:

1. the neighbour (or running value) is computed inside each ``(key, bucket)``;
2. a small per-bucket summary (one row per key and bucket) carries the last
   (or first) row of each bucket to the next non-empty bucket;
3. rows that open a bucket take their neighbour from that summary.

The big side is shuffled once, on ``(key, bucket)``; the summary is tiny.

Buckets are minutes of event time, at every size: the bucket follows from the row
itself, so all branches of a plan agree on it, and a device's summary is bounded
by the time that it has been running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket width for splitting per-key sequences (1 minute of event time).
DEFAULT_BUCKET_MS = 60_000


def _bucketed(df: DataFrame, time_col: str, bucket_ms: int) -> DataFrame:
    return df.withColumn("_b", F.floor(F.col(time_col) / F.lit(bucket_ms)))


def with_neighbour(df: DataFrame, key: list[str], order: list[str], time_col: str,
                   carry: list[str], direction: str = "previous",
                   bucket_ms: int = DEFAULT_BUCKET_MS, name: str = "_nb",
                   keep_bucket: bool = False) -> DataFrame:
    """Adds struct column ``name`` holding ``carry`` of the previous (or next) row.

    The sequence of each ``key`` is ordered by ``order``, whose first column is
    ``time_col``. Key columns and ``time_col`` must be non-null: the join back to
    the bucket summary is a plain equi-join, so the big side keeps the
    ``(key, bucket)`` partitioning of the window and is not shuffled again. The
    struct is null for the first (or last) row.
    """
    if direction not in ("previous", "next"):
        raise ValueError(direction)
    d = _bucketed(df, time_col, bucket_ms)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    okey = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*key, "_b").orderBy(*[F.col(c) for c in order])
    step = F.lag(packed).over(w) if direction == "previous" else F.lead(packed).over(w)
    d = d.withColumn(name, step)
    if direction == "previous":
        edge = d.groupBy(*key, "_b").agg(F.max_by(packed, okey).alias("_edge"))
        wb = Window.partitionBy(*key).orderBy("_b")
        edge = edge.withColumn("_carry", F.lag("_edge").over(wb))
    else:
        edge = d.groupBy(*key, "_b").agg(F.min_by(packed, okey).alias("_edge"))
        wb = Window.partitionBy(*key).orderBy("_b")
        edge = edge.withColumn("_carry", F.lead("_edge").over(wb))
    edge = edge.select(*key, "_b", "_carry")
    joined = d.join(edge, on=key + ["_b"], how="left")
    out = joined.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_carry")
    return out if keep_bucket else out.drop("_b")


def label_islands(df: DataFrame, key: list[str], order: list[str], time_col: str,
                  is_start: Column, bucket_ms: int = DEFAULT_BUCKET_MS,
                  name: str = "_island") -> DataFrame:
    """Adds ``name``: the order key (a struct of ``order``) of the island start
    that each row belongs to, i.e. the last row at or before it with ``is_start``.

    The first row of each key must be a start. A ``_b`` bucket column left by
    ``with_neighbour(keep_bucket=True)`` is reused, so both steps share one shuffle.
    """
    d = df if "_b" in df.columns else _bucketed(df, time_col, bucket_ms)
    d = d.withColumn("_start", is_start)
    okey = F.struct(*[F.col(c) for c in order])
    mark = F.when(F.col("_start"), okey)
    w = (Window.partitionBy(*key, "_b").orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn(name, F.max(mark).over(w))
    last = d.groupBy(*key, "_b").agg(F.max(mark).alias("_last_start"))
    wb = (Window.partitionBy(*key).orderBy("_b")
          .rowsBetween(Window.unboundedPreceding, -1))
    last = last.withColumn("_carry", F.max("_last_start").over(wb)).select(*key, "_b", "_carry")
    joined = d.join(last, on=key + ["_b"], how="left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop(
        "_carry", "_b", "_start")


def next_value(df: DataFrame, key: list[str], time_col: str, value: Column, after: int = 0,
               bucket_ms: int = DEFAULT_BUCKET_MS, name: str = "_next") -> DataFrame:
    """Adds ``name``: the first non-null ``value`` among the rows of the same ``key`` that are
    at least ``after`` ms later, null if there is none.

    This looks up the next event for rows of another kind when both are in ``df``: no
    join, so no row is repeated. ``value`` must not decrease with time, and key columns
    and ``time_col`` must be non-null.
    """
    d = _bucketed(df, time_col, bucket_ms).withColumn("_v", value)
    # with the latest row first, each row adds to the minimum of the rows before it
    w = (Window.partitionBy(*key, "_b").orderBy(F.col(time_col).desc())
         .rangeBetween(Window.unboundedPreceding, -after))
    edge = d.groupBy(*key, "_b").agg(F.min("_v").alias("_edge"))
    later = Window.partitionBy(*key).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    edge = edge.select(*key, "_b", F.min("_edge").over(later).alias("_carry"))
    return (d.withColumn(name, F.min("_v").over(w)).join(edge, [*key, "_b"], "left")
            .withColumn(name, F.coalesce(name, "_carry")).drop("_b", "_v", "_carry"))


def running_excess(df: DataFrame, key: list[str], order: list[str], time_col: str, step: Column,
                   bucket_ms: int = DEFAULT_BUCKET_MS, name: str = "_excess") -> DataFrame:
    """Adds ``name``: a running sum of ``step`` in the sequence of each ``key`` that starts at 0
    and never falls below it (a one-sided cumulative-sum detector).

    With S the plain running sum, such a sum is S less the smallest S so far (at most 0). Both
    parts add up over buckets, so a bucket needs only the value that the one before it ends
    with. ``order``, ``step``, key columns and ``time_col`` must be non-null, and ``order``
    must tell all rows of a key apart.
    """
    d = _bucketed(df, time_col, bucket_ms)
    so_far = Window.partitionBy(*key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_sum", F.sum(step).over(so_far)).withColumn("_low", F.min("_sum").over(so_far))

    ends = d.groupBy(*key, "_b").agg(F.max_by("_sum", F.struct(*order)).alias("_total"), F.min("_sum").alias("_lowest"))
    before = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_base", F.coalesce(F.sum("_total").over(before), F.lit(0.0)))
    lowest = F.least(F.lit(0.0), F.min(F.col("_base") + F.col("_lowest")).over(before))
    ends = ends.select(*key, "_b", (F.col("_base") - lowest).alias("_carry"))

    return (d.join(ends, [*key, "_b"], "left")
            .withColumn(name, F.col("_sum") - F.least(-F.col("_carry"), F.col("_low")))
            .drop("_b", "_sum", "_low", "_carry"))


def totals_before(df: DataFrame, key: list[str], time_col: str, values: list[str],
                  bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Replaces each of ``values`` with its total over the rows of the same ``key`` with an earlier time.

    The difference of two such totals is what happened between two instants, however long
    that is. Key columns and ``time_col`` must be non-null; null values count as 0.
    """
    d = _bucketed(df, time_col, bucket_ms)
    earlier = Window.partitionBy(*key, "_b").orderBy(time_col).rangeBetween(Window.unboundedPreceding, -1)
    sums = d.groupBy(*key, "_b").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*key, "_b", *[F.sum(f"_{v}").over(before).alias(f"_{v}") for v in values])
    d = d.withColumns({v: F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in values}).join(sums, [*key, "_b"], "left")
    return d.withColumns({v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values}).drop("_b", *[f"_{v}" for v in values])
