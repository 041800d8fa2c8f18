"""Global ranking without a single-partition window.

``rank() over (order by x desc)`` has no partition key, so Spark runs it in one
task. Here the rank of a value is ``1 + number of rows with a larger value``,
computed from the distinct values and their counts: the values are split into
range buckets by approximate quantiles, each bucket gets the count of all
larger buckets (a tiny window over bucket totals), and a per-bucket running sum
finishes the count. Rows get their rank by a join on the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKETS = 64


def rank_desc(df: DataFrame, value: str, name: str = "rank", buckets: int = RANK_BUCKETS) -> DataFrame:
    """Adds ``name`` = 1 + number of rows of ``df`` whose ``value`` is larger.

    Equal values share a rank (SQL ``rank``). Null values rank after all others.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.where(F.col(value).isNotNull()).approxQuantile(value, probs, 0.001)
    cuts = sorted(set(float(c) for c in cuts))
    arr = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<double>")
    # bucket 0 holds the largest values
    bucket = F.when(F.col(value).isNull(), F.lit(len(cuts) + 1)).otherwise(
        F.size(F.filter(arr, lambda c: c < F.col(value).cast("double"))) * F.lit(-1) + F.lit(len(cuts)))
    counts = counts.withColumn("_bk", bucket)
    totals = counts.groupBy("_bk").agg(F.sum("_n").alias("_bn"))
    wt = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_bn").over(wt), F.lit(0)))
    wi = (Window.partitionBy("_bk").orderBy(F.col(value).desc_nulls_last())
          .rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.withColumn("_within", F.coalesce(F.sum("_n").over(wi), F.lit(0)))
    ranked = counts.join(F.broadcast(totals.select("_bk", "_before")), "_bk").select(
        value, (F.lit(1) + F.col("_before") + F.col("_within")).cast("bigint").alias(name))
    return df.join(ranked, on=df[value].eqNullSafe(ranked[value]), how="left").drop(ranked[value])
