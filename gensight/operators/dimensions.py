"""Dimensions: the date list, the calendar and the city list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from gensight.operators.reports import holidays_by_day

CITY_COLUMNS = ["id", "amcahrtid", "name", "name_eng", "type", "type_eng"]

# The dimension builder lists the 100 days after 2020-04-01 (start excluded).
DATE_LIST_START = "2020-04-01"
DATE_LIST_DAYS = 100


def date_list(spark: SparkSession, start: str = DATE_LIST_START, n: int = DATE_LIST_DAYS) -> DataFrame:
    """The ``n`` calendar days after ``start`` (exclusive), ascending, as ``date``.

    Generated by Spark (``range`` plus ``date_add``), so it needs no driver loop.
    """
    first = dt.date.fromisoformat(start)
    return (spark.range(1, n + 1)
            .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
            .orderBy("date"))


def calendar(days: DataFrame, holiday_days: DataFrame, month_seasons: DataFrame) -> DataFrame:
    """Calendar rows for ``days`` (column ``date``) with ISO week, holidays and season."""
    hol = holidays_by_day(holiday_days).withColumnRenamed("day", "_hd")
    sea = month_seasons.select(F.col("month").cast("int").alias("_m"), "season")
    d = (days.join(hol, F.col("date") == F.col("_hd"), "left")
         .join(sea, F.month("date") == F.col("_m"), "left"))
    m = F.month("date")
    return d.select(
        F.unix_date("date").cast("int").alias("date_id"),
        F.date_format("date", "yyyy-MM-dd").alias("date_name"),
        F.dayofmonth("date").cast("smallint").alias("day"),
        "holiday",
        F.weekofyear("date").cast("smallint").alias("week"),
        m.cast("smallint").alias("month"),
        "season",
        F.quarter("date").cast("smallint").alias("quarter"),
        F.when(m <= 6, F.lit(1)).otherwise(F.lit(2)).cast("smallint").alias("hal_year"),
        F.year("date").cast("smallint").alias("year"))


def city_dimension(features: DataFrame) -> DataFrame:
    """City rows from region features with dense ids 0..n-1, the same on every run.

    Ids follow the ascending order of all five text columns (nulls first, code
    point order), so they do not depend on file layout or partitioning. The
    region list is a small fixed-size input, so one ordered window is fine here.
    """
    p = features.select(
        F.col("properties.id").alias("amcahrtid"), F.col("properties.name").alias("name"),
        F.col("properties.NAME_ENG").alias("name_eng"), F.col("properties.TYPE").alias("type"),
        F.col("properties.TYPE_ENG").alias("type_eng")).distinct()
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in CITY_COLUMNS[1:]])
    return p.select((F.row_number().over(w) - 1).cast("smallint").alias("id"), *CITY_COLUMNS[1:])
