"""Dimension jobs: calendar and city tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gensight.operators import dimensions as dim
from gensight.plans.common import job_dir, keyed_write
from gensight.sources.tables import read_table


def calendar_dimension(spark: SparkSession, base: str, out: str | None = None,
                       start: str = dim.DATE_LIST_START, days: int = dim.DATE_LIST_DAYS) -> DataFrame:
    """Calendar rows for the date list, upserted into the date table on date_id."""
    out = job_dir(spark, "calendar_dimension", out)
    rows = dim.calendar(dim.date_list(spark, start, days), read_table(spark, base, "holiday_days"),
                        read_table(spark, base, "month_seasons"))
    return keyed_write(spark, out, "date", rows, ["date_id"])


def city_dimension(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """City rows with dense ids, upserted into the city table on id."""
    out = job_dir(spark, "city_dimension", out)
    rows = dim.city_dimension(read_table(spark, base, "city_features"))
    return keyed_write(spark, out, "city", rows, ["id"])
