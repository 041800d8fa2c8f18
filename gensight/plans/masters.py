"""Master-record jobs: current gensets and owners, owner history, directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gensight.operators import dimensions, masters
from gensight.plans.common import materialize
from gensight.sources.tables import read_table


def latest_gensets(spark: SparkSession, base: str) -> DataFrame:
    """Current record per generator set (latest record time wins)."""
    return masters.latest_gensets(read_table(spark, base, "gensets"))


def latest_owners(spark: SparkSession, base: str) -> DataFrame:
    """Current record per owner (latest record time wins)."""
    return masters.latest_owners(read_table(spark, base, "owners"))


def device_owner_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity history of each genset's owner, city and specification."""
    return masters.owner_history(materialize(read_table(spark, base, "gensets")))


def owner_directory(spark: SparkSession, base: str) -> DataFrame:
    """Current gensets with owner contact details and city name."""
    cities = dimensions.city_dimension(read_table(spark, base, "city_features"))
    return masters.owner_directory(read_table(spark, base, "gensets"),
                                   read_table(spark, base, "owners"), cities)
