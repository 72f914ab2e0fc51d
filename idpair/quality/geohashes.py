"""Validate stored geohashes against their coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, when

from idpair.functions.geo import geohash6, geohash_cell, is_unset_point
from idpair.sources.tables import read_homes


def compare_cells(homes: DataFrame) -> DataFrame:
    """Return each home's stored and computed six-character geohash with a match status."""
    coord_cols = ("home_latitude", "home_longitude")
    stored = col("stored6")
    computed = col("computed6")
    status = (
        when(computed.isNull(), "no_point")
        .when(stored.isNull(), "no_geohash")
        .when(stored == computed, "agree")
        .otherwise("differ")
    )
    return homes.select(
        "market",
        "data_month",
        "ifa",
        lower(geohash_cell("home_geohash")).alias("stored6"),
        when(~is_unset_point(*coord_cols), geohash6(*coord_cols)).alias("computed6"),
    ).withColumn("status", status)


def home_geohash_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each home's geohash, providing a computed one where it is missing or too short."""
    return compare_cells(read_homes(spark, data_dir, month=None))
