"""Households exploded to one row per member id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from idpair.functions.geo import geohash_prefix
from idpair.operators.joins import lookup_join
from idpair.sources.schemas import CELLS, HOUSEHOLDS
from idpair.sources.tables import read_table, read_tables

AREA_COLUMNS = ("cell_region", "cell_district", "area_type")


def explode_members(households: DataFrame) -> DataFrame:
    """Explode ``household_members`` into an ``ifa`` column, keeping null and duplicate entries."""
    return households.withColumn("ifa", explode("household_members")).drop(
        "household_members"
    )


def explode_members_with_areas(households: DataFrame, cells: DataFrame) -> DataFrame:
    """Return member rows with the area columns of their home cell, null for unmatched cells.

    The lookup join runs before the explode, so each household is joined only once.
    """
    area_lookup = cells.select(
        "market", col("geohash6").alias("home_geohash6"), "geohash6", *AREA_COLUMNS
    )
    keyed_households = households.withColumn(
        "home_geohash6", geohash_prefix("home_geohash")
    )
    return explode_members(
        lookup_join(keyed_households, [area_lookup], ["home_geohash6", "market"])
    ).select(
        "market",
        "household_id",
        "household_size",
        "ifa",
        "home_geohash6",
        col("geohash6").isNotNull().alias("in_lookup"),
        *AREA_COLUMNS,
    )


def household_member_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode households to one row per member id, ready to join to pairs."""
    members = explode_members(read_table(spark, data_dir, HOUSEHOLDS))
    return members.select(
        "market", "household_id", "home_geohash", "household_size", "ifa"
    )


def household_area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each household member with the region, district and area type of their home."""
    return explode_members_with_areas(*read_tables(spark, data_dir, HOUSEHOLDS, CELLS))
