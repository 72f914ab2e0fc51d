"""Primary home location for each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from idpair.functions.columns import max_struct
from idpair.functions.geo import geohash_prefix
from idpair.sources.keys import ID_KEY
from idpair.sources.tables import AREA_LEVELS, read_homes


def select_primary_homes(homes: DataFrame) -> DataFrame:
    """Select the home with the most days in each id's latest snapshot, with the id's row count."""
    primary_home = max_struct(
        "data_month", "home_total_days", "home_geohash", *AREA_LEVELS
    )
    return (
        homes.dropna(subset="ifa")
        .groupBy(*ID_KEY)
        .agg(primary_home.alias("best"), count("*").alias("candidates"))
        .select(
            "market",
            "ifa",
            "best.data_month",
            geohash_prefix("best.home_geohash").alias("home_geohash6"),
            *(f"best.{level}" for level in AREA_LEVELS),
            "candidates",
        )
    )


def home_locations_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unify home locations from all markets into one schema, keeping each id's primary home."""
    return select_primary_homes(read_homes(spark, data_dir, month=None))
