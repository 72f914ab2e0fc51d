"""Distance between the homes of linked ids; ids of the same person should share a home."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idpair.functions.geo import is_valid_coordinate, is_unset_point
from idpair.functions.ids import is_tracked
from idpair.operators.proximity import (
    OWNER_COLUMNS,
    POINT_COLUMNS,
    compute_min_distances,
)
from idpair.sources.keys import LINK_KEY
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_homes, read_table


def select_tracked_links(pairs: DataFrame) -> DataFrame:
    """Select the market and ids of pairs in which both ids are tracked."""
    return pairs.filter(is_tracked("old_ifa") & is_tracked("new_ifa")).select(*LINK_KEY)


def compute_home_distances(links: DataFrame, homes: DataFrame) -> DataFrame:
    """Compute the minimum ``distance_km`` between each distinct link's homes; null if unknown."""
    coordinates = (col(f"home_{name}").alias(name) for name in POINT_COLUMNS)
    points = homes.select(col("ifa").alias("owner"), "market", *coordinates).filter(
        is_tracked("owner")
        & is_valid_coordinate(*POINT_COLUMNS)
        & ~is_unset_point(*POINT_COLUMNS)
    )
    distances = compute_min_distances(
        links.select(*LINK_KEY).toDF(*OWNER_COLUMNS, "market"), points, ["market"]
    )
    return distances.select("market", *OWNER_COLUMNS, "distance_km").withColumnsRenamed(
        dict(zip(OWNER_COLUMNS, ["old_ifa", "new_ifa"]))
    )


def link_home_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distance between the homes of linked ids to validate the links."""
    links = select_tracked_links(read_table(spark, data_dir, PAIRS))
    return compute_home_distances(links, read_homes(spark, data_dir))
