"""Handset switch reports by home location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from idpair.functions.columns import most_frequent, coalesce_zero
from idpair.functions.geo import geohash_cell, geohash_prefix, is_valid_coordinate
from idpair.functions.ids import is_tracked
from idpair.operators.joins import lookup_join
from idpair.operators.profiles import select_owners, select_matching_owners
from idpair.operators.proximity import POINT_COLUMNS, join_within_radius
from idpair.operators.switches import NEW_VENDOR, count_switches, get_switched_ids
from idpair.sources.keys import ID_KEY, OWNER_KEY
from idpair.sources.schemas import CELLS, PAIRS
from idpair.sources.tables import AREA_LEVELS, read_homes, read_table, read_tables

ZOOM_LEVELS = (4, 5, 6)


def compute_region_rates(pairs: DataFrame, homes: DataFrame) -> DataFrame:
    """Count resident and switched ids per market, region, district and area.

    Each id's distinct areas are collected first, so it is counted once per group at every level
    and no distinct count is needed afterwards.
    """
    residents = (
        homes.filter(is_tracked("ifa"))
        .groupBy(*ID_KEY)
        .agg(collect_set(struct(*AREA_LEVELS)).alias("areas"))
        .join(get_switched_ids(pairs, ID_KEY), ID_KEY, "left")
    )
    return (
        residents.withColumn("areas", sort_array("areas"))
        .select("market", "switched", inline(transform("areas", _with_first_new_depth)))
        .withColumn("depth", explode(sequence("new_from", lit(len(AREA_LEVELS)))))
        .groupBy("market", "depth", *map(_name_at_depth, AREA_LEVELS))
        .agg(
            F.count("*").alias("resident_ids"),
            F.count("switched").alias("switched_ids"),
        )
        .withColumn("switch_rate", col("switched_ids") / col("resident_ids"))
    )


def _with_first_new_depth(area: Column, position: Column) -> Column:
    """Add ``new_from``, the first depth at which ``area`` differs from the previous sorted area."""
    previous_area = get("areas", position - 1)
    depth = when(position == 0, 0)
    for level_depth, level in enumerate(AREA_LEVELS, start=1):
        depth = depth.when(~area[level].eqNullSafe(previous_area[level]), level_depth)
    return area.withField("new_from", depth)


def _name_at_depth(level: str) -> Column:
    return when(col("depth") > AREA_LEVELS.index(level), col(level)).alias(level)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the resident switch rate at every level of the region hierarchy."""
    return compute_region_rates(
        read_table(spark, data_dir, PAIRS), read_homes(spark, data_dir)
    )


def build_heat_map(pairs: DataFrame, homes: DataFrame) -> DataFrame:
    """Compute the switch count and top new vendor per home geohash cell at each zoom level."""
    zoom_cells = array(
        *(geohash_cell("geohash", precision) for precision in ZOOM_LEVELS)
    )
    switch_counts = count_switches(pairs, OWNER_KEY, new_vendor=NEW_VENDOR)
    cells = (
        select_matching_owners(homes, pairs, OWNER_KEY)
        .select(
            *OWNER_KEY,
            geohash_prefix("home_geohash", max(ZOOM_LEVELS)).alias("geohash"),
        )
        .select(*OWNER_KEY, explode(zoom_cells).alias("cell"))
        .dropna(subset="cell")
        .distinct()
    )
    known_vendor_switches = when(col("new_vendor").isNotNull(), col("switches"))
    return (
        lookup_join(
            cells,
            [switch_counts],
            OWNER_KEY,
            how="inner",
            keys_from=select_owners(homes),
        )
        .groupBy("market", "cell", "new_vendor")
        .agg(F.sum("switches").alias("switches"))
        .groupBy("market", "cell")
        .agg(
            length("cell").alias("cell_length"),
            F.sum("switches").alias("switches"),
            most_frequent("new_vendor", "switches").alias("top_vendor"),
            coalesce_zero(F.max(known_vendor_switches)).alias("top_switches"),
        )
    )


def geohash_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's heat map at three zoom levels."""
    return build_heat_map(
        read_table(spark, data_dir, PAIRS), read_homes(spark, data_dir)
    )


def compute_catchments(
    pairs: DataFrame, homes: DataFrame, cells: DataFrame, radius_km: float
) -> DataFrame:
    """Count resident and switched ids within ``radius_km`` of each cell's centre.

    The radius join matches each home to many cells. An id with a single home cannot appear twice
    in a cell, so it is counted directly and only ids with multiple homes need deduplication.
    """
    valid_homes = _select_valid_coordinates(
        homes.filter(is_tracked("ifa")), "home", *ID_KEY
    )
    id_flags = (
        valid_homes.groupBy(*ID_KEY)
        .agg((F.count("*") > 1).alias("several"))
        .join(get_switched_ids(pairs, ID_KEY), ID_KEY, "left")
        .filter(col("several") | col("switched"))
    )
    residents = lookup_join(valid_homes, [id_flags], ID_KEY)
    centres = _select_valid_coordinates(cells, "cell", "market", "geohash6")
    nearby_homes = join_within_radius(residents, centres, ["market"], radius_km)

    counts = {"resident_ids": F.count("*"), "switched_ids": F.count("switched")}
    per_id = nearby_homes.groupBy(
        "geohash6", when(col("several"), col("ifa")).alias("ifa")
    ).agg(*(count.alias(name) for name, count in counts.items()))
    per_cell = per_id.groupBy("geohash6").agg(*(_count_ids(name) for name in counts))
    return (
        cells.select("geohash6", "market")
        .join(per_cell, "geohash6", "left")
        .fillna(0)
        .withColumn("switch_rate", try_divide("switched_ids", "resident_ids"))
    )


def _select_valid_coordinates(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
    coordinates = (col(f"{prefix}_{name}").alias(name) for name in POINT_COLUMNS)
    return df.select(*columns, *coordinates).filter(is_valid_coordinate(*POINT_COLUMNS))


def _count_ids(count_col: str) -> Column:
    """Count ids from home counts: one per home if ``ifa`` is null, else at most one per ``ifa``."""
    id_count = when(col("ifa").isNull(), col(count_col)).otherwise(
        least(count_col, lit(1))
    )
    return F.sum(id_count).alias(count_col)


def cell_catchment(
    spark: SparkSession, data_dir: str, radius_km: float = 2.0
) -> DataFrame:
    """Count the residents in each map cell's catchment area and how many switched handset."""
    pairs, cells = read_tables(spark, data_dir, PAIRS, CELLS)
    return compute_catchments(pairs, read_homes(spark, data_dir), cells, radius_km)
