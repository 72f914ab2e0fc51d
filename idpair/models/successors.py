"""Record linkage that finds an owner's most likely next id without relying on a reported pair.

A successor id shares a home location with the old id, first appears in the traffic around the
handset switch, and has the same gender, age and carrier. The weights of these match features are
learned from reported links.

Neighbours are never compared exhaustively. Ids with the same location and profile are
indistinguishable at that location, so one represents them all. An old id is thus compared with at
most one candidate per location and profile, even at a default coordinate shared by a large part of
the market.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from idpair.functions.columns import coalesce_zero
from idpair.functions.geo import geohash_to_grid_cell, point_to_grid_cell
from idpair.functions.ids import is_tracked
from idpair.functions.months import month_index
from idpair.identity.home_distance import select_tracked_links
from idpair.models.features import (
    get_latest_carrier_sets,
    build_id_features,
    is_held_out,
)
from idpair.models.learners import classify
from idpair.models.neighbours import MATCH_FEATURES, Neighbourhoods
from idpair.sources.keys import ID_KEY, LINK_KEY, OWNER_KEY
from idpair.sources.schemas import HOUSEHOLDS, PAIRS, TELCO
from idpair.sources.tables import read_homes, read_tables, union_by_name
from idpair.storage.workspace import materialize

# Three grids of roughly 230-metre blocks, successively offset by GRID_SHIFT cells east and north.
# Two homes within one offset of each other, about 75 metres, share a block on at least one grid.
NUM_GRIDS = 3
GRID_SHIFT = {"east": 2, "north": 4}


def match_successors(
    pairs_df: DataFrame,
    telco_df: DataFrame,
    homes_df: DataFrame,
    households_df: DataFrame,
) -> DataFrame:
    """Return each tracked old id's most likely successor as ``matched_ifa``, with a ``hit`` flag.

    ``successors`` counts the other tracked ids that its pairs link to. The links of a ``held_out``
    id are used only for evaluation. An id that shares no location with another has no match, and
    ties are broken by taking the greatest id.
    """
    owners_df = materialize(
        pairs_df.filter(is_tracked("old_ifa"))
        .groupBy(*OWNER_KEY)
        .agg(month_index(F.min("data_month")).alias("switch_month"))
    )
    links_df = materialize(
        select_tracked_links(pairs_df)
        .filter(col("old_ifa") != col("new_ifa"))
        .distinct()
    )
    locations_df = get_id_locations(homes_df, households_df)
    profiles_df = materialize(_build_id_profiles(telco_df))
    matches_df = find_candidates(
        owners_df,
        locations_df,
        profiles_df,
        taught=links_df.filter(~is_held_out("old_ifa")),
    )
    labels_df = links_df.select(*LINK_KEY, lit(1).alias("label"))
    return (
        owners_df.join(matches_df.join(labels_df, LINK_KEY, "left"), OWNER_KEY, "left")
        .join(links_df.groupBy(*OWNER_KEY).count(), OWNER_KEY, "left")
        .select(
            "market",
            "old_ifa",
            is_held_out("old_ifa").alias("held_out"),
            coalesce_zero("count").alias("successors"),
            col("new_ifa").alias("matched_ifa"),
            isnotnull("label").alias("hit"),
        )
    )


def get_id_locations(homes_df: DataFrame, households_df: DataFrame) -> DataFrame:
    """Return each tracked id's households, grid cells and blocks as a ``kind`` and ``place`` key.

    Both a home's geohash and its coordinates are used, since either may be wrong. The result may
    contain duplicate locations for an id.
    """
    members_df = households_df.withColumn("ifa", explode("household_members"))
    geohash_cell = geohash_to_grid_cell("home_geohash")
    coordinate_cell = point_to_grid_cell("home_latitude", "home_longitude")
    cells_df = union_by_name(
        df.filter(is_tracked("ifa")).select(
            *ID_KEY, explode(array_distinct(cells)).alias("plot")
        )
        for df, cells in (
            (homes_df, array(geohash_cell, coordinate_cell)),
            (members_df, array(geohash_cell)),
        )
    ).dropna(subset="plot")
    grid_keys_df = cells_df.select(*ID_KEY, inline(_plot_and_block_keys(col("plot"))))
    household_keys_df = members_df.filter(
        is_tracked("ifa") & isnotnull("household_id")
    ).select(*ID_KEY, inline(array(_location_key("household", col("household_id")))))
    return union_by_name([grid_keys_df, household_keys_df])


def find_candidates(
    owners_df: DataFrame,
    locations_df: DataFrame,
    profiles_df: DataFrame,
    taught: DataFrame | None = None,
) -> DataFrame:
    """Return each owner's candidates as ``new_ifa``, with their ``MATCH_FEATURES``.

    If ``taught`` provides deduplicated training links, a classifier is fitted on all candidates of
    those links' owners, and only the most likely candidate per owner is returned.
    """
    neighbourhoods = Neighbourhoods.of(owners_df, locations_df, profiles_df)
    if taught is None:
        return neighbourhoods.candidates()
    patterns_df = materialize(neighbourhoods.count_signs(taught))
    label_counts = posexplode(array("unlinked", "linked")).alias("label", "examples")
    train_df = patterns_df.select(*MATCH_FEATURES, label_counts).filter(
        col("examples") > 0
    )
    scored_df = classify(
        train_df, patterns_df, MATCH_FEATURES, classes=2, copies="examples"
    )
    return neighbourhoods.candidates(scored_df.withColumn("chance", col("chances")[1]))


def _build_id_profiles(telco_df: DataFrame) -> DataFrame:
    first_months_df = telco_df.groupBy(*ID_KEY).agg(
        month_index(F.min("data_month")).alias("first_month")
    )
    demographics_df = build_id_features(telco_df).select(*ID_KEY, "gender", "age")
    return first_months_df.join(demographics_df, ID_KEY).join(
        get_latest_carrier_sets(telco_df), ID_KEY, "left"
    )


def _plot_and_block_keys(cell: Column) -> Column:
    def build_block_key(grid_index: int) -> Column:
        block_coords = (
            floor((cell[axis] + grid_index * shift) / (NUM_GRIDS * shift))
            for axis, shift in GRID_SHIFT.items()
        )
        return _location_key(f"block {grid_index}", *block_coords)

    return array(_location_key("plot", cell), *map(build_block_key, range(NUM_GRIDS)))


def _location_key(kind: str, *key_parts: Column) -> Column:
    return struct(
        lit(kind).alias("kind"), xxhash64(lit(kind), *key_parts).alias("place")
    )


def successor_id_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each old id's most likely successor, to recover links missing because of opt-outs."""
    pairs_df, telco_df, households_df = read_tables(
        spark, data_dir, PAIRS, TELCO, HOUSEHOLDS
    )
    return match_successors(
        pairs_df, telco_df, read_homes(spark, data_dir, month=None), households_df
    )
