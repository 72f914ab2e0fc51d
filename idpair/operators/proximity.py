"""Exact radius and closest-pair searches over ``latitude`` and ``longitude`` points.

Both index points in a 3D grid of cubes, which needs no special case at the poles or the date line.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from idpair.functions.geo import EARTH_RADIUS_KM, haversine_km, to_cartesian_km
from idpair.operators.joins import lookup_join, semi_join, anti_join
from idpair.storage.workspace import materialize

POINT_COLUMNS = ("latitude", "longitude")
ENDS = ("a", "b")
OWNER_COLUMNS = [f"owner_{end}" for end in ENDS]

# Point sets, or cubes within a set, with at most this many points are compared by brute force.
FEW_POINTS = 32

# Each level divides a cube's side by four. The finest cubes are a few thousandths of a millimetre.
SPLIT_FACTOR = 4
FINEST_LEVEL = 20

# Upper bound on the floating-point rounding error in a distance.
TOLERANCE_KM = 1e-9


def join_within_radius(
    points: DataFrame, centres: DataFrame, on: Sequence[str], radius_km: float
) -> DataFrame:
    """Join each point to every centre that matches its ``on`` columns and is within ``radius_km``.

    The cube size equals the radius. Each centre is replicated to the cubes its radius can overlap,
    so a point is compared only with the centres in its own cube. Chord distance, which needs no
    trigonometry, decides all but borderline cases, which fall back to the haversine distance.
    """
    coords = to_cartesian_km(*POINT_COLUMNS)
    points = points.withColumns(coords)
    centres = centres.withColumns(coords)
    cube_cols = [f"cube_{axis}" for axis in coords]
    buffer_km = radius_km + TOLERANCE_KM
    for axis, cube_col in zip(coords, cube_cols):
        first, last = (
            floor((col(axis) + offset) / radius_km)
            for offset in (-buffer_km, buffer_km)
        )
        centres = centres.withColumn(cube_col, explode(sequence(first, last)))
        points = points.withColumn(cube_col, floor(col(axis) / radius_km))
    centre_cols = {name: f"centre_{name}" for name in (*POINT_COLUMNS, *coords)}
    indexed_centres = materialize(centres.withColumnsRenamed(centre_cols))

    chord_km = _euclidean_norm(col(axis) - col(centre_cols[axis]) for axis in coords)
    excess = chord_km - _chord_km(lit(radius_km))
    surface_km = haversine_km(
        *POINT_COLUMNS, *(centre_cols[name] for name in POINT_COLUMNS)
    )
    in_radius = when(F.abs(excess) > TOLERANCE_KM, excess < 0).otherwise(
        surface_km <= radius_km
    )
    candidates = lookup_join(points, [indexed_centres], [*cube_cols, *on], how="inner")
    return candidates.filter(in_radius).drop(*coords, *cube_cols, *centre_cols.values())


def compute_min_distances(
    links: DataFrame, points: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Compute each link's minimum ``distance_km`` between ``owner_a`` and ``owner_b`` points.

    ``points`` has an ``owner`` column, and ``on`` lists the additional join keys between links and
    points. The distance is null if either owner has no points. Owners with few points are compared
    by brute force; for the others, a spatial search first prunes the candidate point pairs.
    """
    points = materialize(_filter_linked_points(points, links, on).distinct())
    large_owners = (
        points.groupBy("owner", *on).count().filter(col("count") > FEW_POINTS)
    )
    if large_owners.isEmpty():
        point_pairs = _meet(links, points, on)
    else:
        large_owners = materialize(large_owners)
        direct_pairs = _meet(links, anti_join(points, large_owners, ["owner", *on]), on)
        nearest_pairs = _find_nearest_candidates(
            _filter_links_by_size(large_owners, links, on), points, on
        )
        point_pairs = direct_pairs.unionByName(
            nearest_pairs.select(*direct_pairs.columns)
        )
    return point_pairs.groupBy(*OWNER_COLUMNS, *on).agg(
        F.min(_distance_km()).alias("distance_km")
    )


def _filter_linked_points(
    points: DataFrame, links: DataFrame, on: Sequence[str]
) -> DataFrame:
    linked_owners = links.withColumn("owner", explode(array(*OWNER_COLUMNS)))
    return semi_join(
        points.select("owner", *on, *POINT_COLUMNS), linked_owners, ["owner", *on]
    )


def _filter_links_by_size(
    large_owners: DataFrame, links: DataFrame, on: Sequence[str]
) -> DataFrame:
    matched_links = _meet(links, large_owners, on).dropna(
        how="all", subset=["count_a", "count_b"]
    )
    return materialize(matched_links.select(*OWNER_COLUMNS, *on).distinct())


def _find_nearest_candidates(
    links: DataFrame, points: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a small set of point pairs for each link that includes its closest pair.

    Uses branch and bound, where a candidate is a link with one cube per owner. Each level
    subdivides the cubes and prunes candidates whose bounding boxes are farther apart than the
    closest sampled point pair for that link.
    """
    link_key = [*OWNER_COLUMNS, *on]
    points = materialize(_filter_linked_points(points, links, on))
    candidates = links.withColumns({f"cube_{end}": _cube_index(0) for end in ENDS})
    for level in range(1, FINEST_LEVEL + 1):
        subcubes = materialize(_summarize_subcubes(points, on, level))
        upper_bounds = (
            _meet(candidates, subcubes, on)
            .groupBy(*link_key)
            .agg(F.min(_distance_km()).alias("best"))
        )
        bounded = materialize(lookup_join(candidates, [upper_bounds], link_key))
        candidates = materialize(
            _meet(bounded, subcubes, on)
            .filter(
                _bounding_box_distance_km() <= _chord_km(col("best")) + TOLERANCE_KM
            )
            .select(
                *link_key,
                *(col(f"part_{end}").alias(f"cube_{end}") for end in ENDS),
                greatest("count_a", "count_b").alias("most_points"),
            )
        )
        if candidates.filter(col("most_points") > FEW_POINTS).isEmpty():
            break
    return _meet(candidates, points.withColumn("cube", _cube_index(level)), on)


def _summarize_subcubes(points: DataFrame, on: Sequence[str], level: int) -> DataFrame:
    """Compute the point count, bounding box and a sample point per owner and subcube (``part``)."""
    bbox_cols = [
        agg_func(coord).alias(f"{axis}_{suffix}")
        for axis, coord in to_cartesian_km(*POINT_COLUMNS).items()
        for suffix, agg_func in (("from", F.min), ("to", F.max))
    ]
    return (
        points.groupBy(
            "owner",
            *on,
            _cube_index(level - 1).alias("cube"),
            _cube_index(level).alias("part"),
        )
        .agg(
            count("*").alias("count"),
            *bbox_cols,
            F.min(struct(*POINT_COLUMNS)).alias("sample"),
        )
        .select("*", "sample.*")
        .drop("sample")
    )


def _meet(candidates: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join ``lookup`` to both ends of each candidate, adding ``_a``/``_b`` column suffixes."""
    joined = candidates
    for end in ENDS:
        renames = {name: f"{name}_{end}" for name in lookup.drop(*on).columns}
        join_keys = [name for name in renames.values() if name in candidates.columns]
        renamed_lookup = lookup.withColumnsRenamed(renames)
        joined = lookup_join(
            joined, [renamed_lookup], [*join_keys, *on], keys_from=candidates
        )
    return joined


def _distance_km() -> Column:
    return haversine_km(*(f"{name}_{end}" for end in ENDS for name in POINT_COLUMNS))


def _chord_km(distance_km: Column) -> Column:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * sin(distance_km / (2 * EARTH_RADIUS_KM))


def _bounding_box_distance_km() -> Column:
    """Return the minimum Euclidean distance between the bounding boxes of the two ends."""
    return _euclidean_norm(
        greatest(
            col(f"{axis}_from_a") - col(f"{axis}_to_b"),
            col(f"{axis}_from_b") - col(f"{axis}_to_a"),
            lit(0.0),
        )
        for axis in "xyz"
    )


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return sqrt(sum(offset * offset for offset in offsets))


def _cube_index(level: int) -> Column:
    """Return the index of the cube containing a point; level 0 is one cube covering the Earth."""
    if level == 0:
        return struct(*(lit(0).cast("long").alias(axis) for axis in "xyz"))
    cube_size_km = 4 * EARTH_RADIUS_KM / SPLIT_FACTOR**level
    indices = (
        floor((coord + 2 * EARTH_RADIUS_KM) / cube_size_km).alias(axis)
        for axis, coord in to_cartesian_km(*POINT_COLUMNS).items()
    )
    return struct(*indices)
