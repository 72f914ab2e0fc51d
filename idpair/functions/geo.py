"""Column expressions for geohashes and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    lit,
    lower,
    lpad,
    radians,
    regexp_replace,
    regexp_substr,
    sin,
    sqrt,
    struct,
    substring,
    translate,
    trim,
    when,
)

from idpair.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

# The base-32 alphabets used by Spark's conv() and by geohashes.
BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"

# A six-character geohash has 30 bits: 15 per axis.
AXIS_STEPS = 2**15

# A grid cell matches an eight-character geohash, about 38 by 19 metres: 20 bits per axis.
GRID_CELL_STEPS = 2**20


def geohash_prefix(geohash: ColumnOrName, length: int = 6) -> Column:
    """Truncate a geohash to at most ``length`` characters."""
    return substring(geohash, 1, length)


def geohash_cell(geohash: ColumnOrName, length: int = 6) -> Column:
    """Return the enclosing cell at precision ``length``, or null if the geohash is too short."""
    return when(F.length(geohash) >= length, geohash_prefix(geohash, length))


def geohash6(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Encode a point as a six-character geohash.

    A point on a boundary belongs to the cell to its north or east. Returns null unless the
    latitude is in [-90, 90) and the longitude is in [-180, 180).
    """
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_bounds = (
        (latitude >= -90) & (latitude < 90) & (longitude >= -180) & (longitude < 180)
    )
    bits = 2 * _spread_bits(_axis_index(longitude, 360)) + _spread_bits(
        _axis_index(latitude, 180)
    )
    digits = lpad(conv(bits.cast("string"), 10, 32), 6, "0")
    return when(in_bounds, translate(digits, BASE32_DIGITS, GEOHASH_DIGITS))


def geohash_to_grid_cell(geohash: ColumnOrName) -> Column:
    """Decode a geohash into ``east`` and ``north`` grid indices, ignoring case.

    Returns null unless the trimmed geohash starts with eight valid characters.
    """
    geohash8 = regexp_substr(lower(trim(geohash)), lit(rf"\A[{GEOHASH_DIGITS}]{{8}}"))
    bits = lpad(
        conv(translate(geohash8, GEOHASH_DIGITS, BASE32_DIGITS), 32, 2), 40, "0"
    )
    east, north = (
        conv(regexp_replace(bits, "(.)(.)", group_ref), 2, 10).cast("long")
        for group_ref in ("$1", "$2")
    )
    return when(geohash8.isNotNull(), struct(east.alias("east"), north.alias("north")))


def point_to_grid_cell(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Map a point to the ``geohash_to_grid_cell`` grid, or to null if unset or out of range."""
    east = _axis_index(as_column(longitude), 360, GRID_CELL_STEPS)
    north = _axis_index(as_column(latitude), 180, GRID_CELL_STEPS)
    is_valid = is_valid_coordinate(latitude, longitude) & ~is_unset_point(
        latitude, longitude
    )
    return when(is_valid, struct(east.alias("east"), north.alias("north")))


def _axis_index(degrees: Column, span: int, num_bins: int = AXIS_STEPS) -> Column:
    """Return the index of the equal-width bin that contains ``degrees`` along an axis.

    Dividing before adding the offset stops a value just below a boundary from rounding across it.
    """
    return floor(degrees / (span / num_bins)) + num_bins // 2


def _spread_bits(number: Column) -> Column:
    """Insert a zero before each bit by parsing the number's binary digits as base 4."""
    return conv(F.bin(number), 4, 10).cast("long")


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether both coordinates are in range; never true for null or NaN."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def is_unset_point(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether the point is (0, 0), which handsets report when they have no location."""
    return (as_column(latitude) == 0) & (as_column(longitude) == 0)


def haversine_km(
    latitude_a: ColumnOrName,
    longitude_a: ColumnOrName,
    latitude_b: ColumnOrName,
    longitude_b: ColumnOrName,
) -> Column:
    """Return the great-circle distance between points given in degrees; null if either is null."""
    sin_half_dlat = sin(radians(as_column(latitude_b) - as_column(latitude_a)) / 2)
    sin_half_dlon = sin(radians(as_column(longitude_b) - as_column(longitude_a)) / 2)
    cos_product = cos(radians(latitude_a)) * cos(radians(latitude_b))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_cartesian_km(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``.

    A grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }
