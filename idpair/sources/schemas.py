"""Source table schemas and schema validation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()

# Each market's administrative area columns, from the largest area to the smallest.
REGION_COLUMNS = {
    "MY": ("home_state", "home_district", "home_parlimen"),
    "TH": ("home_province", "home_district", "home_sub_district"),
}

# The names of the monthly audience lists.
LIFESTAGES = (
    "working_adult",
    "single",
    "parents_with_teens_(13-17)",
    "parents_with_kids_(7-12)",
    "parents_with_kids_(0-6)",
    "in_a_relationship_married",
    "expecting_parents",
    "college_university_student",
)

# The single-valued categorical telco columns.
TELCO_ATTRIBUTES = ("gender", "age_cat", "connection_type")

# The snapshot of home locations that the dashboard uses.
HOME_MONTH = 202106


class SchemaError(ValueError):
    """Raised when a required source column is missing or has the wrong type."""


@dataclass(frozen=True)
class Table:
    """A source table's name and required schema."""

    name: str
    schema: StructType

    def only(self, *columns: str) -> "Table":
        """Return this table projected to ``columns``. Undeclared columns are typed as strings."""
        declared = {field.name: field.dataType for field in self.schema}
        return Table(
            self.name, _struct(**{name: declared.get(name, TEXT) for name in columns})
        )


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_MONTHLY_FIELDS = {"market": TEXT, "data_month": IntegerType()}
_DELIVERY_FIELDS = {**_MONTHLY_FIELDS, "landed_at": TimestampNTZType()}

DEVICE = _struct(
    device_vendor=TEXT,
    device_name=TEXT,
    device_manufacturer=TEXT,
    device_model=TEXT,
    device_year_of_release=TEXT,
    platform=TEXT,
    major_os=TEXT,
    device_category=TEXT,
    price=FloatType(),
    pricegrade=TEXT,
)

PAIRS = Table(
    "device_pairs",
    _struct(
        old_ifa=TEXT,
        new_ifa=TEXT,
        device_new=DEVICE,
        device_old=DEVICE,
        **_DELIVERY_FIELDS,
    ),
)

# Pairs schema for jobs that copy the table but only require each device's vendor field.
_VENDOR = _struct(device_vendor=TEXT)
PAIR_VENDORS = Table(
    PAIRS.name, _struct(device_new=_VENDOR, device_old=_VENDOR, **_DELIVERY_FIELDS)
)

TELCO = Table(
    "telco_profiles",
    _struct(
        ifa=TEXT,
        gender=TEXT,
        age_cat=TEXT,
        cellular_carriers=ArrayType(TEXT),
        connection_type=TEXT,
        ad_requests=LongType(),
        **_DELIVERY_FIELDS,
    ),
)

AFFLUENCE = Table(
    "affluence_bands", _struct(ifa=TEXT, final_affluence=TEXT, **_DELIVERY_FIELDS)
)

LISTS = Table("lifestage_lists", _struct(ifa=TEXT, lifestage=TEXT, **_MONTHLY_FIELDS))

HOUSEHOLDS = Table(
    "households",
    _struct(
        household_id=LongType(),
        home_geohash=TEXT,
        household_size=IntegerType(),
        household_members=ArrayType(TEXT),
        market=TEXT,
    ),
)

CELLS = Table(
    "geohash_cells",
    _struct(
        geohash6=TEXT,
        cell_latitude=DoubleType(),
        cell_longitude=DoubleType(),
        cell_region=TEXT,
        cell_district=TEXT,
        area_type=TEXT,
        market=TEXT,
    ),
)


def homes_table(market: str, region_columns: Sequence[str]) -> Table:
    """Define a market's home locations table. Each market has its own table and region columns."""
    return Table(
        f"home_locations_{market.lower()}",
        _struct(
            home_geohash=TEXT,
            ifa=TEXT,
            home_latitude=DoubleType(),
            home_longitude=DoubleType(),
            home_total_days=LongType(),
            **dict.fromkeys(region_columns, TEXT),
            data_month=IntegerType(),
        ),
    )


def check_schema(df: DataFrame, expected: StructType, source: str) -> None:
    """Raise a ``SchemaError`` listing any missing or wrongly typed columns and struct fields.

    Extra columns and column order are ignored, because all jobs select columns by name.
    """
    mismatches = list(_find_schema_mismatches(df.schema, expected, ""))
    if mismatches:
        raise SchemaError(f"{source}: " + "; ".join(mismatches))


def _find_schema_mismatches(
    actual: StructType, expected: StructType, prefix: str
) -> Iterator[str]:
    actual_types = {field.name: field.dataType for field in actual}
    for field in expected:
        name = prefix + field.name
        expected_type = field.dataType
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            yield f"{name} is missing"
        elif isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            yield from _find_schema_mismatches(actual_type, expected_type, f"{name}.")
        elif actual_type.simpleString() != expected_type.simpleString():
            yield f"{name} is {actual_type.simpleString()}, expected {expected_type.simpleString()}"
