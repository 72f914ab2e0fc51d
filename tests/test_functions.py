"""Test column expressions against known values and plain Python reference implementations."""

import math

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from idpair.functions import devices, geo, ids
from idpair.functions.months import previous_month, month_index
from tests.tables import uuid


def evaluate_column_function(spark, column_fn, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [value for (value,) in df.select(column_fn(*df.columns)).collect()]


def assert_expected_outputs(spark, column_fn, cases, data_type="string"):
    results = evaluate_column_function(
        spark, column_fn, f"value {data_type}", [(value,) for value in cases]
    )
    assert dict(zip(cases, results)) == cases


def test_clean_year_removes_only_ascii_lowercase_and_underscores(spark):
    cases = {
        "2019_november": "2019",
        "2019_q4": "20194",
        "2019 Q4": "2019 Q4",
        "2016-2017": "2016-2017",
        "2018_été": "2018éé",
        "unknown": "",
        "Not_known": "N",
        None: None,
    }
    assert_expected_outputs(spark, devices.clean_year, cases)


def test_release_year_requires_exactly_four_ascii_digits(spark):
    cases = {"2019_may": 2019, "2019_q4": None, "2019\n": None, "๒๐๑๙": None, "": None}
    assert_expected_outputs(spark, devices.release_year, cases)


def test_usable_prices_are_finite_and_positive(spark):
    cases = {1.5: 1.5, 0.0: None, -1.0: None, math.inf: None, math.nan: None}
    assert_expected_outputs(spark, devices.usable_price, cases, "float")


def test_short_geohashes_have_a_prefix_but_no_cell(spark):
    assert_expected_outputs(
        spark, geo.geohash_prefix, {"w21z7abc": "w21z7a", "w21": "w21", None: None}
    )
    assert_expected_outputs(
        spark, geo.geohash_cell, {"w21z7abc": "w21z7a", "w21": None, None: None}
    )


def test_is_well_formed_requires_full_uuid_match(spark):
    cases = {
        uuid(1): True,
        uuid(1).upper(): True,
        f"{uuid(1)}\n": False,
        uuid(1)[1:]: False,
    }
    assert_expected_outputs(spark, ids.is_well_formed, cases)


def test_month_arithmetic_handles_year_boundary(spark):
    december, january = evaluate_column_function(
        spark, month_index, "month int", [(202012,), (202101,)]
    )
    assert january == december + 1
    assert [previous_month(202101), previous_month(202112)] == [202012, 202111]


def encode_geohash_by_bisection(latitude, longitude):
    ranges, bits = [[-180, 180], [-90, 90]], ""
    for bit_index in range(30):
        bounds = ranges[bit_index % 2]
        midpoint = sum(bounds) / 2
        in_upper_half = (longitude, latitude)[bit_index % 2] >= midpoint
        bounds[0 if in_upper_half else 1] = midpoint
        bits += "1" if in_upper_half else "0"
    return "".join(geo.GEOHASH_DIGITS[int(bits[i : i + 5], 2)] for i in range(0, 30, 5))


POINTS = st.tuples(
    st.floats(-90, 90, exclude_max=True), st.floats(-180, 180, exclude_max=True)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(points=st.lists(POINTS, min_size=40, max_size=40))
@example(
    points=[
        (45.0, 90.0),
        (math.nextafter(45, 0), 90.0),
        (-1e-300, 0.0),
        (-90.0, -180.0),
    ]
)
def test_geohash_matches_bisection_reference(spark, points):
    actual = evaluate_column_function(
        spark, geo.geohash6, "latitude double, longitude double", points
    )
    assert actual == [encode_geohash_by_bisection(*point) for point in points]


def test_geohash_is_null_for_missing_or_out_of_range_coordinates(spark):
    points = [
        (57.64911, 10.40744),
        (90.0, 0.0),
        (0.0, 180.0),
        (math.nan, 1.0),
        (None, 1.0),
    ]
    actual = evaluate_column_function(
        spark, geo.geohash6, "latitude double, longitude double", points
    )
    assert actual == ["u4pruy", None, None, None, None]


def test_haversine_handles_antimeridian_and_antipodes(spark):
    rows = [
        (1.0, 2.0, 1.0, 2.0),
        (0.0, 179.5, 0.0, -179.5),
        (10.0, 20.0, -10.0, -160.0),
    ]
    distances = evaluate_column_function(
        spark, geo.haversine_km, "a double, b double, c double, d double", rows
    )
    assert distances == pytest.approx([0, 6371 * math.pi / 180, 6371 * math.pi])
