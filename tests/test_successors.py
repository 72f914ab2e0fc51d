"""Matching former ids to their next ones. All ids and places are made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from idpair.functions.geo import geohash_to_grid_cell, point_to_grid_cell
from idpair.functions.ids import ZERO_ID
from idpair.models import neighbours
from idpair.models.successors import find_candidates, successor_id_matching
from tests.comparison import assert_matches_sql, count_row_occurrences
from tests.stages import track_rows_written
from tests.tables import home, household, pair, profile, uuid

OWNERS_SQL = f"""
    SELECT market, old_ifa, right(old_ifa, 1) IN ('0', '1', '2') AS held_out,
           count(DISTINCT new_ifa) FILTER (new_ifa NOT IN (old_ifa, '{ZERO_ID}')) AS successors
    FROM device_pairs WHERE old_ifa <> '{ZERO_ID}' GROUP BY ALL
"""
HOUSEHOLD_IDS = range(48)


def make_households(select_successor):
    """Build households with an old ID, its successor, a relative and a pre-existing lookalike."""
    rows = {"pairs": [], "telco": [], "households": []}
    for household_id in HOUSEHOLD_IDS:
        old, new, relative, lookalike = (
            uuid(4096 * role + household_id) for role in range(4)
        )
        rows["pairs"] += 2 * [
            pair(old, select_successor(old, new, relative), month=202103)
        ]
        rows["households"].append(
            household(household_id, [old, new, relative, lookalike, ZERO_ID, None])
        )
        rows["telco"] += [
            profile(old, ["A", "B"], "F", "25-34", month=202012),
            profile(new, ["C", "B"], "F", "25-34", month=202103),
            profile(relative, ["C"], "M", "50+", month=202103),
            profile(lookalike, ["A"], "F", "25-34", month=202012),
        ]
    return rows


def test_holdout_hit_rate_meets_threshold(spark, large_dir):
    matched = successor_id_matching(spark, large_dir).toPandas()
    holdout = matched[matched.held_out & (matched.successors > 0)]
    assert len(holdout) >= 300 and holdout.hit.mean() >= 0.55


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_every_tracked_old_id_has_one_row(spark, request, as_if_huge, folder):
    data_dir = request.getfixturevalue(folder)
    matched = successor_id_matching(spark, data_dir)
    assert_matches_sql(matched.drop("matched_ifa", "hit"), OWNERS_SQL, data_dir)
    assert matched.where(col("matched_ifa").isin(col("old_ifa"), ZERO_ID)).isEmpty()


def test_holdout_labels_determine_hits_without_leaking_into_matching(spark, tables):
    rows = make_households(
        lambda old, new, relative: relative if old[-1] in "012" else new
    )
    matched = successor_id_matching(spark, tables(**rows))
    assert count_row_occurrences(
        matched, "old_ifa", "matched_ifa", "successors", "hit"
    ) == {(uuid(i), uuid(4096 + i), 1, i % 16 > 2): 1 for i in HOUSEHOLD_IDS}


def test_neighbours_are_found_across_cell_boundaries_but_not_across_markets(
    spark, tables
):
    data_dir = tables(
        pairs=[pair("a", None), pair("alone", ZERO_ID), pair("unset", "unset")],
        homes_my=[
            home("a", point=(-0.0002, 89.9998)),
            home("b", point=(0.0002, 90.0002)),
            home("alone", point=(3.0, 101.0)),
            *(home(ifa, "w28", point=(0.0, 0.0)) for ifa in ("unset", "c")),
        ],
        homes_th=[home("abroad", point=(3.0, 101.0))],
    )
    assert count_row_occurrences(
        successor_id_matching(spark, data_dir), "old_ifa", "matched_ifa", "hit"
    ) == {
        ("a", "b", False): 1,
        ("alone", None, False): 1,
        ("unset", None, False): 1,
    }


def test_dense_location_yields_one_candidate_per_attribute_combination(
    spark, as_if_huge
):
    residents = spark.range(20_000).withColumns(
        {"ifa": F.hex("id"), "market": lit("MY")}
    )
    places = residents.selectExpr("ifa", "market", "'plot' AS kind", "1L AS place")
    old_ids = residents.selectExpr("ifa AS old_ifa", "market", "0 AS switch_month")
    attribute_exprs = [
        "id % 3 AS first_month",
        "id % 2 AS gender",
        "0 AS age",
        "array('a') AS carrier_set",
    ]
    candidates = find_candidates(
        old_ids, places, residents.selectExpr("ifa", "market", *attribute_exprs)
    )
    assert count_row_occurrences(candidates.groupBy("old_ifa").count(), "count") == {
        (6,): 20_000
    }


def test_candidates_and_features_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWD", 5)
    rng = random.Random(0)
    choices = ([1, 2, None], [0, 1, None], [0, None], [["a"], ["b"], ["a", "c"], None])
    attributes = {f"id{i}": [*map(rng.choice, choices)] for i in range(150)}
    locations = [
        (kind, 9 * i + n) for i, kind in enumerate(["plot", "block"]) for n in range(3)
    ]
    homes = {ifa: rng.sample(locations, 3) for ifa in attributes}

    expected = Counter()
    for old, (_, gender, age, carriers) in list(attributes.items())[::2]:
        shared_places = defaultdict(set)
        carrier_matches = defaultdict(set)
        for location in homes[old]:
            residents = [ifa for ifa in homes if location in homes[ifa]]
            ids_by_attributes = defaultdict(set)
            for ifa in residents:
                for carrier in attributes[ifa][3] or [None]:
                    ids_by_attributes[*attributes[ifa][:3], carrier].add(ifa)
            for (*_, carrier), ids in ids_by_attributes.items():
                new = min(ids) if max(ids) == old else max(ids)
                shared_places[new].add(
                    f"{location[0]}:{len(residents).bit_length() - 1}"
                )
                carrier_matches[new] |= (
                    {carrier in carriers} if carrier and carriers else set()
                )
        for new in shared_places.keys() - {old}:
            month, *demographics, _ = attributes[new]
            match_flags = [
                None if None in values else values[0] == values[1]
                for values in zip(demographics, (gender, age))
            ]
            match_flags.append(max(carrier_matches[new], default=None))
            expected[
                old,
                new,
                " ".join(sorted(shared_places[new])),
                month and month - 2,
                *match_flags,
            ] += 1

    profiles = spark.createDataFrame(
        [(ifa, "MY", *values) for ifa, values in attributes.items()],
        "ifa string, market string, first_month int, gender int, age int, carriers array<string>",
    ).withColumnRenamed("carriers", "carrier_set")
    places = spark.createDataFrame(
        [(ifa, "MY", *location) for ifa in homes for location in homes[ifa]],
        "ifa string, market string, kind string, place long",
    )
    old_ids = spark.createDataFrame(
        [(ifa, "MY", 2) for ifa in attributes][::2],
        "old_ifa string, market string, switch_month int",
    )
    candidates = find_candidates(old_ids, places, profiles)
    candidates = candidates.withColumn(
        "shared_places", array_join("shared_places", " ")
    )
    assert (
        count_row_occurrences(
            candidates, "old_ifa", "new_ifa", *neighbours.MATCH_FEATURES
        )
        == expected
    )


def test_dense_location_candidates_are_not_shuffled_or_materialized(spark, tables):
    ids = [uuid(i) for i in range(300)]
    data_dir = tables(
        pairs=[pair(old, new) for old, new in zip(ids, reversed(ids))],
        telco=[profile(ifa, age=ifa) for ifa in ids],
        households=[household(1, ids)],
    )
    with track_rows_written(spark) as rows_per_stage:
        matched = successor_id_matching(spark, data_dir).collect()
    assert len(matched) == len(ids) and all(row.matched_ifa for row in matched)
    assert max(rows_per_stage) < 10 * len(ids)


def test_geohash_and_coordinates_map_to_same_grid_cell(spark):
    geohashes = ["u4pruydqqvj", " U4PRUYDQ", "u4pruyd", "u4pruyda", None]
    expected_cell = point_to_grid_cell(lit(57.64911), lit(10.40744))
    result = spark.range(1).select(
        *(geohash_to_grid_cell(lit(geohash)) == expected_cell for geohash in geohashes)
    )
    assert tuple(result.first()) == (True, True, None, None, None)
