"""Tests for the graph, proximity, median and as-of join operators against brute-force results."""

import math
import random
import statistics

from idpair.operators.as_of import join_as_of
from idpair.operators.graph import connected_components, resolve_chains
from idpair.operators.median import exact_median
from idpair.operators.proximity import (
    POINT_COLUMNS,
    compute_min_distances,
    join_within_radius,
)
from tests.comparison import assert_same_rows, count_row_occurrences


def great_circle_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def generate_random_points(rng, centre, spread, count):
    """Generate random points around a centre, wrapping longitude and capping latitude at 90."""
    points = (
        [value + rng.uniform(-spread, spread) for value in centre] for _ in range(count)
    )
    return [(min(lat, 90.0), (lon + 180) % 360 - 180) for lat, lon in points]


def test_connected_components_of_chain_star_cycle_and_self_loop(spark):
    graphs = [
        [(n, n + 1) for n in range(300)],
        [(n, 1000) for n in range(1001, 1200)] * 2,
        [(2000 + n, 2000 + (n + 1) % 7) for n in range(7)],
        [(3000, 3000)],
    ]
    actual = {}
    edges = spark.createDataFrame(sum(graphs, []), "a int, b int")
    for row in connected_components(edges).collect():
        actual.setdefault(row.component, []).append(row.node)
    assert sorted(map(sorted, actual.values())) == [
        sorted(set(sum(graph, ()))) for graph in graphs
    ]


def test_resolve_chains_finds_terminal_nodes_and_returns_null_for_cycles(
    spark, no_broadcasts
):
    chain = {n: n + 1 for n in range(130)} | {500: 64}
    cyclic = {1000 + n: 1000 + (n + 1) % 8 for n in range(8)} | {998: 999, 999: 1000}
    successors = spark.createDataFrame((chain | cyclic).items(), "node int, target int")
    resolved = [(n, 130, 130 - n) for n in range(130)] + [(500, 130, 67)]
    assert_same_rows(
        resolve_chains(successors).collect(),
        resolved + [(n, None, None) for n in cyclic],
    )


def test_min_distances_between_large_small_and_empty_point_sets(spark):
    rng = random.Random(3)
    point_sets = {
        "city": generate_random_points(rng, (3, 101), 2, 400),
        "same city": generate_random_points(rng, (3.5, 101), 2, 300),
        "date line": generate_random_points(rng, (-16, 180), 2, 200),
        "pole": generate_random_points(rng, (87, 0), 3, 40),
        "few": generate_random_points(rng, (3, 101), 5, 3),
        "one": [(-16.0, -179.99)],
        "none": [],
    }
    links = [(a, b, "MY") for a in point_sets for b in point_sets]
    points = [(name, "MY", *point) for name in point_sets for point in point_sets[name]]
    points.append(("none", "TH", 3.0, 101.0))
    distances = compute_min_distances(
        spark.createDataFrame(
            links * 2, "owner_a string, owner_b string, market string"
        ),
        spark.createDataFrame(points, ["owner", "market", "latitude", "longitude"]),
        on=["market"],
    )

    def min_distance(a, b):
        return min(
            (great_circle_km(p, q) for p in point_sets[a] for q in point_sets[b]),
            default=None,
        )

    assert_same_rows(
        distances.collect(),
        [(a, b, market, min_distance(a, b)) for a, b, market in links],
    )


def test_radius_join_matches_brute_force_including_pole_and_antimeridian(spark):
    rng = random.Random(4)
    origins = [(0, 0), (3, 101), (-16, 180), (89.99, 0)]
    points, centres = (
        sum((generate_random_points(rng, origin, 0.04, n) for origin in origins), [])
        for n in (60, 10)
    )
    dfs = (
        spark.createDataFrame(
            [(n, *coords) for n, coords in enumerate(rows)], [name, *POINT_COLUMNS]
        )
        for name, rows in (("point", points), ("centre", centres))
    )
    assert count_row_occurrences(
        join_within_radius(*dfs, on=[], radius_km=2), "point", "centre"
    ) == {
        (p, c): 1
        for p, point in enumerate(points)
        for c, centre in enumerate(centres)
        if great_circle_km(point, centre) <= 2
    }


def test_radius_join_is_exact_at_boundary(spark):
    radius_deg = math.degrees(2 / 6371)
    rows = [
        ("inside", radius_deg * (1 - 1e-12), 0.0),
        ("outside", radius_deg * (1 + 1e-12), 0.0),
    ]
    points = spark.createDataFrame(rows, ["name", *POINT_COLUMNS])
    centres = spark.createDataFrame([(0.0, 0.0)], list(POINT_COLUMNS))
    assert count_row_occurrences(
        join_within_radius(points, centres, on=[], radius_km=2), "name"
    ) == {("inside",): 1}


def test_exact_median_of_frequency_weighted_values(spark):
    rng = random.Random(5)
    value_counts = {
        "spread": [(rng.uniform(-900, 900), rng.randint(1, 4)) for _ in range(200)],
        "one band": [(100 + rng.random() / 1000, rng.randint(1, 4)) for _ in range(50)],
        "two middles": [(-3.0, 2), (8.0, 2)],
        "repeated": [(1.0, 1), (1.0, 2), (1.0001, 3)],
        None: [(0.0, 1)],
    }
    rows = [(name, *entry) for name in value_counts for entry in value_counts[name]] + [
        ("unknown", None, 3)
    ]
    counts = spark.createDataFrame(rows, "name string, value double, times long")
    expected = {
        name: statistics.median(value for value, count in entries for _ in range(count))
        for name, entries in value_counts.items()
    }
    assert dict(exact_median(counts, ["name"], "value", "times").collect()) == expected


def test_as_of_join_never_looks_ahead(spark):
    events = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 4), ("a", 4), (None, 9)], ["id", "at"]
    )
    values = [
        ("a", 2, "early"),
        ("a", 3, "newer"),
        ("a", 5, "future"),
        (None, 1, "nobody's"),
    ]
    history = spark.createDataFrame(values, ["id", "at", "value"])
    assert count_row_occurrences(join_as_of(events, [history], ["id"], "at")) == {
        ("a", 1, None): 1,
        ("a", 2, "early"): 1,
        ("a", 4, "newer"): 2,
        (None, 9, None): 1,
    }
