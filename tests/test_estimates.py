"""Check sketches against error bounds, and samples, weights and shares against brute force."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from idpair.definitions import load_sql_definition
from idpair.estimates.heavy_ids import approx_heavy_ids, find_heavy_hitters
from idpair.estimates.price_spread import PERCENTILES, approx_price_quantiles
from idpair.estimates.reach import (
    approx_carrier_reach,
    approx_list_carrier_overlap,
    estimate_audience_overlaps,
)
from idpair.estimates.sampling import dashboard_sample, stratified_sample
from idpair.estimates.weighting import panel_weights
from idpair.reports.handsets import count_model_flows
from idpair.reports.long_run import model_long_run_share
from idpair.sources.schemas import PAIRS
from idpair.sources.tables import read_table
from tests.comparison import assert_same_rows, count_row_occurrences, fetch_rows
from tests.tables import device, pair

CARRIER_ROWS_SQL = load_sql_definition("sources/carrier_rows")
SWITCHES_SQL = load_sql_definition("operators/switches")


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_unique_key(rows, key_length):
    """Index rows by their first ``key_length`` values, asserting that the keys are unique."""
    rows_by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def test_reach_is_within_five_percent(spark, data_dir):
    sql = f"""
        WITH users AS (FROM ({CARRIER_ROWS_SQL}) WHERE ifa IS NOT NULL),
        months AS (SELECT DISTINCT market, carrier, data_month AS m FROM users)
        SELECT market, carrier, a.m, b.m, count(DISTINCT ifa)
        FROM months a JOIN months b USING (market, carrier) JOIN users USING (market, carrier)
        WHERE data_month BETWEEN a.m AND b.m GROUP BY ALL
    """
    exact = index_by_unique_key(fetch_rows(sql, data_dir), 4)
    estimates = index_by_unique_key(approx_carrier_reach(spark, data_dir).collect(), 4)
    assert estimates == {
        key: pytest.approx(reach, rel=0.05, abs=2) for key, reach in exact.items()
    }


def test_overlaps_are_within_three_percent_of_the_larger_set(spark, data_dir):
    sql = f"""
        SELECT market, lifestage, carrier, len(list_intersect(a, b)), greatest(len(a), len(b))
        FROM (SELECT market, lifestage, list(DISTINCT ifa) AS a
            FROM lifestage_lists WHERE ifa IS NOT NULL GROUP BY ALL)
        JOIN (SELECT market, carrier, list(DISTINCT ifa) AS b
            FROM ({CARRIER_ROWS_SQL}) WHERE ifa IS NOT NULL GROUP BY ALL) USING (market)
    """
    exact = index_by_unique_key(fetch_rows(sql, data_dir), 3)
    assert index_by_unique_key(
        approx_list_carrier_overlap(spark, data_dir).collect(), 3
    ) == {
        key: pytest.approx((overlap,), abs=2 + 0.03 * size)
        for key, (overlap, size) in exact.items()
    }


def test_overlap_is_accurate_for_sets_exceeding_sketch_capacity(spark):
    def make_ids_df(start, end, label_expr):
        columns = [
            "string(id) AS ifa",
            "'MY' AS market",
            "202101 AS data_month",
            label_expr,
        ]
        return spark.range(start, end).selectExpr(*columns)

    telco_df = make_ids_df(0, 600_000, "array('Redtel') AS cellular_carriers")
    (row,) = estimate_audience_overlaps(
        telco_df, make_ids_df(400_000, 900_000, "'single' AS lifestage")
    ).collect()
    assert row.shared_ids == pytest.approx(200_000, abs=0.03 * 600_000)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = """
        SELECT market, data_month, side, list(price) FROM (
            SELECT *, unnest(['old', 'new']) AS side,
                unnest([device_old.price, device_new.price]) AS price
            FROM device_pairs)
        WHERE isfinite(price) AND price > 0 GROUP BY ALL
    """
    prices_by_group = index_by_unique_key(fetch_rows(sql, data_dir), 3)
    estimates = index_by_unique_key(
        approx_price_quantiles(spark, data_dir).collect(), 4
    )
    assert set(estimates) == {
        (*group, percentile) for group in prices_by_group for percentile in PERCENTILES
    }
    for (*group, percentile), (count, price) in estimates.items():
        prices = np.array(prices_by_group[tuple(group)][0])
        assert count == len(prices) and price in prices
        assert 100 * (prices <= price).sum() >= (percentile - 1) * count
        assert 100 * (prices < price).sum() <= (percentile + 1) * count


def test_heavy_hitters_include_frequent_ids_and_exclude_rare_ids(spark, data_dir):
    sql = f"""
        SELECT source, ifa, count(*), sum(count(*)) OVER (PARTITION BY source)
        FROM ({load_sql_definition("quality/source_ids")})
        WHERE ifa IS NOT NULL AND source <> 'home' GROUP BY source, ifa
    """
    exact = index_by_unique_key(fetch_rows(sql, data_dir), 2)
    reported = index_by_unique_key(approx_heavy_ids(spark, data_dir).collect(), 2)
    assert reported.keys() >= {
        key for key, (count, total) in exact.items() if count >= total / 200
    }
    for key, (estimate, total) in reported.items():
        assert exact[key] == (pytest.approx(estimate, abs=total / 400), total)
        assert exact[key][0] >= total / 400


def test_heavy_hitters_at_inclusion_and_exclusion_thresholds(spark):
    row_id = col("id")
    ifa = when(row_id % 200 == 0, "half a percent").when(
        row_id % 402 == 1, "under a quarter"
    )
    keys_df = spark.range(400_000).select(
        lit("telco").alias("source"), ifa.otherwise(row_id.cast("string")).alias("ifa")
    )
    assert [row.ifa for row in find_heavy_hitters(keys_df).collect()] == [
        "half a percent"
    ]


def test_every_stratum_is_sampled_and_weighted_to_its_size(spark, data_dir):
    sql = (
        f"SELECT market, data_month, new_vendor, old_ifa, new_ifa FROM ({SWITCHES_SQL})"
    )
    population = fetch_rows(sql, data_dir)
    sample_df = dashboard_sample(spark, data_dir)
    assert count_row_occurrences(sample_df.drop("draw", "weight")) <= Counter(
        population
    )
    assert count_row_occurrences(sample_df.drop("old_ifa", "new_ifa")) == {
        (*stratum, draw + 1, size / min(size, 50)): 1
        for stratum, size in Counter(row[:3] for row in population).items()
        for draw in range(min(size, 50))
    }


def test_sample_is_order_independent_and_unbiased_by_duplicate_rows_or_ids(
    spark, tables
):
    unique_pairs = [pair(f"once {i}", "once") for i in range(400)]
    duplicate_pairs = [pair(f"often {i}", "often") for i in range(400)] * 5
    same_id_pairs = [pair(None, "alike", old=device(str(i))) for i in range(400)]
    rows = unique_pairs + duplicate_pairs + same_id_pairs
    sample_df, reversed_sample_df = (
        stratified_sample(
            read_table(spark, tables(pairs=ordered_rows), PAIRS), size=300
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert count_row_occurrences(sample_df) == count_row_occurrences(reversed_sample_df)
    assert list(count_row_occurrences(sample_df, "new_ifa").values()) == pytest.approx(
        [100] * 3, abs=25
    )


def test_panel_weights_match_unit_level_raking(spark, messy_dir):
    sql = """
        SELECT DISTINCT market, data_month, ifa, gender, age_cat, connection_type
        FROM telco_profiles WHERE ifa IS NOT NULL
    """
    units = fetch_rows(sql, messy_dir)
    panel_keys = set(
        fetch_rows("SELECT market, data_month, ifa FROM lifestage_lists", messy_dir)
    )
    weights = {unit: 1.0 for unit in units if unit[:3] in panel_keys}
    for attribute_index in [3, 4, 5] * 20:
        margin_keys = {unit: (*unit[:2], unit[attribute_index]) for unit in units}
        target_totals, weighted_totals = Counter(margin_keys.values()), Counter()
        for unit, weight in weights.items():
            weighted_totals[margin_keys[unit]] += weight
        weights = {
            u: w * target_totals[margin_keys[u]] / weighted_totals[margin_keys[u]]
            for u, w in weights.items()
        }

    weights_by_cell = defaultdict(list)
    for unit, weight in weights.items():
        weights_by_cell[unit[:2] + unit[3:]].append(weight)
    expected = [
        (*cell, len(cell_weights), cell_weights[0])
        for cell, cell_weights in weights_by_cell.items()
    ]
    assert_same_rows(panel_weights(spark, messy_dir).collect(), expected)


def solve_stationary_shares(flows):
    """Solve for each market's stationary distribution using its full transition matrix."""
    for market in {flow.market for flow in flows}:
        counts = {
            (f.old_name, f.new_name): f.switches for f in flows if f.market == market
        }
        names = sorted(set(sum(counts, ())))
        transition_counts = np.array(
            [[counts.get((old, new), 0.0) for new in names] for old in names]
        )
        transition_counts[transition_counts.sum(axis=1) == 0] = 1
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        restart_probs = np.full(len(names), 0.15 / len(names))
        shares = np.linalg.solve(
            np.eye(len(names)) - 0.85 * transition_matrix.T, restart_probs
        )
        yield from (((market, name), share) for name, share in zip(names, shares))


def test_long_run_shares_match_stationary_distribution(spark, data_dir):
    flows = count_model_flows(read_table(spark, data_dir, PAIRS)).collect()
    shares = index_by_unique_key(model_long_run_share(spark, data_dir).collect(), 2)
    assert shares == {
        key: pytest.approx((share,), rel=1e-9)
        for key, share in solve_stationary_shares(flows)
    }
