"""Test scan counts, shuffle counts and partition balance in wide table query plans."""

import pytest
from pyspark.sql.functions import spark_partition_id

from idpair.plans.forecast import output_size_forecast
from idpair.plans.inputs import read_inputs
from idpair.plans.spec import MY_MONTH, MY_QUARTER
from idpair.plans.wide_table import (
    build_wide_bag,
    build_wide_table,
    wide_table_my_month,
)
from idpair.session import settings
from idpair.sources.layouts import TableLayout
from tests.comparison import assert_matches_job_sql, count_row_occurrences
from tests.stages import track_rows_read
from tests.tables import device, entry, home, pair, profile

SKEWED_ID_CASES = {
    "a thousand pairs": {
        "pairs": [pair("a", f"{n}", old=device(f"{n}")) for n in range(1000)]
    },
    "a thousand old ids": {
        "pairs": [pair(f"{n}", "x", new=device(f"{n}")) for n in range(1000)]
    },
    "one pair with many homes and profiles": {
        "pairs": [pair("a", "x")],
        "telco": [profile("a", gender=f"{n}") for n in range(500)],
        "homes_my": [home("a", f"{n}") for n in range(2000)],
    },
}


@pytest.fixture
def run_so_far(spark):
    """Return a callable that lists the physical plans of queries run since the test began."""

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        executions = status_store.executionsList().takeRight(30)
        return [executions.apply(i) for i in range(executions.size())]

    prior_ids = {execution.executionId() for execution in get_recent_executions()}
    return lambda: [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() not in prior_ids
    ]


def get_query_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan
    return plan


def test_wide_table_limits_scans_and_shuffles(
    spark, small_dir, no_broadcasts, run_so_far
):
    plan = get_query_plan(
        build_wide_table(read_inputs(TableLayout(spark, small_dir), MY_QUARTER))
    )
    assert plan.count("FileScan") <= 9 and plan.count("Exchange hashpartitioning") <= 17
    assert "telco_profiles" not in plan and "Broadcast" not in plan
    assert len(run_so_far()) <= 7
    # The telco table is scanned twice: once to sample its IDs and once in full.
    assert (
        sum("telco_profiles.parquet" in executed_plan for executed_plan in run_so_far())
        == 2
    )


@pytest.fixture
def odd_inputs(spark, tables):
    """Return inputs with null, empty and duplicate IDs, unmatched rows and no affluence data."""
    data_dir = tables(
        pairs=[pair("a", "x"), pair("a", "x"), pair("", None), pair(None, "x")],
        telco=[
            profile("a"),
            profile("a"),
            profile("", gender=""),
            profile(None),
            profile("b"),
        ],
        lists=[entry("a"), entry("a"), entry(None), entry("b")],
        homes_my=[home("a"), home(None)],
    )
    return read_inputs(TableLayout(spark, data_dir), MY_MONTH)


def test_source_filtering_preserves_duplicates_and_nulls_for_paired_ids(
    odd_inputs, as_if_huge
):
    telco_df, affluence_df, lists_df, homes_df = odd_inputs.narrowed().sources
    assert count_row_occurrences(telco_df, "old_ifa", "gender") == {
        ("a", None): 2,
        ("", ""): 1,
    }
    assert count_row_occurrences(affluence_df) == {}
    assert count_row_occurrences(lists_df) == {("a",): 2}
    assert count_row_occurrences(homes_df, "old_ifa", "home_geohash6") == {
        ("a", None): 1
    }


def test_each_filtered_source_scans_only_its_own_rows(spark, odd_inputs, no_broadcasts):
    sources = odd_inputs.narrowed().sources
    with track_rows_read(spark) as rows_read:
        rows_returned = sum(len(source.collect()) for source in sources)
    assert sum(rows_read) == rows_returned == 6


def test_filtered_sources_are_materialized_without_a_sort(odd_inputs, run_so_far):
    odd_inputs.narrowed()
    assert not [plan for plan in run_so_far() if "Sort" in plan]


def test_pairs_are_scanned_once_and_edge_cases_are_preserved(spark, tables, run_so_far):
    null_device_pair = pair("b", "y") | {"device_old": None}
    malformed_pair = pair("", None, old=device(None, price=float("nan")))
    pairs = [
        pair("a", "x"),
        pair("a", "x"),
        pair(None, "x"),
        null_device_pair,
        malformed_pair,
    ]
    data_dir = tables(
        pairs=[*pairs, pair("a", "x", market="TH"), pair("a", "x", month=202102)]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        wide_df = wide_table_my_month(spark, data_dir)
    assert sum("device_pairs.parquet" in plan for plan in run_so_far()) == 1
    assert_matches_job_sql(wide_df, wide_table_my_month, data_dir)


@pytest.mark.parametrize("nulls", [2, 12_000])
def test_non_skewed_ids_are_counted_once_regardless_of_null_count(
    spark, tables, run_so_far, nulls
):
    pairs = [
        pair("a", "x"),
        pair("a", "x"),
        pair("", "x"),
        pair(None, "x"),
        pair(None, None),
    ]
    pairs += [
        pair(*ids) for n in range(nulls) for ids in [(None, f"{n}"), (f"{n}", None)]
    ]
    data_dir = tables(
        pairs=pairs, telco=[profile(ifa, ["Redtel", None]) for ifa in ("a", None)]
    )
    wide_df = build_wide_table(read_inputs(TableLayout(spark, data_dir), MY_MONTH))
    aggregate_plans = [plan for plan in run_so_far() if "Aggregate" in plan]
    assert not [plan for plan in aggregate_plans if "device_new" in plan]
    # The forecast is written once and read once.
    assert sum("output_rows" in plan for plan in aggregate_plans) == 2
    assert_matches_job_sql(wide_df, wide_table_my_month, data_dir)


def test_forecast_prunes_unused_columns(spark, small_dir, no_broadcasts, run_so_far):
    plan = get_query_plan(output_size_forecast(spark, small_dir))
    assert (
        plan.count("FileScan") <= 17 and plan.count("Exchange hashpartitioning") <= 12
    )
    assert "device_old" not in plan and "gender" not in plan
    assert len(run_so_far()) <= 3


@pytest.mark.parametrize("case", SKEWED_ID_CASES)
def test_skewed_id_fan_out_is_spread_across_partitions(
    spark, tables, no_broadcasts, case
):
    inputs = read_inputs(TableLayout(spark, tables(**SKEWED_ID_CASES[case])), MY_MONTH)
    counts_df = build_wide_bag(inputs.narrowed()).groupBy(spark_partition_id()).count()
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert (
        sum(partition_sizes) == 1_000_000 and max(partition_sizes) < 2 * 1_000_000 / 8
    )
