"""Tests for join fan-out and error handling in wide table builds."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from idpair.plans.editions import compare_editions, edition_diff
from idpair.plans.forecast import forecast_rows
from idpair.plans.inputs import read_inputs
from idpair.plans.runner import Build, BuildStatus, run_builds, run_steps
from idpair.plans.size_guard import wide_table_size_guard
from idpair.plans.spec import MY_MONTH, MY_QUARTER, TH_QUARTER, WideTableSpec
from idpair.plans.staging import stage_lifestage_lists, stage_telco_months
from idpair.plans.variants import wide_table_weighted
from idpair.plans.wide_table import (
    TableTooLargeError,
    wide_table_my_month,
    wide_table_my_quarter,
    write_wide_table,
)
from idpair.reports.measures import compute_measures
from idpair.sources.layouts import TableLayout
from idpair.sources.schemas import SchemaError
from tests.comparison import count_row_occurrences
from tests.tables import (
    band,
    device,
    entry,
    get_file_mtimes,
    home,
    pair,
    profile,
    rewrite_parquet_file,
)


def test_pairs_join_to_every_device_reported_for_their_ids(spark, tables):
    pairs = [
        *(
            pair("again", "x", month=month)
            for month in (202101, 202102, 202103, 202104)
        ),
        pair("fork", "y", old=device("First")),
        pair("fork", "z", old=device("Second")),
        pair("fork", "z", market="TH"),
        pair(None, "w", new=device("Kept")),
    ]
    wide_df = wide_table_my_quarter(spark, tables(pairs=pairs))
    assert count_row_occurrences(
        wide_df, "old_ifa", "new_ifa", "old_device_vendor", "new_device_vendor", "month"
    ) == {
        **{("again", "x", "Acme", "Acme", month): 9 for month in (1, 2, 3)},
        **{
            ("fork", new_ifa, old_vendor, "Acme", 1): 1
            for new_ifa in "yz"
            for old_vendor in ("First", "Second")
        },
        (None, "w", None, "Kept", None): 1,
    }


def test_rows_fan_out_over_carriers_of_all_rows_with_same_id(spark, tables):
    data_dir = tables(
        pairs=[pair("a", "x"), pair("b", "y"), pair("c", "z"), pair(None, "w")],
        telco=[
            profile("a", ["Redtel", "Redtel", None], gender="F"),
            profile("a", None, gender="M"),
            profile("b", [], gender="F"),
            profile("c", ["Bluetel"]),
            profile(None, ["Bluetel"], gender="F"),
        ],
        lists=[entry("c"), entry("c"), entry("c", "working_adult")],
    )
    assert count_row_occurrences(
        wide_table_my_month(spark, data_dir), "old_ifa", "gender", "cellular_carriers"
    ) == {
        **{("a", gender, "Redtel"): 2 for gender in "FM"},
        **{("a", gender, None): 1 for gender in "FM"},
        ("b", "F", None): 1,
        ("c", None, "Bluetel"): 9,
        (None, None, None): 1,
    }


def test_market_months_and_output_folder_are_configurable(spark, tables, output):
    data_dir = tables(
        pairs=[pair("a", "x"), pair("b", "y", market="TH", month=202105)],
        homes_th=[home("b", "w4rqpb123", areas=("Coast", "D", "A"))],
    )
    wide_df = wide_table_my_month(spark, data_dir, output, market="TH", months=[202105])
    assert count_row_occurrences(
        wide_df, "old_ifa", "home_geohash6", "home_province"
    ) == {("b", "w4rqpb", "Coast"): 1}

    footers = [pq.read_metadata(path) for path in Path(output).glob("*.parquet")]
    assert [f.row_group(0).column(0).compression for f in footers if f.num_rows] == [
        "SNAPPY"
    ]


def test_invalid_source_schema_fails_build_before_writing(spark, tables, output):
    data_dir = tables(pairs=[pair("a", "x")])
    rewrite_parquet_file(
        Path(data_dir, "home_locations_my.parquet"),
        lambda table: table.drop_columns("home_parlimen"),
    )
    with pytest.raises(SchemaError, match="home_parlimen is missing"):
        wide_table_my_month(spark, data_dir, output)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "change",
    [
        {"months": []},
        {"months": [202113]},
        {"list_months": [202101] * 2},
        {"market": "SG"},
    ],
)
def test_invalid_spec_is_rejected(change):
    with pytest.raises(ValueError):
        WideTableSpec(**{"name": "table", "market": "MY", "months": [202101], **change})


@pytest.mark.parametrize("options", [{}, {"own_devices": True}, {"own_carriers": True}])
def test_forecast_matches_actual_row_counts(spark, messy_dir, options):
    layout = TableLayout(spark, messy_dir)
    spec = replace(MY_QUARTER, **options)
    forecast = forecast_rows(read_inputs(layout, spec)).select("old_ifa", "output_rows")
    actual = write_wide_table(layout, spec).groupBy("old_ifa").count()
    assert dict(forecast.collect()) == dict(actual.collect())


def test_size_guard_quarantines_id_whose_row_count_overflows_int64(
    spark, tables, output
):
    hot_key_pairs = [pair("flood", f"new {i}") for i in range(199)]
    data_dir = tables(
        pairs=[
            *hot_key_pairs,
            pair("flood", "shared", new=device("Lent")),
            pair("at limit", "shared"),
            pair("over", "x"),
            *[pair(None, None)] * 5,
        ],
        telco=[profile("flood", ["Redtel"])] * 200,
        affluence=[band("flood", "low")] * 200,
        lists=[entry("flood")] * 200 + [entry("at limit")] * 2 + [entry("over")] * 5,
    )
    wide_df = wide_table_size_guard(spark, data_dir, output, limit=4)
    assert count_row_occurrences(wide_df, "old_ifa", "new_device_vendor") == {
        ("at limit", "Acme"): 2,
        ("at limit", "Lent"): 2,
        (None, None): 5,
    }
    quarantined_df = spark.read.parquet(f"{output}/set_aside").select(
        "old_ifa", "output_rows"
    )
    # Fan-out: 200 old devices x 201 new devices x 200 rows in each of 3 sources, 1 carrier per row.
    enriched_count = 200.0 * 201 * 200**3
    assert dict(quarantined_df.collect()) == pytest.approx(
        {"flood": enriched_count**2, "over": 5}
    )


def test_oversized_table_can_be_counted_but_is_not_written(spark, tables, output):
    data_dir = tables(
        pairs=[pair("flood", f"new {i}") for i in range(200)],
        telco=[profile("flood", ["Redtel"])] * 200,
        affluence=[band("flood", "low")] * 200,
        lists=[entry("flood")] * 200,
    )
    weighted = wide_table_weighted(spark, data_dir).collect()
    assert sum(row.copies for row in weighted) == pytest.approx(200.0**10)
    with pytest.raises(TableTooLargeError, match="1.02e.23 rows"):
        wide_table_my_quarter(spark, data_dir, output)
    assert not Path(output).exists()


def test_measures_distinguish_device_switches_from_join_fan_out(spark, tables):
    pairs = [
        pair("a", vendor, old=device(vendor), new=device(vendor)) for vendor in "PQ"
    ]
    inputs = read_inputs(TableLayout(spark, tables(pairs=pairs)), MY_MONTH)
    total = compute_measures(inputs).filter("dimension = 'total'").first()
    assert (total.moves, total.vendor_loyalty) == (2, 1)
    assert (total.table_rows, total.row_vendor_loyalty) == (4, 0.5)


def test_edition_diff_reports_late_arriving_rows(spark, tables, output):
    late = {"landed": "2021-04-08"}
    nan_device = device(price=float("nan"))
    pairs = [
        pair(ifa, f"new {ifa}", old=nan_device)
        for ifa in ("same", "again", "revised", None)
    ]
    pairs += [pair("new", "x", **late), pair(None, "y", **late)]
    telco = [
        profile("again"),
        profile("again", **late),
        profile("revised", ["A"], "F", **late),
    ]
    assert set(
        count_row_occurrences(
            edition_diff(spark, tables(pairs=pairs, telco=telco), output)
        )
    ) == {
        ("again", 1, 2, 1, 0, ""),
        ("revised", 1, 1, 1, 1, "cellular_carriers,gender"),
        ("new", 0, 1, 1, 0, None),
        (None, 1, 2, 1, 0, "new_ifa"),
    }
    spark.read.parquet(f"{output}/later").drop("gender").write.parquet(
        f"{output}/narrow"
    )
    with pytest.raises(SchemaError, match="gender"):
        compare_editions(spark, f"{output}/narrow", f"{output}/later")


def test_rerun_skips_completed_tables_and_rebuilds_partial_output(
    spark, tables, output
):
    layout = TableLayout(
        spark, tables(pairs=[pair("a", "x"), pair("b", "y", month=202102)])
    )
    first, second = (
        Build(spec, f"{output}/{spec.name}") for spec in (MY_MONTH, MY_QUARTER)
    )
    for step in run_steps(layout, [first, second]):
        if step == (second, BuildStatus.WRITTEN):
            break
    assert not Path(second.folder).exists()
    spark.read.parquet(first.folder).write.parquet(second.folder)
    mtimes = get_file_mtimes(first.folder)

    report = run_builds(layout, [first, second])
    assert count_row_occurrences(report, "job", "skipped", "output_rows") == {
        (MY_MONTH.name, True, 1): 1,
        (MY_QUARTER.name, False, 2): 1,
    }
    assert get_file_mtimes(first.folder) == mtimes
    assert count_row_occurrences(
        spark.read.parquet(second.folder)
    ) == count_row_occurrences(write_wide_table(layout, MY_QUARTER))

    changed_build = Build(replace(MY_MONTH, months=[202102]), first.folder)
    assert next(run_steps(layout, [changed_build])) == (
        changed_build,
        BuildStatus.BEGUN,
    )


def make_unpublished_build(spark, data_dir, output):
    build = Build(MY_MONTH, f"{output}/table")
    steps = run_steps(TableLayout(spark, data_dir), [build])
    assert (build, BuildStatus.WRITTEN) in steps and not Path(build.folder).exists()
    return build


def test_fully_written_table_is_published_without_rewrite(spark, tables, output):
    data_dir = tables(pairs=[pair("a", "x")])
    build = make_unpublished_build(spark, data_dir, output)
    written_files = {path.name for path in Path(output).rglob("*.parquet")}
    run_builds(TableLayout(spark.newSession(), data_dir), [build])
    assert {path.name for path in Path(build.folder).glob("*.parquet")} == written_files
    assert pq.read_table(build.folder)["old_ifa"].to_pylist() == ["a"]


def test_unpublished_table_is_rebuilt_when_source_changes(spark, tables, output):
    data_dir = tables(pairs=[pair("a", "x"), pair("b", "y")])
    build = make_unpublished_build(spark, data_dir, output)
    rewrite_parquet_file(
        Path(data_dir, "device_pairs.parquet"), lambda table: table.slice(1)
    )
    run_builds(TableLayout(spark, data_dir), [build])
    assert count_row_occurrences(spark.read.parquet(build.folder), "old_ifa") == {
        ("b",): 1
    }


def test_run_validates_all_sources_before_writing_any_table(spark, tables, output):
    data_dir = tables()
    rewrite_parquet_file(
        Path(data_dir, "home_locations_th.parquet"),
        lambda table: table.drop_columns("ifa"),
    )
    builds = [Build(spec, f"{output}/{spec.name}") for spec in (MY_MONTH, TH_QUARTER)]
    with pytest.raises(SchemaError, match="home_locations_th"):
        run_builds(TableLayout(spark, data_dir), builds)
    assert not Path(output).exists()


def test_staged_lists_are_partitioned_by_lifestage_and_contain_only_ids(
    spark, tables, output
):
    lists = [
        entry("a", "parents_with_kids_(0-6)"),
        entry("b", month=202011, market="TH"),
    ]
    stage_lifestage_lists(
        spark, tables(lists=[*lists, entry("c", month=202011)]), output
    )
    columns_by_partition = {
        str(path.parent.relative_to(output)): pq.read_schema(path).names
        for path in Path(output).rglob("*.parquet")
    }
    assert columns_by_partition == {
        "market=MY/data_month=202101/lifestage=parents_with_kids_(0-6)": ["ifa"],
        "market=TH/data_month=202011/lifestage=single": ["ifa"],
    }


def test_staging_writes_nothing_if_any_target_partition_exists(
    spark, messy_dir, output
):
    Path(output, "market=TH/data_month=202103").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="202103"):
        stage_telco_months(spark, messy_dir, output)
    assert get_file_mtimes(output) == {}
