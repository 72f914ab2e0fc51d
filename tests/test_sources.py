"""Tests for reading tables, supplier folders and folders with schema drift."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from idpair.plans.inputs import read_inputs
from idpair.plans.spec import MY_QUARTER, WideTableSpec
from idpair.plans.wide_table import write_wide_table
from idpair.sources.drift import union_folders
from idpair.sources.layouts import FolderLayout, TableLayout
from idpair.sources.schemas import LISTS, PAIRS, TELCO, SchemaError, check_schema
from idpair.sources.tables import select_declared_columns, read_table
from tests.comparison import count_row_occurrences
from tests.tables import (
    TABLES,
    entry,
    home,
    pair,
    profile,
    rewrite_parquet_file,
    write_file,
)


def write_parquet_columns(folder: Path, **columns):
    folder.mkdir(parents=True)
    pq.write_table(pa.table(columns), folder / "rows.parquet")


def test_schema_error_reports_all_mismatches(spark, empty_dir):
    invalid_df = (
        read_table(spark, empty_dir, PAIRS)
        .drop("new_ifa")
        .withColumn("device_old", col("device_old").dropFields("platform"))
        .withColumn("device_new", col("device_new").withField("price", lit("1")))
    )
    with pytest.raises(SchemaError) as exc_info:
        check_schema(invalid_df, PAIRS.schema, "delivery")
    assert str(exc_info.value) == (
        "delivery: new_ifa is missing; device_new.price is string, expected float; "
        "device_old.platform is missing"
    )


def test_extra_and_reordered_struct_fields_are_conformed_to_schema(spark, messy_dir):
    pairs = read_table(spark, messy_dir, PAIRS)
    old_device = col("device_old")
    modified_device = old_device.dropFields("platform").withField("colour", lit("red"))
    source_df = pairs.withColumn(
        "device_old", modified_device.withField("platform", old_device.platform)
    )
    result = select_declared_columns(source_df, PAIRS, "delivery")
    assert result.dtypes == pairs.dtypes and result.exceptAll(pairs).isEmpty()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    read_inputs(TableLayout(spark, small_dir), MY_QUARTER).telco.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(market,MY)" in plan
        and "In(data_month, [202101,202102,202103])" in plan
    )
    assert "ad_requests" not in plan and "landed_at" not in plan


def test_drifted_columns_are_matched_by_name(spark, tmp_path):
    write_parquet_columns(tmp_path / "month=1", ifa=["a"], gender=["F"])
    write_parquet_columns(tmp_path / "month=2", gender=["M"], ifa=["b"], requests=[3])
    write_parquet_columns(tmp_path / "month=3", ifa=["c"])
    write_parquet_columns(tmp_path / "unrelated", ifa=["d"])
    unioned = union_folders(spark, str(tmp_path), "month=*")
    assert count_row_occurrences(unioned, "month", "ifa", "gender", "requests") == {
        (1, "a", "F", None): 1,
        (2, "b", "M", 3): 1,
        (3, "c", None, None): 1,
    }


def test_conflicting_column_types_raise_schema_error(spark, tmp_path):
    write_parquet_columns(tmp_path / "month=1", ifa=["a"], requests=[3])
    write_parquet_columns(tmp_path / "month=2", ifa=["b"], requests=["3"])
    with pytest.raises(SchemaError, match="requests is bigint in .*month=1 but string"):
        union_folders(spark, str(tmp_path), "month=*")


@pytest.fixture
def deliveries(spark, tmp_path):
    """Write two months of TH supplier data, with market, month and list name only in the path."""
    pairs = PAIRS.only("device_new", "device_old", "new_ifa", "old_ifa")
    telco = TELCO.only(
        "ifa", "gender", "age_cat", "cellular_carriers", "connection_type"
    )
    for month, ifa in ((202101, "a"), (202102, "b")):
        write_file(
            tmp_path / f"pairs/TH/{month}/1.parquet", pairs, [pair(ifa, ifa * 2)]
        )
        write_file(
            tmp_path / f"telco/TH/{month}/1.parquet", telco, [profile(ifa, ["Redtel"])]
        )
    for name in ("single", "parents_with_kids_(0-6)"):
        write_file(
            tmp_path / f"lists/{name}/202012/1.parquet", LISTS.only("ifa"), [entry("a")]
        )
    homes_path = tmp_path / "homes/202106/1.parquet"
    write_file(
        homes_path, TABLES["homes_th"], [home("b", areas=("R", "D", "Riverside"))]
    )
    rewrite_parquet_file(
        homes_path,
        lambda table: table.rename_columns({"home_sub_district": "home_sub-district"}),
    )
    templates = {
        "device_pairs": "pairs/{market}/{month}/*",
        "telco_profiles": "telco/{market}/{month}",
        "lifestage_lists": "lists/{lifestage}/{month}",
        "home_locations_th": "homes/{month}",
    }
    return FolderLayout(
        spark, {name: f"{tmp_path}/{path}" for name, path in templates.items()}
    )


@pytest.mark.parametrize("area", ["home_sub-district", "home_sub_district"])
def test_wide_table_keeps_partition_values_from_supplier_paths(deliveries, area):
    spec = WideTableSpec(
        "two_months",
        "TH",
        months=[202101, 202102],
        list_months=[202012],
        list_columns=["lifestage"],
        region_columns=[area],
        with_affluence=False,
    )
    wide_df = write_wide_table(deliveries, spec)
    assert count_row_occurrences(
        wide_df, "old_ifa", "month", "lifestage", area, "cellular_carriers"
    ) == {
        ("a", 1, "single", None, "Redtel"): 2,
        ("a", 1, "parents_with_kids_(0-6)", None, "Redtel"): 2,
        ("b", 2, None, "Riverside", "Redtel"): 1,
    }


def test_missing_month_raises_file_not_found(deliveries):
    with pytest.raises(
        FileNotFoundError, match="lifestage_lists: nothing for TH 202101"
    ):
        deliveries.read(LISTS, "TH", [202012, 202101])


def test_reads_lists_with_special_characters_in_names(spark, tmp_path):
    folders = {"single": "single", "new_[list]*": "new_[list]*", "a%2Fb": "a/b"}
    for folder in [*folders, "_draft"]:
        write_file(
            tmp_path / folder / "202101" / "0.parquet",
            LISTS.only("ifa"),
            [{"ifa": folder}],
        )
    layout = FolderLayout(spark, {LISTS.name: f"{tmp_path}/{{lifestage}}/{{month}}/*"})
    assert (
        dict(layout.read(LISTS, "MY", [202101]).select("ifa", "lifestage").collect())
        == folders
    )
