"""Test the output directory layout and overwrite protection of write-once jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from idpair.jobs import JOBS
from tests.comparison import count_row_occurrences
from tests.tables import device, get_file_mtimes, pair


def list_parquet_dirs(output_dir):
    return {
        path.parent.relative_to(output_dir)
        for path in Path(output_dir).rglob("*.parquet")
    }


@pytest.mark.parametrize(
    "name",
    [
        "wide_table_my_month",
        "wide_table_my_quarter",
        "wide_table_th_quarter",
        "wide_table_weighted",
        "wide_table_month_aligned",
        "affluence_history",
        "lost_owner_lists",
    ],
)
def test_existing_output_directory_is_not_overwritten(spark, messy_dir, tmp_path, name):
    (tmp_path / "earlier.txt").write_text("kept")
    initial_mtimes = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        JOBS[name](spark, messy_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == initial_mtimes


def test_aligned_table_is_partitioned_by_market_and_month(spark, tables, output):
    data_dir = tables(pairs=[pair("a", "x"), pair("b", "y", market="TH", month=202102)])
    JOBS["wide_table_month_aligned"](spark, data_dir, output)
    assert list_parquet_dirs(output) == {
        Path("market=MY/data_month=202101"),
        Path("market=TH/data_month=202102"),
    }


def test_each_vendor_spelling_gets_its_own_partition(spark, tables, output):
    vendors = [
        "Bolt",
        "bolt",
        "Bolt ",
        "É/é",
        "007",
        "..",
        "__HIVE_DEFAULT_PARTITION__",
        "v" * 999,
    ]
    pairs = [pair("a", "x", old=device(vendor)) for vendor in vendors * 2]
    lost_owners_df = JOBS["lost_owner_lists"](spark, tables(pairs=pairs), output)

    assert count_row_occurrences(lost_owners_df, "lost_vendor", "ifa") == {
        (vendor, "x"): 1 for vendor in vendors
    }
    partition_dirs = list_parquet_dirs(output)
    ids = [
        pq.read_table(output / partition_dir)["ifa"].to_pylist()
        for partition_dir in partition_dirs
    ]
    assert ids == [["x"]] * len(vendors)
