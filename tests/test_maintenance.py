"""Test table maintenance with duplicate, out-of-order and interrupted deliveries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from idpair.maintenance import corrections, current_profiles, late_months
from idpair.maintenance.intake import pair_intake_quarantine
from idpair.operators.flatten import flatten_rows
from idpair.operators.switches import switches
from idpair.sources.schemas import PAIRS, TELCO, SchemaError
from idpair.sources.tables import read_table
from idpair.storage.versioned import VersionedTable
from tests.comparison import (
    assert_matches_job_sql,
    assert_same_rows,
    count_row_occurrences,
)
from tests.tables import (
    device,
    get_file_mtimes,
    pair,
    profile,
    rewrite_parquet_file,
    uuid,
)


def filter_by_landing_month(df, month):
    return df.filter(F.month("landed_at") == month)


def test_intake_preserves_every_row_across_accepted_and_quarantine(
    spark, messy_dir, output
):
    pair_intake_quarantine(spark, messy_dir, output)
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{output}/{n}") for n in ("accepted", "quarantine")
    )
    combined_df = accepted_df.unionByName(quarantined_df.drop("verdict"))
    pairs_df = read_table(spark, messy_dir, PAIRS)
    assert (
        combined_df.count() == pairs_df.count()
        and pairs_df.exceptAll(combined_df).isEmpty()
    )


def test_intake_deduplicates_by_earliest_landing_time(spark, tables, output):
    landing_dates = ["2021-03-09", "2021-03-02", "2021-03-02", "2021-03-09"]
    pairs = [pair(uuid(1), uuid(2), landed=day) for day in landing_dates]
    pair_intake_quarantine(spark, tables(pairs=pairs), output)
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{output}/{n}") for n in ("accepted", "quarantine")
    )
    day = F.day("landed_at")
    assert count_row_occurrences(accepted_df.select(day)) == {(2,): 1}
    assert count_row_occurrences(quarantined_df.select(day, "verdict")) == {
        (2, "repeat"): 1,
        (9, "repeat"): 2,
    }


def test_intake_writes_nothing_if_a_column_is_missing(spark, tables, output):
    data_dir = tables(pairs=[pair(uuid(1), uuid(2))])
    rewrite_parquet_file(
        Path(data_dir, "device_pairs.parquet"),
        lambda table: table.drop_columns("device_new"),
    )
    with pytest.raises(SchemaError, match="device_new is missing"):
        pair_intake_quarantine(spark, data_dir, output)
    assert not Path(output).exists()


def test_interrupted_merge_leaves_table_readable_and_can_resume(
    spark, messy_dir, output
):
    pairs_df = read_table(spark, messy_dir, PAIRS)
    table = corrections.get_current_pairs_table(spark, output)
    original_append = VersionedTable.append

    def fail_on_second_append(versioned_table, rows, label, **metadata):
        failing_df = rows.withColumn("old_ifa", raise_error("stopped").cast("string"))
        original_append(
            versioned_table,
            failing_df if versioned_table.last_label() else rows,
            label,
            **metadata,
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(VersionedTable, "append", fail_on_second_append)
        table.merge(pairs_df)
    assert set(count_row_occurrences(table.table.read(), "delivery")) == {(202102,)}

    table.merge(pairs_df)
    assert list(table.merged_deliveries()) == [
        "202102",
        "202104",
        "202105",
        "202106",
        "202107",
    ]

    partial_may_df = filter_by_landing_month(pairs_df, 5).filter(col("market") == "MY")
    remerged_df = corrections.with_version_counts(table.merge(partial_may_df))
    assert_matches_job_sql(remerged_df, corrections.pair_corrections_merge, messy_dir)


def test_profile_upsert_is_idempotent_and_order_independent(spark, messy_dir, output):
    telco_df = read_table(spark, messy_dir, TELCO)
    table = current_profiles.get_current_profiles_table(spark, output)
    for month in (7, 4, 6, 5, 4):
        merged_df = table.merge(filter_by_landing_month(telco_df, month))
    profiles_df = current_profiles.flatten_profiles(merged_df)
    assert_matches_job_sql(
        profiles_df, current_profiles.telco_profile_upsert, messy_dir
    )


def test_single_row_upsert_writes_only_one_row(spark, tables, output):
    telco = [profile(f"{i}", gender="F") for i in range(50)]
    current_profiles.telco_profile_upsert(spark, tables(telco=telco), output)
    initial_mtimes = get_file_mtimes(output)

    telco.append(profile("0", gender="M", landed="2021-03-01"))
    profiles_df = current_profiles.telco_profile_upsert(
        spark, tables(telco=telco), output
    )
    assert count_row_occurrences(profiles_df, "gender") == {("F",): 49, ("M",): 1}
    new_files = [
        name
        for name in get_file_mtimes(output).keys() - initial_mtimes
        if name.endswith(".parquet")
    ]
    assert sum(pq.read_metadata(Path(output, name)).num_rows for name in new_files) == 1


def test_refresh_rewrites_only_partitions_with_late_rows(spark, tables, output):
    cutoff = "2021-07-01"
    may_device, june_device = (
        device(device_year_of_release=year) for year in ("2019_may", "2019_june")
    )
    rows = [
        pair("untouched", "x", month=202101),
        pair("repeated", "x", month=202102),
        pair("repeated", "x", month=202102, landed=cutoff),
        pair("flat alike", "x", old=may_device, month=202103),
        pair("flat alike", "x", old=june_device, month=202103, landed=cutoff),
        pair("new month", "x", month=202104, landed=cutoff),
    ]
    pairs_df = read_table(spark, tables(pairs=rows), PAIRS)
    late_months.publish(pairs_df, cutoff, output)
    initial_files = set(spark.read.parquet(output).inputFiles())

    for _ in range(2):
        assert count_row_occurrences(
            late_months.refresh(pairs_df, cutoff, output).drop("market")
        ) == {
            (202101, 1, 1, False): 1,
            (202102, 1, 1, True): 1,
            (202103, 1, 2, True): 1,
            (202104, 0, 1, True): 1,
        }
    published_df = spark.read.parquet(output)
    expected_df = flatten_rows(switches(pairs_df))
    (unchanged_file,) = initial_files & set(published_df.inputFiles())
    assert "data_month=202101" in unchanged_file
    assert_same_rows(
        published_df.select(*expected_df.columns).collect(), expected_df.collect()
    )
