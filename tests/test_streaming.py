"""Tests that streaming jobs match their reference SQL across micro-batch boundaries and crashes."""

import random
from pathlib import Path

import pytest

from idpair.operators.joins import balanced_join
from idpair.sources.schemas import LISTS, PAIRS, TELCO
from idpair.sources.tables import read_homes, read_tables
from idpair.storage.versioned import VersionedTable
from idpair.streaming import confirmation, enrichment, ingest, spells, vendor_windows
from idpair.streaming.feeds import read_feed
from tests.comparison import assert_matches_job_sql, count_row_occurrences
from tests.messy import generate_messy_rows
from tests.tables import get_file_mtimes, pair, profile, write_file


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that adds a file to a table's feed and returns its streaming DataFrame."""

    def add_file(table, rows):
        feed_dir = tmp_path / table.name
        write_file(feed_dir / "_arriving", table, rows)
        (feed_dir / "_arriving").rename(
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        )
        return read_feed(spark, str(feed_dir), table)

    return add_file


def split_in_half(table_name):
    rows = generate_messy_rows()[table_name]
    random.Random(0).shuffle(rows)
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def simulate_crash_before_commit(output):
    """Delete the last checkpoint commit so Spark replays a batch that was already written."""
    commits_dir = Path(output, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_ingest_deduplicates_across_batches_and_crashes(spark, messy_dir, land, output):
    for rows in split_in_half("pairs"):
        ingest.start_ingest(land(PAIRS, rows), output).awaitTermination()
        simulate_crash_before_commit(output)
    assert_matches_job_sql(
        ingest.read_ingested_pairs(spark, output), ingest.stream_pair_ingest, messy_dir
    )
    assert list(
        Path(output).glob("table/_versions/*/market=MY/data_month=202104/*.parquet")
    )


def test_running_ingest_picks_up_new_files(spark, land, output):
    query = ingest.start_ingest(land(PAIRS, [pair("a", "x")]), output, every="1 second")
    try:
        query.processAllAvailable()
        land(PAIRS, [pair("a", "x", landed="2021-08-01"), pair(None, "y")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert count_row_occurrences(
        ingest.read_ingested_pairs(spark, output), "new_ifa"
    ) == {("x",): 1, ("y",): 1}


def test_enrichment_appends_each_row_exactly_once(spark, messy_dir, land, output):
    sources = [
        *read_tables(spark, messy_dir, TELCO, LISTS),
        read_homes(spark, messy_dir),
    ]
    for rows in split_in_half("pairs"):
        enrichment.start_enrichment(
            land(PAIRS, rows), *sources, output
        ).awaitTermination()
        simulate_crash_before_commit(output)
    result = enrichment.read_enriched_pairs(spark, output)
    assert_matches_job_sql(result, enrichment.stream_enriched_pairs, messy_dir)


def test_windows_count_each_row_exactly_once(spark, messy_dir, land, output):
    for rows in split_in_half("pairs"):
        vendor_windows.start_vendor_windows(
            land(PAIRS, rows), output
        ).awaitTermination()
        simulate_crash_before_commit(output)
    result = vendor_windows.read_vendor_windows(spark, output)
    assert_matches_job_sql(result, vendor_windows.stream_vendor_flows, messy_dir)


def test_incremental_join_does_not_recompute_earlier_matches(land, output, monkeypatch):
    join_row_counts = []

    def join_spy(*args):
        joined = balanced_join(*args)
        join_row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(confirmation, "balanced_join", join_spy)
    for ids in ("xxx", "y"):
        feeds = land(PAIRS, [pair("a", new_ifa) for new_ifa in ids]), land(
            TELCO, list(map(profile, ids))
        )
        confirmation.start_confirmation(*feeds, output).awaitTermination()
    assert sum(join_row_counts) == 3 * 3 + 1


def test_matches_are_independent_of_arrival_order(spark, messy_dir, land, output):
    for pairs, telco in zip(split_in_half("pairs"), split_in_half("telco")):
        feeds = land(PAIRS, pairs), land(TELCO, telco)
        confirmation.start_confirmation(*feeds, output).awaitTermination()
        simulate_crash_before_commit(output)
    result = confirmation.confirmations(spark, output)
    assert_matches_job_sql(result, confirmation.stream_pair_telco_match, messy_dir)


def test_match_window_bounds_are_inclusive_across_batches(spark, land, output):
    batches = [
        ([], ["2021-03-24T23:59:59", "2021-03-25"]),
        (["2021-04-01"], []),
        ([], ["2021-05-16", "2021-05-16T00:00:01"]),
    ]
    for pair_times, telco_times in batches:
        pairs = land(
            PAIRS,
            [pair("a", new_ifa, landed=ts) for ts in pair_times for new_ifa in "xy"],
        )
        telco = land(TELCO, [profile("x", landed=ts) for ts in telco_times])
        confirmation.start_confirmation(pairs, telco, output).awaitTermination()
    result = confirmation.confirmations(spark, output)
    assert count_row_occurrences(result, "new_ifa", "wait_days") == {
        ("x", -7): 1,
        ("x", 45): 1,
        ("y", None): 1,
    }


def test_crash_between_logging_and_matching_creates_no_duplicates(
    spark, land, output, monkeypatch
):
    def raise_error(*_):
        raise OSError("stopped")

    feeds = land(PAIRS, [pair("a", "x")]), land(TELCO, [profile("x")])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(confirmation, "new_matches", raise_error)
        confirmation.start_confirmation(*feeds, output).awaitTermination()
    assert VersionedTable(spark, f"{output}/log").last_label() == "batch-0"

    confirmation.start_confirmation(*feeds, output).awaitTermination()
    assert count_row_occurrences(
        confirmation.confirmations(spark, output), "wait_days"
    ) == {(0,): 1}


def test_late_arriving_month_merges_two_activity_spells(spark, land, output):
    def run_batch(*months):
        feed = land(TELCO, [profile("a", month=month) for month in months])
        spells.start_spells(feed, output).awaitTermination()
        simulate_crash_before_commit(output)
        return count_row_occurrences(
            spells.read_spells(spark, output),
            "first_month",
            "last_month",
            "profile_rows",
        )

    unaffected = {(202005, 202005, 1): 1}
    unmerged = {(202011, 202012, 2): 1, (202102, 202102, 1): 1}
    assert run_batch(202005, 202011, 202012, 202102) == unaffected | unmerged
    assert run_batch() == unaffected | unmerged
    assert run_batch(202101, 202101) == unaffected | {(202011, 202102, 5): 1}


def test_rerun_is_idempotent(spark, messy_dir, output):
    spells.stream_id_activity(spark, messy_dir, output)
    mtimes = get_file_mtimes(f"{output}/table")
    rerun_result = spells.stream_id_activity(spark, messy_dir, output)
    assert get_file_mtimes(f"{output}/table") == mtimes
    assert_matches_job_sql(rerun_result, spells.stream_id_activity, messy_dir)
