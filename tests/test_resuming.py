"""Test that rerunning an incremental job after new data lands matches a full recompute."""

from pathlib import Path

import pytest

from idpair.jobs import JOBS
from idpair.sources.schemas import PAIRS, TELCO
from tests.comparison import assert_matches_job_sql
from tests.tables import device, pair, profile, write_file


@pytest.mark.parametrize(
    "name",
    [
        "stream_id_activity",
        "stream_pair_telco_match",
        "stream_vendor_flows",
        "telco_profile_upsert",
        "pair_corrections_merge",
    ],
)
def test_rerun_includes_late_data_and_new_rows_for_processed_months(
    spark, tmp_path, output, name
):
    data_dir = Path(tmp_path, "data")
    batches = [
        [("x", "2021-02-03"), ("y", "2021-06-01")],
        [("x", "2021-02-20"), ("z", "2021-02-03"), ("x", "2020-11-01")],
    ]
    for batch_index, batch in enumerate(batches):
        pairs = [pair("a", ifa, new=device(ifa), landed=day) for ifa, day in batch]
        month = 202101 + batch_index
        telco = [
            profile(ifa, gender=day, month=month, landed=day) for ifa, day in batch
        ]
        for table, rows in ((PAIRS, pairs), (TELCO, telco)):
            write_file(
                data_dir / f"{table.name}.parquet" / f"{batch_index}.parquet",
                table,
                rows,
            )
        result_df = JOBS[name](spark, str(data_dir), output)
    assert_matches_job_sql(result_df, JOBS[name], str(data_dir))
