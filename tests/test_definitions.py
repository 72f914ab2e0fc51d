"""Check each job's output against its SQL definition, where one exists."""

import pytest

from idpair.definitions import load_job_sql
from idpair.jobs import JOBS
from tests.comparison import assert_matches_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_job_sql(job)]

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, small_dir, name):
    assert_matches_job_sql(JOBS[name](spark, small_dir), JOBS[name], small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_large_table_code_paths_match_sql_on_messy_tables(
    spark, messy_dir, as_if_huge, capsys, name
):
    result_df = JOBS[name](spark, messy_dir)
    assert_matches_job_sql(result_df, JOBS[name], messy_dir)

    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_job_sql(result_df, JOBS[name], empty_dir)
    else:
        assert result_df.collect() == []
