"""Tests for the CLI and its run files."""

from dataclasses import replace
from pathlib import Path

import pytest

from idpair.cli import main
from idpair.jobs import JOBS
from idpair.plans.run_file import read_run_file
from idpair.plans.runner import Build
from idpair.plans.spec import MY_QUARTER
from idpair.sources.layouts import FolderLayout
from tests.comparison import count_row_occurrences
from tests.tables import pair

REPO_ROOT = Path(__file__).parent.parent


@pytest.fixture
def data_dir(tables):
    return tables(pairs=[pair("a", "x"), pair("b", "y", month=202104)])


def test_list_command_and_readme_include_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_run_writes_report(spark, data_dir, output):
    main(["run", "vendor_flow_matrix", "--data", data_dir, "--output", output])
    assert count_row_occurrences(spark.read.parquet(output), "data_month") == {
        (202101,): 1,
        (202104,): 1,
    }


def test_run_passes_directory_and_parameters_to_job(spark, data_dir, output):
    command = ["run", "wide_table_my_month", "--data", data_dir, "--output", output]
    main([*command, "--set", "months=[202104]", "--set", "market=MY"])
    assert count_row_occurrences(spark.read.parquet(output), "old_ifa") == {("b",): 1}


def test_run_rejects_unknown_job_parameter(data_dir):
    with pytest.raises(SystemExit, match="radius_km"):
        main(["run", "cell_catchment", "--data", data_dir, "--set", "radius=3"])


def test_build_writes_table_defined_in_run_file(spark, data_dir, tmp_path, output):
    run_file = tmp_path / "run.toml"
    run_file.write_text(f"""
        data_dir = "{data_dir}"
        [[table]]
        name = "april"
        market = "MY"
        months = [202104]
        folder = "{output}"
        """)
    main(["build", str(run_file)])
    assert count_row_occurrences(spark.read.parquet(output), "old_ifa") == {("b",): 1}


def test_example_run_file_matches_dashboard_spec(spark):
    layout, (_, quarter_build, _) = read_run_file(
        spark, REPO_ROOT / "examples" / "markets.toml"
    )
    assert isinstance(layout, FolderLayout)
    assert (
        quarter_build.label
        == Build(replace(MY_QUARTER, name=quarter_build.spec.name), "").label
    )


@pytest.mark.parametrize(
    "content", ["", 'data_dir = "tables"', 'data_dir = "tables"\n[folders]']
)
def test_rejects_incomplete_run_file(spark, tmp_path, content):
    (tmp_path / "run.toml").write_text(content)
    with pytest.raises(ValueError, match="run.toml"):
        read_run_file(spark, tmp_path / "run.toml")
