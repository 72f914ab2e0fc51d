"""Reading a run of wide tables from a TOML file; ``examples/markets.toml`` shows the format."""

import tomllib
from pathlib import Path

from pyspark.sql import SparkSession

from idpair.plans.runner import Build
from idpair.plans.spec import WideTableSpec
from idpair.sources.layouts import FolderLayout, Layout, TableLayout


def read_run_file(spark: SparkSession, path: str) -> tuple[Layout, list[Build]]:
    """Parse a run file and return the source layout and the builds to run.

    The file sets either ``data_dir`` or path templates under ``folders``. Each ``table`` entry
    defines one build: its output ``folder`` and the fields of a ``WideTableSpec``.
    """
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if ("data_dir" in config) == ("folders" in config):
        raise ValueError(f"{path}: give either data_dir or [folders]")
    if not config.get("table"):
        raise ValueError(f"{path}: there is no [[table]] to build")
    builds = [_parse_build(**entry) for entry in config["table"]]
    if "folders" in config:
        return FolderLayout(spark, config["folders"]), builds
    return TableLayout(spark, config["data_dir"]), builds


def _parse_build(folder: str, **description) -> Build:
    return Build(WideTableSpec(**description), folder)
