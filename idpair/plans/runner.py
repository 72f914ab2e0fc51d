"""Build multiple wide tables in a single resumable run."""

import hashlib
import json
import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from idpair import __version__
from idpair.plans.inputs import CARRIERS_COL, WideInputs, read_inputs
from idpair.plans.spec import DASHBOARD_TABLES, WideTableSpec
from idpair.plans.wide_table import build_wide_table
from idpair.sources.layouts import Layout, TableLayout
from idpair.sources.tables import union_by_name
from idpair.storage.files import (
    make_temp_path,
    exists,
    get_file_metadata,
    join_path,
    publish,
    publish_text,
    archive_and_publish,
    get_pending_path,
)
from idpair.storage.parquet import write_table
from idpair.storage.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Build:
    """A wide table spec and its plain Parquet output folder."""

    spec: WideTableSpec
    folder: str

    @property
    def description(self) -> str:
        """The spec serialized as JSON."""
        return json.dumps(asdict(self.spec), sort_keys=True)

    @property
    def label(self) -> str:
        """The success marker filename. It includes a spec hash, so a changed spec is rebuilt."""
        return (
            f"_built-{hashlib.sha256(self.description.encode()).hexdigest()[:16]}.json"
        )


class BuildStatus(Enum):
    """The status of a build within a run."""

    SKIPPED = "skipped"
    BEGUN = "begun"
    WRITTEN = "written"
    BUILT = "built"


def run_steps(
    layout: Layout, builds: Sequence[Build]
) -> Iterator[tuple[Build, BuildStatus]]:
    """Lazily run the incomplete builds in order, yielding each status change.

    The sources of all builds are validated before the first write. Each table is written to a
    temporary path and then renamed, so readers never see partial output. Anything already at the
    destination, such as a previous version, is archived in a sibling ``_superseded`` folder.

    A table fully written by an interrupted run is published without being rebuilt, unless its
    spec or any of its source files has changed since.
    """
    if len({join_path(build.folder) for build in builds}) < len(builds):
        raise ValueError("each table needs a folder of its own")
    validated_inputs = [read_inputs(layout, build.spec) for build in builds]
    for build, inputs in zip(builds, validated_inputs):
        if exists(layout.spark, join_path(build.folder, build.label)):
            yield build, BuildStatus.SKIPPED
            continue
        yield build, BuildStatus.BEGUN
        pending_path = get_pending_path(
            layout.spark, build.folder, _compute_fingerprint(layout, build, inputs)
        )
        if not exists(layout.spark, pending_path):
            temp_path = make_temp_path(layout.spark, build.folder)
            write_table(build_wide_table(inputs), temp_path)
            publish(layout.spark, temp_path, pending_path)
        yield build, BuildStatus.WRITTEN
        archive_and_publish(layout.spark, pending_path, build.folder)
        publish_text(layout.spark, build.folder, build.label, build.description)
        yield build, BuildStatus.BUILT


def _compute_fingerprint(layout: Layout, build: Build, inputs: WideInputs) -> str:
    """Hash everything that determines the output: version, layout, spec and input file metadata."""
    input_files = [
        uri for df in (inputs.pairs, *inputs.sources) for uri in df.inputFiles()
    ]
    payload = [
        __version__,
        repr(layout),
        build.description,
        get_file_metadata(layout.spark, input_files),
    ]
    return hashlib.sha256(json.dumps(payload).encode()).hexdigest()[:32]


def run_builds(layout: Layout, builds: Sequence[Build]) -> DataFrame:
    """Complete all builds and return one metrics row per build, computed from its output."""
    metrics_dfs = []
    for build, status in run_steps(layout, builds):
        logger.info("%s: %s at %s", build.spec.name, status.value, build.folder)
        if status in (BuildStatus.SKIPPED, BuildStatus.BUILT):
            metrics_dfs.append(
                _compute_build_metrics(
                    layout.spark, build, skipped=status is BuildStatus.SKIPPED
                )
            )
    return union_by_name(metrics_dfs)


def _compute_build_metrics(
    spark: SparkSession, build: Build, skipped: bool
) -> DataFrame:
    df = spark.read.parquet(build.folder)
    return df.agg(
        lit(build.spec.name).alias("job"),
        lit(skipped).alias("skipped"),
        count("*").alias("output_rows"),
        count(CARRIERS_COL).alias("carrier_rows"),
        count_distinct("old_ifa").alias("old_ids"),
    )


def run_markets_with_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the three dashboard tables, interrupting the second and resuming to test recovery."""
    root = resolve_output_folder(spark, output, "markets")
    layout = TableLayout(spark, data_dir)
    builds = [Build(spec, join_path(root, spec.name)) for spec in DASHBOARD_TABLES]
    for step in run_steps(layout, builds):
        if step == (builds[1], BuildStatus.BEGUN):
            break
    return run_builds(layout, builds)
