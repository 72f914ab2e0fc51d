"""Tests for versioned tables and the shared workspace."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from idpair.storage.parquet import append_files
from idpair.storage.versioned import VersionedTable
from idpair.storage.workspace import materialize, get_shared_folder
from tests.comparison import count_row_occurrences
from tests.tables import get_file_mtimes


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "market string, number int")


@pytest.fixture
def table(spark, output, rows):
    versioned_table = VersionedTable(spark, output, ["market"])
    versioned_table.replace(rows(("MY", 1), ("TH", 2)), "first")
    return versioned_table


def test_replace_partitions_preserves_existing_files_and_snapshots(table, rows):
    snapshot = table.read()
    mtimes = get_file_mtimes(table.root)
    table.replace_partitions(rows(("MY", 3)), "second", outdated=["MY"])
    table.append(rows(("a/b", 4)), "third")

    assert count_row_occurrences(table.read()) == {
        ("MY", 3): 1,
        ("TH", 2): 1,
        ("a/b", 4): 1,
    }
    assert count_row_occurrences(snapshot) == {("MY", 1): 1, ("TH", 2): 1}
    assert mtimes.items() <= get_file_mtimes(table.root).items()
    assert table.last_label() == "third"
    assert table.partitions() == ["MY", "TH", "a/b"]
    assert [folder.split("/")[1] for folder in table.unused_folders()] == ["market=MY"]


def test_uncommitted_writes_are_not_visible(table, rows):
    append_files(rows(("MY", 9)), f"{table.root}/_versions/write=stopped", ["market"])
    failing_df = rows(("MY", 9)).withColumn(
        "number", raise_error("stopped").cast("int")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, "second")

    assert count_row_occurrences(table.read()) == {("MY", 1): 1, ("TH", 2): 1}
    assert table.last_label() == "first"


def test_append_commits_do_not_relist_every_folder(spark, table):
    for number in range(15):
        df = spark.range(1).select(
            lit("SG").alias("market"), lit(number).alias("number")
        )
        table.append(df, "more")
    commits = [
        json.loads(path.read_text())
        for path in Path(table.root).glob("_commits/*.json")
    ]
    assert table.read().count() == 17
    assert sum(len(commit["folders"]) for commit in commits) < 3 * 17


def test_table_root_cannot_be_read_as_plain_parquet(spark, table):
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.root)


def test_read_fails_without_committed_version(spark, output):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, output).read()


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(3))
    folder = urlparse(get_shared_folder(spark)).path
    assert materialized.count() == 3
    assert {
        urlparse(file).path.startswith(folder) for file in materialized.inputFiles()
    } == {True}


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    assert (
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
