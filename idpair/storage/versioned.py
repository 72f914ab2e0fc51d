"""Versioned Parquet tables that use atomic commits to stay readable during updates."""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.types import StructType

from idpair.storage import files
from idpair.storage.parquet import append_files, create_empty_df, read_written

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class VersionedTable:
    """A table whose writes go to new folders and become visible only once a commit lists them.

    ::

        root/_versions/write=<unique>/market=MY/...   the data files of one write
        root/_commits/00000003.json                   the folders that version 3 adds to its base

    An interrupted write leaves the previous version intact. Files are never overwritten or
    deleted, so previously read DataFrames stay valid. A plain Parquet read of the root sees no
    data. Each commit has a label and optional metadata (``notes``), which let a restarted job
    detect completed work. Only one writer at a time is supported.
    """

    spark: SparkSession
    root: str
    partition_by: Sequence[str] = ()

    def last_label(self) -> str | None:
        """Return the label of the latest commit."""
        return self._commit_of(self._version()).get("label")

    def notes(self) -> dict:
        """Return the user metadata of the latest commit."""
        return self._commit_of(self._version()).get("notes", {})

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version. Given a ``schema``, a table with no commits reads as empty."""
        if schema is None:
            commit = self._commit_of(self._version())
            if not commit:
                raise FileNotFoundError(f"no finished table at {self.root}")
            schema = StructType.fromJson(commit["schema"])
        folders = [files.join_path(self._data, folder) for folder in self._folders()]
        if not folders:
            return create_empty_df(self.spark, schema)
        return read_written(self.spark, schema, self._data, *folders)

    def replace(self, rows: DataFrame, label: str, **notes: object) -> None:
        """Replace the table's contents with ``rows``."""
        self._commit(label, rows.schema, self._write(rows), **notes)

    def append(self, rows: DataFrame, label: str, **notes: object) -> None:
        """Append ``rows`` to the table.

        The new commit merges in its base's folder list only while that list is no longer than its
        own. This keeps commits small on average and the commit chain logarithmic in length.
        """
        folders, base = self._write(rows), self._version()
        for commit in self._chain():
            if len(commit["folders"]) > len(folders):
                break
            folders = commit["folders"] + folders
            base = commit["base"]
        self._commit(label, rows.schema, folders, base, **notes)

    def replace_partitions(
        self, rows: DataFrame, label: str, outdated: Sequence[str]
    ) -> None:
        """Replace the ``outdated`` partitions with ``rows``, without rewriting the others."""
        retained = [
            folder
            for folder in self._folders()
            if _parse_partition(folder) not in outdated
        ]
        self._commit(label, rows.schema, retained + self._write(rows))

    def partitions(self) -> list[str]:
        """Return the current version's partition names, such as ``MY/202101``."""
        return sorted({_parse_partition(folder) for folder in self._folders()})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition names in ``rows``."""
        return [
            name for (name,) in rows.select(self._partition_name()).distinct().collect()
        ]

    def within(self, partitions: Sequence[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self._partition_name().isin(list(partitions))

    def unused_folders(self) -> list[str]:
        """List the folders under ``_versions`` from superseded versions and uncommitted writes."""
        all_folders = self._folders_of(files.join_path(self._data, "write=*"))
        return sorted(set(all_folders) - set(self._folders()))

    @property
    def _data(self) -> str:
        return files.join_path(self.root, "_versions")

    def _partition_name(self) -> Column:
        return concat_ws("/", *self.partition_by)

    def _write(self, rows: DataFrame) -> list[str]:
        folder = files.make_folder(self.spark, self._data, "write=w")
        append_files(rows, folder, self.partition_by)
        return self._folders_of(folder)

    def _folders_of(self, folder: str) -> list[str]:
        partition_globs = [f"{column}=*" for column in self.partition_by]
        paths = files.glob(self.spark, files.join_path(folder, *partition_globs))
        return [
            "/".join(path.split("/")[-len(partition_globs) - 1 :]) for path in paths
        ]

    def _commit(
        self,
        label: str,
        schema: StructType,
        folders: list[str],
        base: int = 0,
        **notes: object,
    ) -> None:
        commit = {
            "label": label,
            "schema": schema.jsonValue(),
            "folders": folders,
            "base": base,
        }
        folder, name = self._commit_path(self._version() + 1).rsplit("/", 1)
        files.publish_text(
            self.spark, folder, name, json.dumps(commit | {"notes": notes})
        )
        logger.info("committed %s to %s", label, self.root)

    def _folders(self) -> list[str]:
        return [folder for commit in self._chain() for folder in commit["folders"]]

    def _chain(self) -> Iterator[dict]:
        commit = self._commit_of(self._version())
        while commit:
            yield commit
            commit = self._commit_of(commit["base"])

    def _version(self) -> int:
        """Return the latest version, or 0 if none. Uses binary search to avoid listing commits."""

        def is_last_or_later(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version + 1))

        upper_bound = 1
        while not is_last_or_later(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_last_or_later)

    def _commit_of(self, version: int) -> dict:
        if not version:
            return {}
        return json.loads(files.read_text(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return files.join_path(self.root, "_commits", f"{version:08d}.json")


def _parse_partition(folder: str) -> str:
    return "/".join(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )
